"""Quarantine the records that the ranking would silently drop, so that they can be fixed at the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.operators.bids import bid_time, get_rejection_reason
from bidroster.operators.traders import get_rejected_traders
from bidroster.sources.json_lines import read_with_raw_lines
from bidroster.sources.schemas import BID_FIELDS
from bidroster.storage.scratch import cached
from bidroster.validation import require_non_blank


def quarantine_bids(
    spark: SparkSession, bids_path: str, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Split a bid file into two new Parquet folders, and return the `line` and `reason` of each quarantined record."""
    require_non_blank(
        bids_path=bids_path, valid_path=valid_path, quarantine_path=quarantine_path
    )
    reason = F.when(F.col("is_malformed"), "malformed").otherwise(
        get_rejection_reason()
    )
    validated = read_with_raw_lines(spark, bids_path, BID_FIELDS).withColumn(
        "reason", reason
    )
    is_rejected = F.isnotnull("reason")
    # Cache so that the file is parsed only once. The raw line is cached only for rejected records.
    with cached(
        validated.withColumn("line", F.when(is_rejected, F.col("line")))
    ) as records:
        records.filter(~is_rejected).select(
            bid_time(), "trader_id", "vehicle_id"
        ).write.parquet(valid_path)
        return _write_and_reload(
            records.filter(is_rejected).select("line", "reason"), quarantine_path
        )


def quarantine_traders(raw_traders: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the trader records that yield no category to a new Parquet folder, and return them with their reasons."""
    require_non_blank(quarantine_path=quarantine_path)
    return _write_and_reload(get_rejected_traders(raw_traders), quarantine_path)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
