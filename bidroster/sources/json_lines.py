"""Readers for the JSON Lines files in which bids and traders are delivered.

An object yields one record, an array of objects yields one record per element, and blank lines are skipped. Any other
line yields one all-null record. Numbers are read as strings, exactly as they appear in the file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.functions.json_texts import (
    JSON_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    is_malformed,
    parse_json_objects,
)
from bidroster.sources.schemas import (
    BID_FIELDS,
    LINES_SCHEMA,
    TRADER_FIELDS,
    build_string_schema,
)
from bidroster.validation import require_non_blank

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_ARRAY_START_PATTERN = rf"\A{_BYTE_ORDER_MARK}?[ \t\r]*+\["


def read_bid_file(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read raw, unvalidated bid records."""
    require_non_blank(bids_path=path)
    return _read_records(spark, path, BID_FIELDS)


def read_trader_file(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read raw, unvalidated trader records, omitting the unused `name` field."""
    require_non_blank(traders_path=path)
    return _read_records(spark, path, TRADER_FIELDS)


def read_with_raw_lines(
    spark: SparkSession, path: str | list[str], fields: Sequence[str]
) -> DataFrame:
    """Read the same records as the readers above, each with its raw `line` and an `is_malformed` flag."""
    lines = _read_lines(spark, path).filter(F.col("line").rlike(r"[^ \t\r]"))
    parsed_objects = F.coalesce(
        parse_json_objects(_strip_byte_order_mark(), fields), F.array(F.lit(None))
    )
    records = lines.select("line", F.explode(parsed_objects).alias("record"))
    return records.select("line", F.isnull("record").alias("is_malformed"), "record.*")


def _read_records(
    spark: SparkSession, path: str | list[str], fields: Sequence[str]
) -> DataFrame:
    """Read records without their raw lines using Spark's JSON reader, which is twice as fast as `read_with_raw_lines`.

    That reader may recover several rows from a malformed array, so a second scan emits one all-null row per such line,
    matching `read_with_raw_lines`. If a job keeps only valid records, Spark prunes the second scan from the plan.
    """
    records = (
        spark.read.schema(build_string_schema(*fields, CORRUPT_RECORD_COLUMN))
        .options(**JSON_OPTIONS)
        .json(path, lineSep="\n")
    )
    # Spark also recovers the leading fields of some malformed objects. Partial records are unreliable, so null them out.
    field_cols = (
        F.when(F.isnull(CORRUPT_RECORD_COLUMN), F.col(field)).alias(field)
        for field in fields
    )
    # Spark rejects queries that read only the corrupt record column, as a count would, so reference a data field too.
    corrupt_line = F.coalesce(
        CORRUPT_RECORD_COLUMN, F.substring(fields[0], 1, 0), F.lit("")
    )
    parsed_records = records.filter(~corrupt_line.rlike(_ARRAY_START_PATTERN)).select(
        *field_cols
    )
    malformed_arrays = _read_lines(spark, path).filter(
        F.col("line").rlike(_ARRAY_START_PATTERN)
        & is_malformed(_strip_byte_order_mark())
    )
    return parsed_records.unionByName(
        malformed_arrays.select(), allowMissingColumns=True
    )


def _read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.schema(LINES_SCHEMA).text(path, lineSep="\n")


def _strip_byte_order_mark() -> Column:
    """Strip a leading byte order mark from the `line` column, as Spark's JSON reader does."""
    return F.regexp_replace("line", rf"\A{_BYTE_ORDER_MARK}", "")
