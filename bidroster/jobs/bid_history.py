"""Incrementally update the clean bid history and per-trader bid counts from overlapping deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.operators.bids import BID_VALUE, deduplicate_bids
from bidroster.operators.ranking import (
    LIST_SIZE,
    join_trader_categories,
    rank_top_traders,
)
from bidroster.operators.traders import explode_specialisations
from bidroster.sources.json_lines import read_bid_file
from bidroster.storage.batches import BatchTable
from bidroster.storage.bid_store import BidStore
from bidroster.validation import require_non_blank


def read_delivery(
    spark: SparkSession, bids_path: str, delivered_at: int, packed: bool = False
) -> DataFrame:
    """Read a file's deduplicated valid bids for a `BidStore`. `delivered_at` is its arrival time in epoch seconds."""
    bids = deduplicate_bids(read_bid_file(spark, bids_path), packed=packed)
    return bids.withColumn("first_delivered", F.lit(delivered_at).cast("bigint"))


def merge_bid_file(
    spark: SparkSession, store: BidStore, bids_path: str, delivered_at: int
) -> DataFrame:
    """Insert a file's new bids into the store and return them. Merging is idempotent."""
    return store.merge(read_delivery(spark, bids_path, delivered_at, packed=True))


class IncrementalRanking:
    """A ranking that is updated with each delivery without re-aggregating the full history.

    The state consists of the clean bids, used for deduplication, and a running count per bidder. Unknown bidders are
    counted too, so a trader who appears in the trader data later is ranked with all earlier bids included.
    """

    def __init__(self, path: str):
        require_non_blank(path=path)
        self._bids = BidStore(f"{path}/bids")
        self._counts = BatchTable(
            f"{path}/counts",
            "trader_id string, category_value bigint, added_bids bigint",
        )

    def add(self, bids: DataFrame, delivery: int) -> None:
        """Add a delivery of deduplicated bids to the counts. Delivery ids must increase; replaying one is a no-op."""
        spark = bids.sparkSession
        self._bids.merge(bids, delivery)
        last_counted_id = self._counts.last_id(spark, delivery)
        if last_counted_id == delivery:
            return
        # This also recovers any delivery whose run failed after storing its bids but before updating the counts.
        new_bids = self._bids.read_batches(
            spark, range(last_counted_id + 1, delivery + 1)
        )
        increments = new_bids.select(
            "trader_id",
            F.lit(BID_VALUE).alias("category_value"),
            F.lit(1).alias("added_bids"),
        )
        counts = (
            self._counts.read(spark, [last_counted_id])
            .withColumn("added_bids", F.lit(0))
            .unionByName(increments)
            .groupBy("trader_id")
            .agg(
                F.sum("category_value").alias("category_value"),
                F.sum("added_bids").alias("added_bids"),
            )
        )
        self._counts.write(counts, delivery)

    def top_traders(
        self,
        raw_traders: DataFrame,
        list_size: int = LIST_SIZE,
        delivery: int | None = None,
    ) -> DataFrame:
        """Return the ranking as of `delivery` (default: latest). `added_bids` counts a trader's new bids in it."""
        counts = self._counts.read_last(raw_traders.sparkSession, delivery)
        ranked = rank_top_traders(
            join_trader_categories(counts, explode_specialisations(raw_traders)),
            list_size,
        )
        return ranked.select(
            "trader_id", "category", "category_value", "trader_rank", "added_bids"
        )
