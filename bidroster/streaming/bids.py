"""Streaming jobs that process bid deliveries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.functions.times import DAY
from bidroster.jobs.bid_history import IncrementalRanking
from bidroster.operators.bids import (
    bid_time,
    delivered_second,
    get_first_deliveries,
    get_rejection_reason,
)
from bidroster.operators.ranking import LIST_SIZE
from bidroster.sources import schemas
from bidroster.sources.streams import Source
from bidroster.storage.batches import BatchTable
from bidroster.storage.bid_store import BidStore
from bidroster.streaming.runtime import StreamingJob


@dataclass(frozen=True, kw_only=True)
class BidIngestJob(StreamingJob):
    """Deduplicate and store valid, on-time bids, and quarantine the rejected rows.

    A row is on time if its bid was placed at most `max_delay` seconds before its own delivery, and not after it.
    A watermark would compare rows to the latest timestamp seen, so one far-future bid would drop all the rest.
    """

    bids: Source
    path: str
    max_delay: int = 2 * DAY

    @property
    def clean(self) -> BidStore:
        """The accepted bids."""
        return BidStore(f"{self.path}/clean")

    @property
    def set_aside(self) -> BatchTable:
        """The quarantine table of invalid, early and late rows as received, each with its rejection reason."""
        return BatchTable(
            f"{self.path}/set_aside", f"{schemas.DELIVERED_BIDS_SCHEMA}, reason string"
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        delay = delivered_second() - bid_time()
        timing_reason = F.when(delay < 0, "too_early").when(
            delay > self.max_delay, "too_late"
        )
        deliveries_df = self.bids.subscribe(spark, self.checkpoint)
        return deliveries_df.withColumn(
            "reason", F.coalesce(get_rejection_reason(), timing_reason)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.set_aside.write(batch_df.filter(F.isnotnull("reason")), batch_id)
        self.clean.merge(
            get_first_deliveries(batch_df.filter(F.isnull("reason")), packed=True),
            batch_id,
        )


@dataclass(frozen=True, kw_only=True)
class LiveRankingJob(StreamingJob):
    """Publish the top traders per category after every micro-batch of bids. `traders` holds the raw trader records."""

    bids: Source
    traders: DataFrame
    path: str
    list_size: int = LIST_SIZE

    @property
    def rankings(self) -> BatchTable:
        """The output table, with one full ranking per batch. Use `read_last` to get the current one."""
        schema = (
            "trader_id string, category string, category_value bigint, trader_rank int"
        )
        return BatchTable(f"{self.path}/rankings", schema)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.bids.subscribe(spark, self.checkpoint)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        ranking = IncrementalRanking(f"{self.path}/state")
        ranking.add(get_first_deliveries(batch_df, packed=True), batch_id)
        self.rankings.write(
            ranking.top_traders(self.traders, self.list_size, batch_id), batch_id
        )
