"""Streaming jobs that enrich vehicle announcements with the traders to invite.

The snapshot history is reloaded for every micro-batch. A plain stream-static join would reuse the file listing from
query start and miss the snapshots that the ranking job appends from a separate application.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.operators.advice import (
    build_advice_message,
    advise,
    get_unmatched_messages,
)
from bidroster.operators.joins import skew_safe_join
from bidroster.operators.snapshots import get_latest_snapshot
from bidroster.operators.vehicles import parse_vehicles
from bidroster.sources.streams import Sink, Source
from bidroster.storage.batches import BatchTable
from bidroster.storage.history import SnapshotHistory
from bidroster.storage.keyed_table import KeyedTable
from bidroster.storage.scratch import cached
from bidroster.streaming.runtime import StatefulJob, StreamingJob, arrivals

# Sink schemas. A folder sink writes the columns of its own schema, while a Kafka sink sends only `value`.
ADVICE_SCHEMA = "message_id bigint, vehicle_id string, category_top_traders string, processed_timestamp bigint, value string"
DEDUPLICATED_ADVICE_SCHEMA = (
    "vehicle_id string, category string, category_top_traders string, value string"
)
DEAD_LETTERS_SCHEMA = (
    "message_id bigint, vehicle_id string, category string, reason string, value binary"
)

_DEDUP_KEY = ["vehicle_id", "category"]


@dataclass(frozen=True, kw_only=True)
class AdviceJob(StreamingJob):
    """Enrich each message with the latest top-trader list for its category.

    Unmatched messages are written to `dead_letters` with their raw payload, or dropped if it is not set.
    """

    messages: Source
    sink: Sink
    history: SnapshotHistory = SnapshotHistory()
    dead_letters: Sink | None = None

    can_skip_folder_backlog = True

    def stream(self, spark: SparkSession) -> DataFrame:
        self.history.require_snapshot(spark)
        return parse_vehicles(self.messages.subscribe(spark, self.checkpoint))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        top_traders_df = self.history.in_force(spark)
        advice_df = advise(batch_df, top_traders_df).select("*", build_advice_message())
        if self.dead_letters is None:
            self.sink.write(advice_df, batch_id)
            return
        with cached(batch_df):
            self.sink.write(advice_df, batch_id)
            self.dead_letters.write(
                get_unmatched_messages(
                    batch_df, top_traders_df, self.history.read(spark)
                ),
                batch_id,
            )


@dataclass(frozen=True, kw_only=True)
class DeduplicatedAdviceJob(StatefulJob):
    """Emit advice only once per vehicle and category, so that resent messages do not cause duplicate invitations.

    The state store tracks which keys have been seen. Keys without a top-trader list are saved as pending under the
    checkpoint, and get their advice if they are resent after a ranking run has produced a list.
    """

    messages: Source
    sink: Sink
    history: SnapshotHistory = SnapshotHistory()

    def stream(self, spark: SparkSession) -> DataFrame:
        self.history.require_snapshot(spark)
        vehicles_df = parse_vehicles(self.messages.subscribe(spark, self.checkpoint))
        return arrivals(vehicles_df.dropna(subset=_DEDUP_KEY), _DEDUP_KEY)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        schema = "vehicle_id string, category string, category_top_traders string, is_new boolean"
        pending_table = KeyedTable(
            f"{self.checkpoint}/owed",
            schema,
            _DEDUP_KEY,
            keep="category_top_traders IS NULL",
        )
        resent_df = batch_df.filter(~F.col("is_new")).join(
            pending_table.read(spark, batch_id - 1), _DEDUP_KEY, "left_semi"
        )
        snapshot_df = get_latest_snapshot(self.history.read(spark))
        top_traders_df = snapshot_df.groupBy("category").agg(
            F.max("category_top_traders").alias("category_top_traders")
        )

        # Store the join result first, so both writes below stay consistent even if a ranking run lands between retries.
        outcomes_table = BatchTable(f"{self.checkpoint}/outcomes", schema)
        outcomes_table.write(
            skew_safe_join(
                batch_df.filter("is_new").unionByName(resent_df),
                top_traders_df,
                "category",
                "left",
            ),
            batch_id,
        )
        outcomes_df = outcomes_table.read(spark, [batch_id])
        has_top_traders = F.isnotnull("category_top_traders")
        self.sink.write(
            outcomes_df.filter(has_top_traders).select("*", build_advice_message()),
            batch_id,
        )
        pending_table.upsert(
            outcomes_df.filter(F.col("is_new") != has_top_traders), batch_id
        )
