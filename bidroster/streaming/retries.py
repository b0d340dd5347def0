"""Advice with retries: a message whose category has no top-trader list stays pending until a later run produces one."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.functions.times import DAY, period
from bidroster.operators.advice import build_advice_message
from bidroster.operators.joins import skew_safe_join
from bidroster.operators.snapshots import RUN_TIMESTAMP_COL, join_run_as_of
from bidroster.operators.vehicles import parse_vehicles
from bidroster.sources.streams import Sink, Source
from bidroster.storage.batches import BatchTable
from bidroster.storage.history import SnapshotHistory
from bidroster.streaming.runtime import StreamingJob

_MESSAGE_COLUMNS = ["message_id", "sent_at", "vehicle_id", "category"]
_MICROS_PER_SECOND = 1_000_000


def resolve_message_status(
    messages_df: DataFrame, snapshots_df: DataFrame, timeout_seconds: int
) -> DataFrame:
    """Add each message's `status`, plus the epoch seconds and top-trader list of the matching ranking run, if any.

    A message is 'answered' by the run in effect when it was sent, or 'retried' by the first run within
    `timeout_seconds` that includes its category. Otherwise it is 'waiting', and becomes 'expired' once any run exists
    after that deadline.
    """
    top_traders_df = snapshots_df.groupBy(RUN_TIMESTAMP_COL, "category").agg(
        F.max("category_top_traders").alias("category_top_traders")
    )
    run_struct = F.struct(RUN_TIMESTAMP_COL, "category_top_traders")
    # A retry window covers the message's time bucket and the next, so each group holds only the runs of two buckets.
    run_bucket = period(F.unix_seconds(RUN_TIMESTAMP_COL), timeout_seconds)
    runs_by_bucket = top_traders_df.withColumn(
        "period", F.explode(F.array(run_bucket - 1, run_bucket))
    ).groupBy("category", "period")
    sent_bucket = period(F.unix_seconds("sent_at"), timeout_seconds)
    as_of_df = join_run_as_of(messages_df, snapshots_df, "left").withColumn(
        "period", sent_bucket
    )
    joined_df = skew_safe_join(
        as_of_df,
        top_traders_df.select(RUN_TIMESTAMP_COL, "category", run_struct.alias("own")),
        [RUN_TIMESTAMP_COL, "category"],
        "left",
    )
    joined_df = skew_safe_join(
        joined_df,
        runs_by_bucket.agg(F.collect_list(run_struct).alias("ahead")),
        ["category", "period"],
        "left",
    )

    deadline = F.timestamp_micros(
        F.unix_micros("sent_at") + timeout_seconds * _MICROS_PER_SECOND
    )
    retry_run = F.array_min(
        F.filter(
            "ahead",
            lambda run: (run[RUN_TIMESTAMP_COL] > F.col("sent_at"))
            & (run[RUN_TIMESTAMP_COL] <= deadline),
        )
    )
    status = (
        F.when(F.isnotnull("own"), "answered")
        .when(F.isnotnull("answer"), "retried")
        .when(snapshots_df.agg(F.max(RUN_TIMESTAMP_COL)).scalar() > deadline, "expired")
        .otherwise("waiting")
    )
    resolved_df = joined_df.withColumn("answer", F.coalesce("own", retry_run))
    run_epoch_seconds = F.unix_seconds(f"answer.{RUN_TIMESTAMP_COL}").alias(
        RUN_TIMESTAMP_COL
    )
    return resolved_df.select(
        *messages_df.columns,
        status.alias("status"),
        run_epoch_seconds,
        "answer.category_top_traders",
    )


@dataclass(frozen=True, kw_only=True)
class RetryingAdviceJob(StreamingJob):
    """Emit advice for messages that have a category, as determined by `resolve_message_status`.

    The job can start before the first ranking run. New runs trigger a micro-batch just as new messages do, so pending
    messages are retried without being resent.
    """

    messages: Source
    sink: Sink
    history: SnapshotHistory = SnapshotHistory()
    patience: int = 3 * DAY

    def statuses(self, spark: SparkSession) -> DataFrame:
        """Return every message processed so far with its current status."""
        resolved_df = self._outcomes.read(spark).filter(F.col("status") != "waiting")
        return resolved_df.union(
            self._outcomes.read_last(spark).filter(F.col("status") == "waiting")
        ).drop("sent_at")

    def stream(self, spark: SparkSession) -> DataFrame:
        self.history.create(spark)
        vehicles_df = parse_vehicles(
            self.messages.subscribe(spark, self.checkpoint)
        ).select(*_MESSAGE_COLUMNS)
        return vehicles_df.unionByName(
            self.history.subscribe(spark).select(RUN_TIMESTAMP_COL),
            allowMissingColumns=True,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        pending_df = self._outcomes.read(spark, [batch_id - 1]).filter(
            F.col("status") == "waiting"
        )
        unresolved_df = (
            batch_df.filter(F.isnotnull("category"))
            .select(*_MESSAGE_COLUMNS)
            .union(pending_df.select(*_MESSAGE_COLUMNS))
        )
        self._outcomes.write(
            resolve_message_status(
                unresolved_df, self.history.read(spark), self.patience
            ),
            batch_id,
        )
        matched_df = self._outcomes.read(spark, [batch_id]).filter(
            F.col("status").isin("answered", "retried")
        )
        self.sink.write(matched_df.select("*", build_advice_message()), batch_id)

    @property
    def _outcomes(self) -> BatchTable:
        """The statuses computed by each batch, for both its new messages and those still pending."""
        schema = (
            "message_id bigint, sent_at timestamp, vehicle_id string, category string, status string, "
            "processed_timestamp bigint, category_top_traders string"
        )
        return BatchTable(
            f"{self.checkpoint}/outcomes", schema, partition_by=("status",)
        )
