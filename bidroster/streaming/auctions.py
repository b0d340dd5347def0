"""Jobs that join the announcement stream with the bid stream.

No match may be lost however late either side arrives, so a stream-stream join would need unbounded state. These jobs
store both histories as tables partitioned by week instead, and each micro-batch reads only the partitions that its
rows can match.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.functions.ids import pack_ids, unpack_ids
from bidroster.functions.times import HOUR, period
from bidroster.operators.bids import get_first_deliveries, filter_valid_bids
from bidroster.operators.joins import skew_safe_join
from bidroster.operators.vehicles import auctions, parse_vehicles
from bidroster.sources.streams import Source
from bidroster.storage.batches import BATCH_COL, BatchTable
from bidroster.storage.bid_store import BidStore
from bidroster.storage.scratch import cached
from bidroster.storage.weekly_log import (
    WeeklyLog,
    get_weeks_between,
    get_affected_weeks,
)
from bidroster.streaming.runtime import StatefulJob, StreamingJob

_MIN_TIMESTAMP = -(2**62)


def join_bids_within_horizon(
    bids_df: DataFrame, announcements_df: DataFrame, start_col: str, horizon: int
) -> DataFrame:
    """Join each announcement to its vehicle's bids within `horizon` seconds after `start_col`, adding `delay_seconds`.

    This is a bucketed range join: each interval overlaps two time buckets of `horizon` seconds, and only the bids in
    those buckets are compared with it.
    """
    start_bucket = period(start_col, horizon)
    bucketed_announcements_df = pack_ids(announcements_df).withColumn(
        "period", F.explode(F.array(start_bucket, start_bucket + 1))
    )
    bucketed_bids_df = pack_ids(bids_df).withColumn(
        "period", period("bid_time", horizon)
    )
    return unpack_ids(
        skew_safe_join(
            bucketed_bids_df, bucketed_announcements_df, ["vehicle_id", "period"]
        )
        .withColumn("delay_seconds", F.col("bid_time") - F.col(start_col))
        .filter(F.col("delay_seconds").between(0, horizon))
        .drop("period")
    )


def _get_first_and_last_bids(bids_df: DataFrame, bucket_seconds: int) -> DataFrame:
    """Return each vehicle's first and last bid time in every time bucket of `bucket_seconds`.

    An interval of that length covers the end of one bucket and the start of the next, so if it contains any of the
    vehicle's bids, it contains one of these.
    """
    return (
        bids_df.groupBy("vehicle_id", period("bid_time", bucket_seconds))
        .agg(
            F.array_distinct(F.array(F.min("bid_time"), F.max("bid_time"))).alias(
                "times"
            )
        )
        .select("vehicle_id", F.explode("times").alias("bid_time"))
    )


def _union_streams(announcements_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Union both streams so that they share micro-batches and a checkpoint. `_split_batch` separates them again."""
    return announcements_df.withColumn("is_bid", F.lit(False)).unionByName(
        deliveries_df.withColumn("is_bid", F.lit(True)), allowMissingColumns=True
    )


def _split_batch(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return batch_df.filter(~F.col("is_bid")), batch_df.filter("is_bid")


def _get_current_statuses(status_log_df: DataFrame) -> DataFrame:
    """Return the latest status for each vehicle's earliest opening time. Late messages can only make it earlier."""
    status_struct = F.struct(
        "opened_second", (-F.col("judged_in")).alias("age"), "category", "status"
    )
    latest_df = status_log_df.groupBy("vehicle_id").agg(
        F.min(status_struct).alias("verdict")
    )
    return latest_df.select(
        "vehicle_id", "verdict.category", "verdict.opened_second", "verdict.status"
    )


def _get_pending_auctions(
    status_log_df: DataFrame, new_auctions_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the auctions with no known bid before their deadline, with packed IDs.

    An auction announced in this batch is treated as its vehicle's latest status record, with a null status.
    """
    combined_df = status_log_df.unionByName(
        new_auctions_df.withColumn("judged_in", F.lit(batch_id)),
        allowMissingColumns=True,
    )
    return _get_current_statuses(pack_ids(combined_df)).filter(
        ~F.col("status").eqNullSafe("active")
    )


@dataclass(frozen=True, kw_only=True)
class EarlyBidsJob(StreamingJob):
    """Emit every bid placed within `horizon` seconds after a message about its vehicle."""

    messages: Source
    bids: Source
    path: str
    horizon: int = HOUR

    @property
    def matches(self) -> BatchTable:
        """The output table, with one row per matching message and bid."""
        schema = (
            "message_id bigint, vehicle_id string, category string, trader_id string, bid_time bigint, "
            "delay_seconds bigint"
        )
        return BatchTable(f"{self.path}/matches", schema)

    def stream(self, spark: SparkSession) -> DataFrame:
        return _union_streams(
            *(
                source.subscribe(spark, self.checkpoint)
                for source in (self.messages, self.bids)
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Emit each match in the micro-batch in which the later of its two sides arrives."""
        spark = batch_df.sparkSession
        announcements_df, deliveries_df = _split_batch(batch_df)
        schema = (
            "message_id bigint, vehicle_id string, category string, sent_second bigint"
        )
        message_log = WeeklyLog(f"{self.path}/messages", schema, "sent_second")
        bid_store = BidStore(f"{self.path}/bids")
        vehicles_df = parse_vehicles(announcements_df).filter(F.isnotnull("vehicle_id"))
        message_log.append(
            vehicles_df.withColumn("sent_second", F.unix_seconds("sent_at")), batch_id
        )
        new_messages_df = message_log.read_batches(spark, [batch_id])
        new_bids_df = bid_store.merge(
            get_first_deliveries(deliveries_df, packed=True), batch_id
        )

        message_weeks = bid_store.weeks_reached(
            spark, batch_id, message_log.weeks(spark, batch_id), before=self.horizon
        )
        bid_weeks = message_log.weeks_reached(
            spark, batch_id, bid_store.weeks(spark, batch_id - 1), after=self.horizon
        )
        all_messages_df = message_log.read(spark, message_weeks, up_to=batch_id)
        old_bids_df = bid_store.read(spark, bid_weeks, up_to=batch_id - 1)
        new_bid_matches_df = join_bids_within_horizon(
            new_bids_df, all_messages_df, "sent_second", self.horizon
        )
        old_bid_matches_df = join_bids_within_horizon(
            old_bids_df, new_messages_df, "sent_second", self.horizon
        )
        self.matches.write(new_bid_matches_df.unionByName(old_bid_matches_df), batch_id)


@dataclass(frozen=True, kw_only=True)
class QuietAuctionsJob(StatefulJob):
    """Maintain an alert for each auction that received no bid in its first `patience` seconds.

    An alert is raised only once a bid delivery later than the auction's deadline has arrived. A late-arriving bid
    retracts the alert, and a late-arriving message that changes the opening time triggers re-evaluation.
    """

    messages: Source
    bids: Source
    path: str
    patience: int = 6 * HOUR

    @property
    def verdicts(self) -> WeeklyLog:
        """The auction status changelog: 'active' with a bid by the deadline, else 'waiting' and, once due, 'quiet'."""
        schema = "vehicle_id string, category string, opened_second bigint, status string, judged_in bigint"
        return WeeklyLog(f"{self.path}/verdicts", schema, "opened_second")

    def alerts(self, spark: SparkSession) -> DataFrame:
        """Return the currently open alerts."""
        return (
            _get_current_statuses(self.verdicts.read(spark))
            .filter(F.col("status") == "quiet")
            .drop("status")
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        auctions_df = auctions(self.messages.subscribe(spark, self.checkpoint))
        return _union_streams(auctions_df, self.bids.subscribe(spark, self.checkpoint))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        new_auctions_df, deliveries_df = _split_batch(batch_df)
        new_auctions_df = new_auctions_df.select(
            "vehicle_id", "category", "opened_second"
        )
        bid_log = WeeklyLog(
            f"{self.path}/bids", "vehicle_id string, bid_time bigint", "bid_time"
        )
        bid_log.append(
            _get_first_and_last_bids(filter_valid_bids(deliveries_df), self.patience),
            batch_id,
        )
        previous_cutoff, current_cutoff = self._advance_clock(deliveries_df, batch_id)

        # A status can change only in weeks that a new bid affects or in which auctions have just become due.
        due_weeks = get_weeks_between(previous_cutoff, current_cutoff)
        other_weeks = self.verdicts.weeks(spark, batch_id - 1) - due_weeks
        affected_weeks = due_weeks | bid_log.weeks_reached(
            spark, batch_id, other_weeks, before=self.patience
        )
        with cached(
            _get_pending_auctions(
                self.verdicts.read(spark, affected_weeks, up_to=batch_id - 1),
                new_auctions_df,
                batch_id,
            )
        ) as pending_df:
            # Tracked auctions were already checked against all older bids; only newly announced ones need them.
            bid_weeks = get_affected_weeks(
                pending_df.filter(F.isnull("status")),
                "opened_second",
                after=self.patience,
            )
            old_bids_df = bid_log.read(spark, bid_weeks, up_to=batch_id - 1)
            bids_df = bid_log.read_batches(spark, [batch_id]).unionByName(old_bids_df)
            changed_df = self._changed_verdicts(pending_df, bids_df, current_cutoff)
            self.verdicts.append(
                changed_df.withColumn("judged_in", F.lit(batch_id)), batch_id
            )

    def _changed_verdicts(
        self, pending_df: DataFrame, bids_df: DataFrame, cutoff: int
    ) -> DataFrame:
        """Return the auctions whose status changes given these bids and the cutoff, with their new status."""
        matched_df = join_bids_within_horizon(
            bids_df, pending_df, "opened_second", self.patience
        )
        active_df = (
            pack_ids(matched_df.select("vehicle_id"))
            .distinct()
            .withColumn("has_bid", F.lit(True))
        )
        new_status = (
            F.when(F.col("has_bid"), "active")
            .when(F.col("opened_second") < cutoff, "quiet")
            .otherwise("waiting")
        )
        changed_df = pending_df.join(active_df, "vehicle_id", "left").filter(
            ~new_status.eqNullSafe(F.col("status"))
        )
        return changed_df.withColumn("status", new_status)

    def _advance_clock(
        self, deliveries_df: DataFrame, batch_id: int
    ) -> tuple[int, int]:
        """Store the latest delivery time and return the previous and current cutoffs in epoch seconds.

        Auctions that opened before a cutoff are past their deadline.
        """
        spark = deliveries_df.sparkSession
        clock_table = BatchTable(f"{self.path}/clock", "delivered_at timestamp")
        delivery_times_df = deliveries_df.select("delivered_at").union(
            clock_table.read(spark, [batch_id - 1])
        )
        clock_table.write(
            delivery_times_df.agg(F.max("delivered_at").alias("delivered_at")), batch_id
        )
        cutoff = (
            F.ceil(F.col("delivered_at").cast("decimal(20, 6)")).cast("bigint")
            - self.patience
        )
        cutoff_by_batch = dict(
            clock_table.read_numbered(spark, [batch_id - 1, batch_id])
            .dropna()
            .select(BATCH_COL, cutoff)
            .collect()
        )
        return cutoff_by_batch.get(batch_id - 1, _MIN_TIMESTAMP), cutoff_by_batch.get(
            batch_id, _MIN_TIMESTAMP
        )
