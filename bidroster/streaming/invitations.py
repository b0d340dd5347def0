"""A streaming job that issues individual invitations, with a daily limit per trader."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.functions.times import DAY, utc_date
from bidroster.operators.joins import skew_safe_join
from bidroster.operators.ordering import top_n_per_group
from bidroster.operators.snapshots import explode_ranked_lists, get_latest_snapshot
from bidroster.operators.vehicles import parse_vehicles
from bidroster.sources.streams import Source
from bidroster.storage.history import SnapshotHistory
from bidroster.storage.weekly_log import WeeklyLog, get_affected_weeks
from bidroster.streaming.runtime import StatefulJob, deduplicate_stream

_DAILY_CAP_KEY = ["trader_id", "invite_day"]
_START_OF_DAY = f"bigint(unix_date(invite_day)) * {DAY}"


@dataclass(frozen=True, kw_only=True)
class CappedInvitationsJob(StatefulJob):
    """Offer each vehicle once to its category's top traders, granting each the first `daily_limit` offers per day.

    Days are based on event time (`sent_at`), so a late message counts against the quota of the day it was sent. Quota
    usage is derived from the granted invitations, so the two cannot drift apart after a restart.
    """

    messages: Source
    path: str
    history: SnapshotHistory = SnapshotHistory()
    daily_limit: int = 5

    @property
    def granted(self) -> WeeklyLog:
        """The granted invitations. `slot` is a 1-based sequence number per trader and day."""
        schema = "trader_id string, invite_day date, slot int, message_id bigint, vehicle_id string"
        return WeeklyLog(self.path, schema, _START_OF_DAY)

    def stream(self, spark: SparkSession) -> DataFrame:
        self.history.require_snapshot(spark)
        vehicles_df = parse_vehicles(
            self.messages.subscribe(spark, self.checkpoint)
        ).filter(F.isnotnull("vehicle_id"))
        offer = F.struct(
            "message_id",
            "category",
            utc_date(F.unix_seconds("sent_at")).alias("invite_day"),
        )
        return deduplicate_stream(
            vehicles_df, ["vehicle_id"], F.min(offer).alias("offer")
        ).select("vehicle_id", "offer.*")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # All traders in a category get the same offers, so only its first `daily_limit` per day can ever be granted.
        candidates_df = top_n_per_group(
            batch_df,
            ["category", "invite_day"],
            ["message_id"],
            self.daily_limit,
            "turn",
        )
        top_traders_df = explode_ranked_lists(
            get_latest_snapshot(self.history.read(spark))
        )
        offers_df = skew_safe_join(candidates_df, top_traders_df, "category")
        ranked_offers_df = top_n_per_group(
            offers_df, _DAILY_CAP_KEY, ["message_id"], self.daily_limit, "turn"
        )
        granted_df = self.granted.read(
            spark, get_affected_weeks(batch_df, _START_OF_DAY), up_to=batch_id - 1
        )
        quota_usage_df = granted_df.groupBy(*_DAILY_CAP_KEY).agg(
            F.max("slot").alias("used")
        )
        slots_df = ranked_offers_df.join(
            quota_usage_df, _DAILY_CAP_KEY, "left"
        ).withColumn("slot", F.col("turn") + F.coalesce("used", F.lit(0)))
        self.granted.append(
            slots_df.filter(F.col("slot") <= self.daily_limit), batch_id
        )
