"""Streaming jobs that incrementally update tables from vehicle announcements."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.functions.times import HOUR, MINUTE
from bidroster.operators.vehicles import parse_vehicle_details, parse_vehicles
from bidroster.sources.streams import Source
from bidroster.storage.keyed_table import KeyedTable
from bidroster.streaming.runtime import StatefulJob, deduplicate_stream


@dataclass(frozen=True, kw_only=True)
class VehicleRegistryJob(StatefulJob):
    """Upsert each vehicle's latest details by event time (`sent_at`), so a late message cannot undo a correction."""

    messages: Source
    path: str

    @property
    def registry(self) -> KeyedTable:
        """The output table, with one row per vehicle."""
        schema = (
            "vehicle_id string, last_message_id bigint, category string, brand string, model string, "
            "model_year bigint, mileage bigint, first_sent_second bigint, message_count bigint"
        )
        return KeyedTable(self.path, schema, ["vehicle_id"])

    def stream(self, spark: SparkSession) -> DataFrame:
        detail_columns = ("category", "brand", "model", "model_year", "mileage")
        message_struct = F.struct(
            "sent_at", F.col("message_id").alias("last_message_id"), *detail_columns
        )
        return (
            parse_vehicle_details(self.messages.subscribe(spark, self.checkpoint))
            .filter(F.isnotnull("vehicle_id"))
            .groupBy("vehicle_id")
            .agg(
                F.max(message_struct).alias("last"),
                F.unix_seconds(F.min("sent_at")).alias("first_sent_second"),
                F.count("*").alias("message_count"),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.registry.upsert(batch.select("*", "last.*"), batch_id)


@dataclass(frozen=True, kw_only=True)
class VehicleArrivalsJob(StatefulJob):
    """Count messages and distinct vehicles per category in sliding event-time windows over `sent_at`.

    There is no watermark, so late messages are always counted in the windows they belong to.
    """

    messages: Source
    path: str
    window_seconds: int = HOUR
    slide_seconds: int = 15 * MINUTE

    @property
    def counts(self) -> KeyedTable:
        """The output table, with one row per window and category that has at least one message."""
        schema = (
            "window_start bigint, category string, n_messages bigint, n_vehicles bigint"
        )
        return KeyedTable(self.path, schema, ["window_start", "category"])

    def stream(self, spark: SparkSession) -> DataFrame:
        """Emit one row per message and window, plus an `is_vehicle` row per new vehicle in a window and category."""
        window = F.window(
            "sent_at", f"{self.window_seconds} seconds", f"{self.slide_seconds} seconds"
        )
        messages_df = (
            parse_vehicles(self.messages.subscribe(spark, self.checkpoint))
            .select(window, "category", "vehicle_id")
            .select(
                F.unix_seconds("window.start").alias("window_start"),
                "category",
                "vehicle_id",
            )
        )
        vehicles_df = deduplicate_stream(
            messages_df.filter(F.isnotnull("vehicle_id")), messages_df.columns
        )
        events_df = messages_df.withColumn("is_vehicle", F.lit(False)).union(
            vehicles_df.withColumn("is_vehicle", F.lit(True))
        )
        return events_df.drop("vehicle_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        increments_df = batch.groupBy("window_start", "category").agg(
            F.count_if(~F.col("is_vehicle")).alias("n_messages"),
            F.count_if("is_vehicle").alias("n_vehicles"),
        )
        earliest_window = batch.agg(F.min("window_start")).first()[0]
        existing_df = self.counts.read(batch.sparkSession, batch_id).filter(
            F.col("window_start") >= F.lit(earliest_window)
        )
        totals_df = (
            increments_df.withColumn("is_touched", F.lit(True))
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy("window_start", "category")
            .agg(
                F.sum("n_messages").alias("n_messages"),
                F.sum("n_vehicles").alias("n_vehicles"),
                F.bool_or("is_touched").alias("is_touched"),
            )
        )
        self.counts.upsert(totals_df.filter("is_touched"), batch_id)
