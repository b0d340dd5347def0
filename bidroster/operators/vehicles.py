"""Parse vehicle announcements. All functions support both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidroster.functions.json_texts import CORRUPT_RECORD_COLUMN, json_object
from bidroster.functions.texts import integer_or_null


def _parse_payload(messages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a `payload` struct of the given top-level fields as strings, or null if `value` is not a UTF-8 JSON object."""
    # Spark inlines projected expressions into downstream filters; using a generator ensures the JSON is parsed once.
    parsed_df = messages_df.withColumn(
        "payload", F.explode(json_object(F.col("value").cast("string"), fields))
    )
    return parsed_df.withColumn(
        "payload",
        F.when(F.isnull(F.col("payload")[CORRUPT_RECORD_COLUMN]), F.col("payload")),
    )


def parse_vehicles(messages_df: DataFrame) -> DataFrame:
    """Add `is_object`, `vehicle_id` and `category`, the only fields needed for advice. Values are not validated."""
    payload = F.col("payload")
    return (
        _parse_payload(messages_df, ("vehicle_id", "category"))
        .withColumns(
            {
                "is_object": payload.isNotNull(),
                "vehicle_id": payload["vehicle_id"],
                "category": payload["category"],
            }
        )
        .drop("payload")
    )


def parse_vehicle_details(messages_df: DataFrame) -> DataFrame:
    """Add the `parse_vehicles` columns plus `brand`, `model` and the integer columns `model_year` and `mileage`."""
    payload = F.col("payload")
    string_fields = ("vehicle_id", "category", "brand", "model")
    return (
        _parse_payload(messages_df, (*string_fields, "year", "mileage"))
        .withColumns(
            {
                "is_object": payload.isNotNull(),
                **{field: payload[field] for field in string_fields},
                "model_year": integer_or_null(payload["year"]),
                "mileage": integer_or_null(payload["mileage"]),
            }
        )
        .drop("payload")
    )


def auctions(messages_df: DataFrame) -> DataFrame:
    """Return one row per vehicle, taking `sent_at`, `opened_second` and `category` from its earliest message."""
    return _get_first_announcements(parse_vehicles(messages_df), ("category",))


def get_detailed_auctions(messages_df: DataFrame) -> DataFrame:
    """Return the `auctions` columns plus the brand, model, year and mileage from each vehicle's earliest message."""
    return _get_first_announcements(
        parse_vehicle_details(messages_df),
        ("category", "brand", "model", "model_year", "mileage"),
    )


def _get_first_announcements(
    vehicles_df: DataFrame, detail_cols: Sequence[str]
) -> DataFrame:
    return (
        vehicles_df.filter(F.isnotnull("vehicle_id"))
        .groupBy("vehicle_id")
        .agg(F.min(F.struct("sent_at", "message_id", *detail_cols)).alias("first"))
        .select(
            "vehicle_id",
            "first.*",
            F.unix_seconds("first.sent_at").alias("opened_second"),
        )
        .drop("message_id")
    )
