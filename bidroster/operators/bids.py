"""Validate and deduplicate raw bid records for use by all jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidroster.functions.ids import pack_ids
from bidroster.functions.texts import has_id_length

BID_KEY = ["bid_time", "trader_id", "vehicle_id"]

# Bid timestamps are epoch seconds with exactly ten characters. All bids have the same value.
TIMESTAMP_LENGTH = 10
BID_VALUE = 1


def _has_timestamp_length() -> Column:
    return F.length("bidding_timestamp") == TIMESTAMP_LENGTH


def _has_integer_timestamp() -> Column:
    return F.col("bidding_timestamp").rlike(r"\A[+-]?[0-9]+\z")


def is_valid_bid(strict: bool = False) -> Column:
    """Return a predicate for whether a raw record is a valid bid. A null result means invalid.

    With `strict`, a record with valid field lengths but a non-integer timestamp fails the job.
    """
    has_valid_lengths = (
        _has_timestamp_length()
        & has_id_length("trader_id")
        & has_id_length("vehicle_id")
    )
    if not strict:
        return has_valid_lengths & _has_integer_timestamp()
    timestamp_error = F.raise_error(
        F.format_string("bidding_timestamp '%s' is not an integer", "bidding_timestamp")
    )
    return F.when(
        has_valid_lengths & ~_has_integer_timestamp(), timestamp_error
    ).otherwise(has_valid_lengths)


def get_rejection_reason() -> Column:
    """Return the first validation rule that a raw record fails, or null for a valid bid."""
    return (
        F.when(
            F.isnull("bidding_timestamp")
            | F.isnull("trader_id")
            | F.isnull("vehicle_id"),
            "missing_field",
        )
        .when(~_has_timestamp_length(), "timestamp_length")
        .when(~has_id_length("trader_id"), "trader_id_length")
        .when(~has_id_length("vehicle_id"), "vehicle_id_length")
        .when(~_has_integer_timestamp(), "timestamp_not_integer")
    )


def bid_time() -> Column:
    """Cast a valid raw record's timestamp to bigint, so that '+000000001' and '0000000001' compare equal."""
    return F.col("bidding_timestamp").try_cast("bigint").alias("bid_time")


def delivered_second() -> Column:
    """Return a raw record's delivery time in whole epoch seconds."""
    return F.unix_seconds("delivered_at").alias("delivered_second")


def filter_valid_bids(
    raw_df: DataFrame, *extra_cols: Column, strict: bool = False, packed: bool = False
) -> DataFrame:
    """Select `bid_time`, `trader_id`, `vehicle_id` and `extra_cols` from the valid records, keeping duplicates.

    With `packed`, here and in the functions below, ids are encoded by `pack_ids`, which roughly halves shuffle size.
    """
    bids = raw_df.filter(is_valid_bid(strict)).select(
        bid_time(), "trader_id", "vehicle_id", *extra_cols
    )
    return pack_ids(bids) if packed else bids


def deduplicate_bids(
    raw_df: DataFrame, strict: bool = False, packed: bool = False
) -> DataFrame:
    """Return one row per distinct valid bid, with its `bid_value`.

    The shuffle uses the full bid key, so a high-volume trader or vehicle does not cause skew, and duplicates are
    combined map-side before the shuffle.
    """
    return (
        filter_valid_bids(raw_df, strict=strict, packed=packed)
        .distinct()
        .withColumn("bid_value", F.lit(BID_VALUE))
    )


def get_bid_values(
    raw_df: DataFrame, strict: bool = False, packed: bool = False
) -> DataFrame:
    """Return one (`trader_id`, `bid_value`) row per distinct bid, so a trader with five bids has five equal rows."""
    return deduplicate_bids(raw_df, strict, packed).select("trader_id", "bid_value")


def get_first_deliveries(raw_df: DataFrame, packed: bool = False) -> DataFrame:
    """Return one row per distinct bid, with its earliest delivery time in epoch seconds as `first_delivered`."""
    bids = filter_valid_bids(raw_df, delivered_second(), packed=packed)
    return bids.groupBy(*BID_KEY).agg(
        F.min("delivered_second").alias("first_delivered")
    )


def get_trader_vehicle_pairs(bids: DataFrame) -> DataFrame:
    """Return the distinct (`trader_id`, `vehicle_id`) pairs in `bids`."""
    return bids.select("trader_id", "vehicle_id").distinct()
