"""Data quality reports on where rows, traders or vehicles are dropped between the input and the recommendations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidroster.functions.aggregates import sum_if
from bidroster.functions.texts import (
    has_id_length,
    normalise_spelling,
    split_categories,
)
from bidroster.functions.times import HOUR
from bidroster.operators.bids import (
    BID_KEY,
    bid_time,
    delivered_second,
    deduplicate_bids,
    is_valid_bid,
)
from bidroster.operators.traders import explode_specialisations
from bidroster.operators.vehicles import parse_vehicles


def compute_delivery_quality(
    delivered_bids: DataFrame, late_threshold_seconds: int = 12 * HOUR
) -> DataFrame:
    """Count each delivery's rows as invalid, duplicated within the delivery, redelivered or new.

    `n_late` counts the new bids that were placed more than `late_threshold_seconds` before the delivery.
    """
    # Invalid rows collapse to one null bid key, so each window partition below has at most one row per delivery.
    bid_key = F.when(is_valid_bid(), F.struct(bid_time(), "trader_id", "vehicle_id"))
    keyed_bids = delivered_bids.select(bid_key.alias("bid"), delivered_second()).select(
        "bid.*", "delivered_second"
    )
    is_valid = F.isnotnull("bid_time")
    is_new = is_valid & (F.col("delivered_second") == F.col("first_delivered"))
    return (
        keyed_bids.groupBy(*BID_KEY, "delivered_second")
        .count()
        .withColumn(
            "first_delivered",
            F.min("delivered_second").over(Window.partitionBy(*BID_KEY)),
        )
        .groupBy("delivered_second")
        .agg(
            F.sum("count").alias("n_rows"),
            sum_if(~is_valid, F.col("count")).alias("n_invalid"),
            sum_if(is_valid, F.col("count") - 1).alias("n_repeated"),
            F.count_if(is_valid & ~is_new).alias("n_redelivered"),
            F.count_if(is_new).alias("n_new"),
            F.count_if(
                is_new
                & (
                    F.col("delivered_second") - F.col("bid_time")
                    > late_threshold_seconds
                )
            ).alias("n_late"),
        )
    )


def reconcile_traders(raw_bids: DataFrame, raw_traders: DataFrame) -> DataFrame:
    """Reconcile bidders with the traders table, adding a `status` that says whether each is ranked and if not, why."""
    bidders = (
        deduplicate_bids(raw_bids)
        .groupBy("trader_id")
        .agg(F.count("*").alias("bid_count"))
    )
    known_traders = (
        raw_traders.filter(has_id_length("trader_id"))
        .select(
            "trader_id",
            F.explode_outer(split_categories("specialised_categories")).alias(
                "category"
            ),
        )
        .groupBy("trader_id")
        .agg(F.count_distinct("category").alias("category_count"))
    )
    status = (
        F.when(F.isnull("category_count"), "unknown")
        .when(F.col("category_count") == 0, "no_category")
        .when(F.isnull("bid_count"), "idle")
        .otherwise("ranked")
    )
    return (
        bidders.join(known_traders, "trader_id", "full")
        .withColumn("status", status)
        .fillna(0)
    )


def match_category_spellings(
    raw_traders: DataFrame, messages: DataFrame, official_categories: DataFrame
) -> DataFrame:
    """Return each category spelling with its usage counts and the official category it matches after normalisation."""
    trader_counts = (
        explode_specialisations(raw_traders)
        .groupBy("category")
        .agg(F.count("*").alias("trader_count"))
    )
    categorised_messages = parse_vehicles(messages).filter(F.isnotnull("category"))
    message_counts = categorised_messages.groupBy("category").agg(
        F.count("*").alias("message_count")
    )
    suggestions = official_categories.groupBy(
        normalise_spelling("category").alias("loose")
    ).agg(F.min("category").alias("suggestion"))
    return (
        trader_counts.join(message_counts, "category", "full")
        .join(
            official_categories.withColumn("is_official", F.lit(True)),
            "category",
            "full",
        )
        .fillna({"trader_count": 0, "message_count": 0, "is_official": False})
        .withColumn("loose", normalise_spelling("category"))
        .join(suggestions, "loose", "left")
        .drop("loose")
    )
