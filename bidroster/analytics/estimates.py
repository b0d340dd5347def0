"""Approximate aggregations using sketches. Each task shuffles bounded-size summaries instead of its rows.

Unless stated otherwise, `bids` must be valid and may contain duplicates.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidroster.functions.times import utc_date
from bidroster.operators.joins import skew_safe_join
from bidroster.operators.ranking import (
    LIST_SIZE,
    join_trader_categories,
    rank_top_traders,
)

# 2 ** 14 HLL registers give a 0.8% standard error in at most 16 KiB. Low-cardinality sketches are exact and far smaller.
_REGISTER_BITS = 14
_MERGE_SALT_BUCKETS = 256


def _merged_sketch_estimate(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, because the estimate of an unmerged sketch depends on row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_top_traders(
    bids: DataFrame, specialisations: DataFrame, list_size: int = LIST_SIZE
) -> DataFrame:
    """Rank the top traders by approximate distinct bid count, avoiding the shuffle needed to deduplicate bids."""
    sketch = F.hll_sketch_agg(F.xxhash64("bid_time", "vehicle_id"), _REGISTER_BITS)
    estimated_values = bids.groupBy("trader_id").agg(
        _merged_sketch_estimate(sketch).alias("estimated_value")
    )
    return rank_top_traders(
        join_trader_categories(estimated_values, specialisations),
        list_size,
        by=("estimated_value",),
    )


def build_daily_bidder_sketches(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Build an HLL sketch of `bidders` per category and day, to merge over any period without rereading the bids."""
    daily_bidders = bids.select(
        "vehicle_id",
        utc_date("bid_time").alias("bid_day"),
        F.xxhash64("trader_id").alias("bidder"),
    )
    return (
        skew_safe_join(
            daily_bidders.distinct(),
            auctions.filter(F.isnotnull("category")),
            "vehicle_id",
        )
        .groupBy("category", "bid_day")
        .agg(F.hll_sketch_agg("bidder", _REGISTER_BITS).alias("bidders"))
    )


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bidders for each day that has a sketch and for the seven-day window ending on that day."""
    same_day_estimate = F.when(
        F.col("days_later") == 0, _merged_sketch_estimate(F.col("bidders"))
    )
    return (
        sketches.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("category", F.date_add("bid_day", "days_later").alias("bid_day"))
        .agg(
            F.max(same_day_estimate).alias("day_bidders"),
            _merged_sketch_estimate(F.hll_union_agg("bidders")).alias("week_bidders"),
        )
        .filter(F.isnotnull("day_bidders"))
    )


def find_heavy_hitters(bids: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all traders with at least `min_share` of the rows in one pass. None with under half that share is returned.

    The error of a frequent-items sketch with m counters is at most 3.5 / m of all rows, here under a quarter of
    `min_share`. Partial sketches are merged in two stages so that no single task receives them all.
    """
    num_counters = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("trader_id"), F.lit(num_counters)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(top_k)
    )
    return (
        bids.withColumn(
            "lane", F.pmod(F.spark_partition_id(), F.lit(_MERGE_SALT_BUCKETS))
        )
        .groupBy("lane")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.lit("all lanes"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(
            F.inline(frequent_items).alias("trader_id", "estimated_rows"), "total_rows"
        )
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
    )


def estimate_delay_quantiles(
    bids: DataFrame, auctions: DataFrame, accuracy: int = 5000
) -> DataFrame:
    """Estimate per-category percentiles of the seconds from auction opening to each bid.

    `bids` must be deduplicated. The relative rank error is at most 1 / `accuracy`.
    """
    percentiles = (50, 90, 99)
    delay = F.col("bid_time") - F.col("opened_second")
    quantiles = F.percentile_approx(
        delay, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        skew_safe_join(bids, auctions.filter(F.isnotnull("category")), "vehicle_id")
        .filter(delay >= 0)
        .groupBy("category")
        .agg(
            F.count("*").alias("n_bids"),
            *(
                quantiles[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
