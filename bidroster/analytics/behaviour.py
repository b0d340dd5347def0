"""Bidding sessions, bid rates and burst detection. `bids` must be valid and deduplicated.

Bids can be heavily skewed by trader, so no function here sorts all of a trader's bids in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidroster.functions.aggregates import sum_if
from bidroster.functions.times import DAY, MINUTE, period
from bidroster.operators.joins import skew_safe_join, repartition_by_keys

BURST_SIZE = 10


def sessionize_bids(bids: DataFrame, max_gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Group each trader's bids into sessions, starting a new one after a gap of more than `max_gap_seconds`.

    All bids in a time bucket of that length belong to the same session. Sessions are therefore computed over the
    trader's non-empty buckets (at most 48 per day by default) and then joined back to the bids.
    """
    bucketed_bids = bids.withColumn("slot", period("bid_time", max_gap_seconds))
    trader_window = Window.partitionBy("trader_id").orderBy("slot")
    is_same_session = (
        F.col("first") - F.lag("last").over(trader_window) <= max_gap_seconds
    )
    bucket_sessions = (
        bucketed_bids.groupBy("trader_id", "slot")
        .agg(F.min("bid_time").alias("first"), F.max("bid_time").alias("last"))
        .withColumn("opening", F.when(is_same_session, None).otherwise(F.col("first")))
        .select(
            "trader_id",
            "slot",
            F.max("opening").over(trader_window).alias("session_start"),
        )
    )
    return (
        skew_safe_join(bucketed_bids, bucket_sessions, ["trader_id", "slot"])
        .groupBy("trader_id", "session_start")
        .agg(
            F.max("bid_time").alias("session_end"),
            F.count("*").alias("n_bids"),
            F.count_distinct("vehicle_id").alias("n_vehicles"),
        )
    )


def pace(
    bids: DataFrame, window_seconds: int = MINUTE, burst_size: int = BURST_SIZE
) -> DataFrame:
    """Return each trader's peak load, when it was first reached, and the number of bids with load >= `burst_size`.

    A bid's load is its trader's rolling bid count over the trailing `window_seconds`. Loads are computed per time
    block, with the end of the previous block replicated into each. The per-second count and the rolling sum share
    one shuffle, and the window has at most one row per second.
    """
    block_length = max(DAY, window_seconds)
    bid_block = period("bid_time", block_length)
    overlapping_blocks = F.sequence(
        bid_block, period(F.col("bid_time") + (window_seconds - 1), block_length)
    )
    trailing_window = (
        Window.partitionBy("trader_id", "block")
        .orderBy("bid_time")
        .rangeBetween(1 - window_seconds, 0)
    )
    earliest_peak = F.min(F.struct((-F.col("load")).alias("by_load"), "bid_time"))
    replicated_bids = bids.select(
        "trader_id", "bid_time", F.explode(overlapping_blocks).alias("block")
    )
    return (
        repartition_by_keys(replicated_bids, "trader_id", "block")
        .groupBy("trader_id", "block", "bid_time")
        .count()
        .withColumn("load", F.sum("count").over(trailing_window))
        .filter(F.col("block") == bid_block)
        .groupBy("trader_id")
        .agg(
            F.sum("count").alias("bid_count"),
            F.max("load").alias("peak_load"),
            earliest_peak["bid_time"].alias("peak_time"),
            sum_if(F.col("load") >= burst_size, F.col("count")).alias("burst_bids"),
        )
    )


def detect_bursts(
    bids: DataFrame, window_seconds: int = MINUTE, burst_size: int = BURST_SIZE
) -> DataFrame:
    """Return the `pace` metrics of traders who placed at least `burst_size` bids within `window_seconds`."""
    return pace(bids, window_seconds, burst_size).filter(
        F.col("peak_load") >= burst_size
    )
