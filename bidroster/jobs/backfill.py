"""Backfill all scheduled ranking runs in a time range with a single pass over the bids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidroster.functions.times import HOUR
from bidroster.operators.bids import BID_KEY, filter_valid_bids
from bidroster.operators.ranking import (
    LIST_SIZE,
    collect_ranked_lists,
    join_trader_categories,
    rank_top_traders,
)
from bidroster.operators.snapshots import RUN_TIMESTAMP_COL
from bidroster.operators.traders import explode_specialisations
from bidroster.storage.history import SnapshotHistory
from bidroster.validation import require_integer

RUN_INTERVAL = 12 * HOUR
_MICROS_PER_SECOND = 1_000_000


def backfill_snapshots(
    delivered_bids: DataFrame,
    raw_traders: DataFrame,
    schedule: range,
    list_size: int = LIST_SIZE,
) -> DataFrame:
    """Compute a snapshot for every run time in `schedule`, each using the bids delivered by that time.

    Cumulative counts never decrease, so a trader's count can only make a list if it ranks in the top N of the counts
    reached in the same run. Only those candidates are forward-filled, which avoids expanding every trader to every run.
    """
    offset_micros = F.unix_micros("delivered_at") - schedule.start * _MICROS_PER_SECOND
    first_visible_run = F.greatest(
        F.ceil(offset_micros / (schedule.step * _MICROS_PER_SECOND)), F.lit(0)
    ).alias("run")
    available_bids = delivered_bids.filter(
        F.col("delivered_at") <= F.timestamp_seconds(F.lit(schedule[-1]))
    )
    new_bid_counts = (
        filter_valid_bids(available_bids, first_visible_run)
        .groupBy(*BID_KEY)
        .agg(F.min("run").alias("run"))
        .groupBy("trader_id", "run")
        .count()
    )
    # A trader has at most one row per run here.
    trader_window = Window.partitionBy("trader_id").orderBy("run")
    cumulative_counts = new_bid_counts.select(
        "trader_id",
        "run",
        F.sum("count").over(trader_window).alias("category_value"),
        (F.lead("run", default=len(schedule)).over(trader_window) - 1).alias(
            "holds_until"
        ),
    )
    group_cols = ("run", "category")
    candidates = rank_top_traders(
        join_trader_categories(cumulative_counts, explode_specialisations(raw_traders)),
        list_size,
        within=group_cols,
    )
    forward_filled = candidates.withColumn(
        "run", F.explode(F.sequence("run", "holds_until"))
    )
    run_time = F.timestamp_seconds(schedule.start + F.col("run") * schedule.step)
    return (
        collect_ranked_lists(
            rank_top_traders(forward_filled, list_size, within=group_cols), group_cols
        )
        .withColumn(RUN_TIMESTAMP_COL, run_time)
        .drop("run")
    )


def backfill(
    delivered_bids: DataFrame,
    raw_traders: DataFrame,
    history: SnapshotHistory,
    first_run: int,
    last_run: int,
    list_size: int = LIST_SIZE,
    interval: int = RUN_INTERVAL,
) -> int:
    """Append the runs from `first_run` to `last_run` that are missing from the history, and return their count."""
    require_integer(
        first_run=first_run, last_run=last_run, list_size=list_size, interval=interval
    )
    if interval <= 0 or last_run < first_run:
        raise ValueError(
            "the interval must be positive and the last run must not precede the first"
        )
    spark = delivered_bids.sparkSession
    history.create(spark)
    expected_runs = spark.range(first_run, last_run + 1, interval).withColumn(
        RUN_TIMESTAMP_COL, F.timestamp_seconds("id")
    )
    missing_runs = expected_runs.join(
        history.read(spark), RUN_TIMESTAMP_COL, "left_anti"
    )
    first_missing, n_missing = missing_runs.agg(F.min("id"), F.count("id")).first()
    if n_missing:
        schedule = range(first_missing, last_run + 1, interval)
        snapshots = backfill_snapshots(delivered_bids, raw_traders, schedule, list_size)
        history.append(snapshots.join(missing_runs, RUN_TIMESTAMP_COL, "left_semi"))
    return n_missing
