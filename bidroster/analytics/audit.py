"""Audit reports on the snapshot history. Run timestamps are truncated to whole seconds in this module."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidroster.functions.aggregates import sum_if
from bidroster.functions.times import WEEK
from bidroster.operators.snapshots import (
    RUN_TIMESTAMP_COL,
    explode_ranked_lists,
    run_epoch_seconds,
    get_run_intervals,
    join_run_as_of,
)
from bidroster.operators.traders import explode_specialisations
from bidroster.operators.vehicles import parse_vehicles


def audit_runs(snapshots: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per run with the gap since the previous run, a duplicate-write flag and message counts."""
    snapshots = _truncate_run_time_to_seconds(snapshots)
    snapshot_counts = snapshots.groupBy(RUN_TIMESTAMP_COL, "category").agg(
        F.count("*").alias("copies")
    )
    categorised_messages = parse_vehicles(messages).filter(F.isnotnull("category"))
    message_counts = (
        join_run_as_of(categorised_messages, snapshots)
        .groupBy(RUN_TIMESTAMP_COL, "category")
        .agg(F.count("*").alias("messages"))
    )
    gaps = get_run_intervals(snapshots).select(
        F.col("next_run").alias(RUN_TIMESTAMP_COL),
        (F.unix_seconds("next_run") - F.unix_seconds(RUN_TIMESTAMP_COL)).alias(
            "gap_seconds"
        ),
    )
    return (
        snapshot_counts.join(message_counts, [RUN_TIMESTAMP_COL, "category"], "full")
        .fillna(0)
        .groupBy(RUN_TIMESTAMP_COL)
        .agg(
            F.count_if(F.col("copies") > 0).alias("n_categories"),
            (F.max("copies") > 1).alias("is_doubled"),
            F.sum("messages").alias("n_messages"),
            sum_if(F.col("copies") == 0, F.col("messages")).alias("n_unserved"),
        )
        .join(gaps, RUN_TIMESTAMP_COL, "left")
        .select(
            run_epoch_seconds(),
            "n_categories",
            "is_doubled",
            "gap_seconds",
            "n_messages",
            "n_unserved",
        )
    )


def compute_rank_changes(snapshots: DataFrame) -> DataFrame:
    """Return the traders who entered, left or changed rank in each category's list between consecutive runs."""
    snapshots = _truncate_run_time_to_seconds(snapshots)
    run_intervals = get_run_intervals(snapshots).filter(F.isnotnull("next_run"))
    list_entries = explode_ranked_lists(snapshots)
    old_ranks = list_entries.join(run_intervals, RUN_TIMESTAMP_COL).select(
        F.col("next_run").alias(RUN_TIMESTAMP_COL),
        "category",
        "trader_id",
        F.col("list_rank").alias("old_rank"),
    )
    new_ranks = list_entries.filter(
        F.col(RUN_TIMESTAMP_COL) > snapshots.agg(F.min(RUN_TIMESTAMP_COL)).scalar()
    ).withColumnRenamed("list_rank", "new_rank")
    change_type = (
        F.when(F.isnull("old_rank"), "entered")
        .when(F.isnull("new_rank"), "left")
        .when(F.col("new_rank") < F.col("old_rank"), "up")
        .when(F.col("new_rank") > F.col("old_rank"), "down")
    )
    return (
        old_ranks.join(new_ranks, [RUN_TIMESTAMP_COL, "category", "trader_id"], "full")
        .select(
            run_epoch_seconds(),
            "category",
            "trader_id",
            "old_rank",
            "new_rank",
            change_type.alias("change_type"),
        )
        .filter(F.isnotnull("change_type"))
    )


def find_stale_list_entries(
    snapshot: DataFrame,
    raw_traders: DataFrame,
    bids: DataFrame,
    as_of: int,
    max_idle_seconds: int = WEEK,
) -> DataFrame:
    """Return a snapshot's list entries that are likely stale, each with the first `reason` that applies.

    The reasons are 'not_on_file', 'left_category' and 'silent' (no bid in the `max_idle_seconds` up to `as_of`).
    """
    known_traders = raw_traders.select(
        "trader_id", F.lit(True).alias("is_on_file")
    ).distinct()
    specialisations = explode_specialisations(raw_traders).withColumn(
        "is_declared", F.lit(True)
    )
    bids_as_of = bids.filter(F.col("bid_time") <= as_of)
    last_bids = bids_as_of.groupBy("trader_id").agg(
        F.max("bid_time").alias("last_bid_time")
    )
    reason = (
        F.when(F.isnull("is_on_file"), "not_on_file")
        .when(F.isnull("is_declared"), "left_category")
        .when(
            F.isnull("last_bid_time")
            | (F.col("last_bid_time") < as_of - max_idle_seconds),
            "silent",
        )
    )
    return (
        explode_ranked_lists(snapshot, ["category"])
        .join(known_traders, "trader_id", "left")
        .join(last_bids, "trader_id", "left")
        .join(specialisations, ["trader_id", "category"], "left")
        .select(
            "category",
            "list_rank",
            "trader_id",
            "last_bid_time",
            reason.alias("reason"),
        )
        .filter(F.isnotnull("reason"))
    )


def _truncate_run_time_to_seconds(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn(
        RUN_TIMESTAMP_COL, F.timestamp_seconds(F.unix_seconds(RUN_TIMESTAMP_COL))
    )
