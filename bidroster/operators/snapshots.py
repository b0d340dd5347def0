"""Query the snapshot history for current or point-in-time ranked lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidroster.functions.texts import split_list
from bidroster.functions.times import DAY, period

RUN_TIMESTAMP_COL = "processed_timestamp"


def run_epoch_seconds() -> Column:
    """Return the run timestamp in whole epoch seconds."""
    return F.unix_seconds(RUN_TIMESTAMP_COL).alias(RUN_TIMESTAMP_COL)


def get_latest_snapshot(snapshots_df: DataFrame) -> DataFrame:
    """Return the rows of the latest run. Categories missing from that run do not fall back to older runs."""
    return snapshots_df.filter(
        F.col(RUN_TIMESTAMP_COL) == snapshots_df.agg(F.max(RUN_TIMESTAMP_COL)).scalar()
    )


def explode_ranked_lists(
    snapshots_df: DataFrame, group_cols: Sequence[str] = (RUN_TIMESTAMP_COL, "category")
) -> DataFrame:
    """Return one row per group (run and category by default) and listed trader, with its best rank as `list_rank`."""
    return (
        snapshots_df.select(
            *group_cols,
            F.posexplode(split_list("category_top_traders")).alias("index", "trader_id")
        )
        .filter(F.col("trader_id") != "")
        .groupBy(*group_cols, "trader_id")
        .agg((F.min("index") + 1).alias("list_rank"))
    )


def compute_list_turnover(current_df: DataFrame, proposed_df: DataFrame) -> DataFrame:
    """Count the traders per category that would stay, enter and leave if `proposed_df` replaced `current_df`.

    `turnover` is the fraction of the current list that would leave: null for a new category, 1 for a removed one.
    """
    old_ranks_df = explode_ranked_lists(current_df, ["category"]).withColumnRenamed(
        "list_rank", "old_rank"
    )
    new_ranks_df = explode_ranked_lists(proposed_df, ["category"]).withColumnRenamed(
        "list_rank", "new_rank"
    )
    return (
        old_ranks_df.join(new_ranks_df, ["category", "trader_id"], "full")
        .groupBy("category")
        .agg(
            F.count_if(F.isnotnull("old_rank") & F.isnotnull("new_rank")).alias(
                "n_staying"
            ),
            F.count_if(F.isnull("old_rank")).alias("n_entering"),
            F.count_if(F.isnull("new_rank")).alias("n_leaving"),
            F.try_divide(F.count_if(F.isnull("new_rank")), F.count("old_rank")).alias(
                "turnover"
            ),
        )
    )


def get_run_intervals(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per run with the `next_run` that superseded it, which is null for the latest run.

    The window is partitioned by year, so the last run of a year looks up its successor among each year's first run.
    """
    runs_df = snapshots_df.select(
        RUN_TIMESTAMP_COL,
        period(F.unix_seconds(RUN_TIMESTAMP_COL), 365 * DAY).alias("year"),
    ).distinct()
    first_runs = (
        runs_df.groupBy("year")
        .agg(F.min(RUN_TIMESTAMP_COL).alias("first"))
        .agg(F.collect_list("first"))
        .scalar()
    )
    next_run_same_year = F.lead(RUN_TIMESTAMP_COL).over(
        Window.partitionBy("year").orderBy(RUN_TIMESTAMP_COL)
    )
    next_run_later_year = F.array_min(
        F.filter("first_runs", lambda first_run: first_run > F.col(RUN_TIMESTAMP_COL))
    )
    return (
        runs_df.withColumn("next_run", next_run_same_year)
        .withColumn("first_runs", first_runs)
        .select(
            RUN_TIMESTAMP_COL,
            F.coalesce("next_run", next_run_later_year).alias("next_run"),
        )
    )


def join_run_as_of(
    events_df: DataFrame, snapshots_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the timestamp of the latest run at or before each event's `sent_at`.

    Each run is exploded to one row per day of its validity interval, turning the as-of join into an equi-join on
    the day. Events before the first run are dropped, or get a null timestamp if `how` is 'left'.
    """

    def to_day_bucket(timestamp_col: Column | str) -> Column:
        return period(F.unix_seconds(timestamp_col), DAY)

    active_days = F.sequence(
        to_day_bucket(RUN_TIMESTAMP_COL),
        to_day_bucket(F.coalesce("next_run", RUN_TIMESTAMP_COL)),
    )
    run_days_df = get_run_intervals(snapshots_df).withColumn(
        "run_day", F.explode(active_days)
    )
    last_run_day = snapshots_df.agg(to_day_bucket(F.max(RUN_TIMESTAMP_COL))).scalar()
    join_condition = (
        (F.col("event_day") == F.col("run_day"))
        & (F.col("sent_at") >= F.col(RUN_TIMESTAMP_COL))
        & (F.isnull("next_run") | (F.col("sent_at") < F.col("next_run")))
    )
    bucketed_events_df = events_df.withColumn(
        "event_day", F.least(to_day_bucket("sent_at"), last_run_day)
    )
    return bucketed_events_df.join(run_days_df, join_condition, how).select(
        *events_df.columns, RUN_TIMESTAMP_COL
    )
