"""Skew-tolerant ranking and lag operations for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidroster.storage.scratch import materialize
from bidroster.validation import require_integer

_RANGE_ID_COL = "_slice"
_NUM_BUCKETS = 4096
_MOST_ROWS_PER_BUCKET = 1_000_000


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `output_col`.

    Up to the window group limit threshold, Spark limits each task to `n` rows per group before the shuffle, so no
    task holds an entire group. Larger values of `n` fall back to `add_row_number`.
    """
    require_integer(n=n)
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
        )
        return ranked_df.filter(F.col(output_col) <= n)
    return (
        add_row_number(df, group_cols, order_cols, output_col)
        .filter(F.col(output_col) <= n)
        .withColumn(output_col, F.col(output_col).cast("int"))
    )


def add_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based bigint row number within each group. The group columns must not be null.

    Rows are numbered within each range partition, then offset by the group's row count in preceding partitions.
    """
    partitioned_df = _partition_by_range(df, group_cols, order_cols)
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(_RANGE_ID_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*group_cols, _RANGE_ID_COL)
        .count()
        .select(
            *group_cols,
            _RANGE_ID_COL,
            F.sum("count").over(preceding_window).alias("_offset"),
        )
        .filter(F.isnotnull("_offset"))
    )
    # Safe to broadcast: a partition boundary splits at most one group, so there are fewer offsets than shuffle partitions.
    return (
        partitioned_df.withColumn(
            output_col,
            F.row_number().over(
                Window.partitionBy(*group_cols, _RANGE_ID_COL).orderBy(*order_cols)
            ),
        )
        .join(F.broadcast(offsets_df), [*group_cols, _RANGE_ID_COL], "left")
        .select(
            *df.columns,
            (F.col(output_col) + F.coalesce("_offset", F.lit(0))).alias(output_col),
        )
    )


def add_lag_column(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's `value_col` within each group as `output_col`.

    `value_col` must be one of the ascending `order_cols`. A window computes the lag within each range partition;
    the first row of a partition takes its value from the last row of the preceding partition.
    """
    partitioned_df = _partition_by_range(df, group_cols, order_cols)
    sort_key = F.struct(*group_cols, *order_cols)
    boundaries_df = (
        partitioned_df.groupBy(_RANGE_ID_COL)
        .agg(F.array(F.min(sort_key), F.max(sort_key)).alias("ends"))
        .select(_RANGE_ID_COL, F.posexplode("ends").alias("_end", "row"))
        .select(_RANGE_ID_COL, "_end", "row.*")
    )
    boundary_lags_df = (
        boundaries_df.withColumn(
            "_carried",
            F.lag(value_col).over(
                Window.partitionBy(*group_cols).orderBy(_RANGE_ID_COL, "_end")
            ),
        )
        .filter(F.col("_end") == 0)
        .select(*group_cols, _RANGE_ID_COL, "_carried")
    )
    # Safe to broadcast: there is one boundary lag row per shuffle partition.
    return (
        partitioned_df.withColumn(
            output_col,
            F.lag(value_col).over(
                Window.partitionBy(*group_cols, _RANGE_ID_COL).orderBy(*order_cols)
            ),
        )
        .join(F.broadcast(boundary_lags_df), [*group_cols, _RANGE_ID_COL], "left")
        .select(*df.columns, F.coalesce(output_col, "_carried").alias(output_col))
    )


def build_skewed_group_condition(df: DataFrame, group_cols: Sequence[str]) -> Column:
    """Build a predicate matching groups too large for a single task, plus any groups in the same hash bucket.

    Rows are counted in a fixed number of buckets, which bounds both the shuffle and the size of the `isin` list.
    """
    bucket = F.pmod(F.xxhash64(*group_cols), F.lit(_NUM_BUCKETS))
    skewed_buckets_df = (
        df.groupBy(bucket.alias("bucket"))
        .count()
        .filter(F.col("count") > _MOST_ROWS_PER_BUCKET)
    )
    return bucket.isin([row["bucket"] for row in skewed_buckets_df.collect()])


def _partition_by_range(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows about evenly and materialize them so that all consumers see the same boundaries."""
    return materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            _RANGE_ID_COL, F.spark_partition_id()
        )
    )
