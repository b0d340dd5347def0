"""Helpers that preserve parallelism in joins with skewed keys or high fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROUTE = "_route"


def skew_safe_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split the hot keys of `skewed_df` across several tasks.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle and no downstream
    operator relies on the join's output partitioning. A side that was just aggregated by the join key, which is the
    usual case here, violates the first condition, and grouping by the key afterwards violates the second. Adding one bit
    of the key's hash to the join keys gives the join its own partitioning, which satisfies both with negligible shuffle
    overhead. Spark still broadcasts a side that is small enough.

    Deduplicate or aggregate identical rows first. Spark detects skew by compressed size, and duplicates compress to
    almost nothing.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    hash_bit = F.xxhash64(*keys) < 0
    return (
        skewed_df.withColumn(_ROUTE, hash_bit)
        .join(lookup_df.withColumn(_ROUTE, hash_bit), [_ROUTE, *keys], how)
        .drop(_ROUTE)
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into the session's full number of shuffle partitions, ahead of a high fan-out step.

    AQE coalesces partitions by input size, so it would otherwise run a stage with a small input and a large output as a
    single task.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
