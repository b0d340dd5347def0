"""Helpers for joining results computed on narrow lookup tables back to the full document rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidroster.storage.scratch import materialize

# Composite key that identifies a document even when ids are null or duplicated.
IDENTITY = ["doc_id", "text_hash"]

_BROADCAST_BYTES = 32 << 20
_BYTES_PER_VALUE = 16


def identity_columns() -> list[Column]:
    """Return the column expressions for the `IDENTITY` key."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def dedup_sort_key() -> Column:
    """Return a sort key whose minimum is the duplicate to keep: lowest id (nulls last), then lowest text hash."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), *IDENTITY)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is at most 32 MiB. Expects a materialized table with a flat schema."""
    variable_width_cols = [
        name for name, dtype in table.dtypes if dtype in ("string", "binary")
    ]
    fixed_bytes = F.lit(_BYTES_PER_VALUE * len(table.columns)).cast("long")
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in variable_width_cols),
        fixed_bytes,
    )
    return (
        F.broadcast(table)
        if (table.agg(F.sum(row_bytes)).first()[0] or 0) <= _BROADCAST_BYTES
        else table
    )


def null_safe_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` using null-safe equality.

    Spark partitions null-safe joins by derived expressions, so adaptive execution is free to split skewed keys in `df`.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return df.join(table.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def select_kept_rows(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Deduplicate `docs` to one row per group. `verdicts` has the `IDENTITY`, `group_size` and `kept` of every row.

    Only the keys of rows to drop are joined, so the texts are not shuffled while those keys are few enough to broadcast.
    """
    key_counts = (
        verdicts.filter(F.col("group_size") > 1).groupBy(*IDENTITY, "kept").count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1)).drop("count")
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), *identity_columns())
    deduplicated = null_safe_join(
        keyed_docs, broadcast_if_small(duplicate_keys), IDENTITY, "left_anti"
    )
    kept_duplicate_keys = duplicate_keys.filter("kept")
    if not kept_duplicate_keys.isEmpty():
        duplicate_rows = null_safe_join(
            keyed_docs, broadcast_if_small(kept_duplicate_keys), IDENTITY, "left_semi"
        )
        deduplicated = deduplicated.unionByName(duplicate_rows.dropDuplicates(IDENTITY))
    return deduplicated.select("row.*")
