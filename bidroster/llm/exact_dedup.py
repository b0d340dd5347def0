"""Exact deduplication by merging sorted runs of digests up a binomial tree, using only built-in functions.

Every input partition starts as a run, sorted by digest. At each level, runs whose numbers differ only in their last
base-`fan_in` digit are shuffled and merged into one, which keeps one entry per text: its smallest id and its row
count. Each merge therefore combines at most `fan_in` entries per text, however many duplicates there are. A merged run
is partitioned by digest, so even the root of the tree is not processed by a single task.

The merge has two passes. The first uses only digests to find candidate duplicates. The second processes only those
candidates, with their texts, and merges entries only if their texts are equal, so a digest collision never drops a
document. Duplicates are combined map-side, so a text is shuffled once per run rather than once per row.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidroster.llm.lookups import (
    IDENTITY,
    broadcast_if_small,
    identity_columns,
    select_kept_rows,
    null_safe_join,
    dedup_sort_key,
)
from bidroster.storage.scratch import materialize, materialize_with_metrics

# Matches every run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"
_DIGEST_COLUMNS = ["digest", "text_sha256"]


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space, without trimming. Null becomes an empty string."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )


def find_exact_duplicate_groups(
    docs: DataFrame, fan_in: int = 8, digest_digits: int = 15
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `keep_id`, `group_size`, `kept` and the normalised text's `text_sha256` per row.

    Among rows whose texts are equal after `normalise_whitespace`, the one with the smallest id is kept; null ids sort
    last. Null and empty texts form one group. Identical rows are counted separately and get the same result. Runs are
    sorted by the first `digest_digits` hex digits of the SHA-256; neither that nor `fan_in` affects the result.
    """
    if fan_in < 2 or not 1 <= digest_digits <= 15:
        raise ValueError("fan_in must be at least 2, and digest_digits from 1 to 15")
    keyed_docs = docs.select(*identity_columns(), "text")

    entries, n_runs = _materialize_runs(
        _with_digests(keyed_docs, digest_digits).drop("text")
    )
    duplicate_digests = materialize(
        merge_runs(entries, ["digest"], n_runs, fan_in).filter(F.col("group_size") > 1)
    )
    candidates = null_safe_join(
        entries,
        broadcast_if_small(duplicate_digests.select("digest")),
        ["digest"],
        "left_semi",
    )
    candidates = materialize(
        candidates.groupBy(*IDENTITY).agg(F.min("run").alias("run"))
    )

    candidate_docs = _with_digests(
        null_safe_join(keyed_docs, broadcast_if_small(candidates), IDENTITY, "inner"),
        digest_digits,
    )
    verified = merge_runs(candidate_docs, [*_DIGEST_COLUMNS, "text"], n_runs, fan_in)
    groups, metrics = materialize_with_metrics(
        verified.drop("text"),
        texts=F.count("*"),
        keys=F.count_distinct(*_DIGEST_COLUMNS),
    )
    # If verification found no digest collisions, the digests identify each group and the join key can omit the text.
    if metrics["texts"] == metrics["keys"]:
        joined = null_safe_join(entries, groups, _DIGEST_COLUMNS)
    else:
        joined = null_safe_join(
            _with_digests(keyed_docs, digest_digits),
            verified,
            [*_DIGEST_COLUMNS, "text"],
        )

    singleton_defaults = {
        "first": F.coalesce("first", dedup_sort_key()),
        "group_size": F.coalesce("group_size", F.lit(1)),
    }
    return joined.withColumns(singleton_defaults).select(
        *IDENTITY,
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        F.col("first").eqNullSafe(dedup_sort_key()).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Keep exactly one row per group from `find_exact_duplicate_groups`, even if that row occurs more than once."""
    return select_kept_rows(docs, find_exact_duplicate_groups(docs, fan_in))


def merge_runs(
    entries: DataFrame, keys: Sequence[str], n_runs: int, fan_in: int
) -> DataFrame:
    """Merge the entries of runs 0 to `n_runs` - 1 into one row per key, with its `first` document and `group_size`.

    Spark uses sort-based aggregation for the minimum of a struct, so each level shuffles sorted, pre-aggregated runs
    and merges them in a single pass that can spill to disk.
    """
    runs = entries.select(
        "run", *keys, dedup_sort_key().alias("first"), F.lit(1).alias("group_size")
    )
    while True:
        parent_run = F.floor(F.col("run") / fan_in).alias("run")
        runs = runs.groupBy(parent_run, *keys).agg(
            F.min("first").alias("first"), F.sum("group_size").alias("group_size")
        )
        n_runs = math.ceil(n_runs / fan_in)
        if n_runs <= 1:
            return runs.drop("run")


def _with_digests(df: DataFrame, digest_digits: int) -> DataFrame:
    return (
        df.withColumn("text", normalise_whitespace("text"))
        .withColumn("text_sha256", F.sha2("text", 256))
        .withColumn(
            "digest",
            F.conv(F.substring("text_sha256", 1, digest_digits), 16, 10).cast("long"),
        )
    )


def _materialize_runs(entries: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the entries with their partition id as `run`, so retries cannot change it, and count the runs."""
    materialized, metrics = materialize_with_metrics(
        entries.withColumn("run", F.spark_partition_id()), last=F.max("run")
    )
    return materialized, (metrics["last"] or 0) + 1
