"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bidroster.llm.lookups import (
    IDENTITY,
    broadcast_if_small,
    identity_columns,
    select_kept_rows,
    null_safe_join,
    dedup_sort_key,
)
from bidroster.llm.pigeonring import find_spanning_edges
from bidroster.llm.workers import apply_arrow_udf, encode_utf8, values
from bidroster.operators.graph import connected_components
from bidroster.storage.scratch import materialize
from bidroster.validation import require_positive

# Matches the seed of Spark's xxhash64, so fingerprints can be reproduced in SQL.
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a bigint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than `shingle_words` words forms a
    single shingle. Null texts and texts without words have fingerprint 0.
    """
    require_positive(shingle_words=shingle_words)
    return apply_arrow_udf(
        partial(_fingerprint_batch, shingle_words), "long", encode_utf8(text)
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component_id`, `group_size` and `kept` for each input row.

    Fingerprints within a Hamming distance of `max_distance` share an edge, and each connected component is a group.
    Its `component_id` is its smallest document id (nulls last), and that document is kept. Texts without words have
    fingerprint 0 and are matched like any others. Duplicate rows are counted separately and get identical results.

    The texts are read once and never shuffled. Fingerprints are deduplicated before the similarity search.
    """
    fingerprints = materialize(
        docs.select(
            *identity_columns(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(dedup_sort_key()).alias("first"), F.count("*").alias("group_size")
        )
    )
    components = connected_components(
        materialize(find_spanning_edges(distinct_fingerprints, max_distance))
    )
    labelled = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = labelled.filter(F.isnotnull("component") | (F.col("group_size") > 1))
    members = materialize(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    group_stats = members.groupBy("component").agg(
        F.min("first")["doc_id"].alias("first_id"),
        F.min("first")["text_hash"].alias("first_hash"),
        F.sum("group_size").alias("group_size"),
    )
    groups = materialize(
        null_safe_join(
            members.select("fingerprint", "component"), group_stats, ["component"]
        ).drop("component")
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("first_id")) & (
        F.col("text_hash") == F.col("first_hash")
    )
    return null_safe_join(
        fingerprints, broadcast_if_small(groups), ["fingerprint"]
    ).select(
        *IDENTITY,
        "fingerprint",
        F.coalesce("first_id", "doc_id").alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.isnull("group_size") | is_canonical).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, even if that row occurs more than once."""
    return select_kept_rows(
        docs, find_near_duplicate_groups(docs, shingle_words, max_distance)
    )


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(values(texts)):
        if words := text.lower().split():
            bits[row] = _majority_vote_bits(words, min(shingle_words, len(words)))
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))


def _majority_vote_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(shingle_words)),
            strict=False,
        ),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)),
        "<u8",
        len(words) - shingle_words + 1,
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * votes > len(hashes)
