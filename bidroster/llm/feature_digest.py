"""Similarity digests built from statistically improbable features (Roussev, 2010).

Every 64-byte window gets an entropy score and is ranked by how rare that score is in the corpus. A window is selected
as a feature if it is the rarest in many of the neighbourhoods that contain it. Selection depends only on nearby bytes,
so a passage keeps its features wherever it is copied. Features are inserted into a chain of small Bloom filters, about
3% of the text's size. Similarity measures how far the bit overlap of two digests exceeds that expected by chance.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh64_intdigest

from bidroster.llm.workers import (
    Batches,
    apply_arrow_udf,
    map_arrow_partitions,
    iter_rows,
    encode_utf8,
    values,
)

WINDOW = 64
NEIGHBOURHOOD = 64
MIN_POPULARITY = 16
TOP_SCORE = 1000
# Windows up to this score, such as runs of one or two bytes, occur in unrelated texts, so they always rank last.
_WEAK_SCORE = 170

_FILTER_BITS = 512
_FILTER_FEATURES = 40
# Each feature sets five bits, each addressed by nine bits of its hash.
_HASH_SHIFTS = np.arange(5, dtype=np.uint64) * np.uint64(9)
_STANDARD_DEVIATIONS = 4

_WINDOWS_AT_ONCE = 8192
_FILTER_PAIRS_AT_ONCE = 1 << 16

# Lookup table of c log c for each byte count c in a window. Fixed point (2^-16 of a score point) avoids rounding drift.
_COUNTS = np.arange(WINDOW + 1)
_ORDER = np.rint(
    _COUNTS * np.log2(_COUNTS.clip(1)) / (WINDOW * np.log2(WINDOW)) * (TOP_SCORE << 16)
).astype(np.int64)
_ORDER_STEP = np.diff(_ORDER, prepend=0)


def fit_rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Rank the entropy scores by frequency over all windows in the corpus. 0 is the rarest; ties go to the lower score.

    Digests are comparable only if they were computed with the same ranks, so store the ranks with the digests.
    """
    score_counts = map_arrow_partitions(
        docs.select(encode_utf8("text")),
        _count_entropy_scores,
        "score long, windows long",
    )
    frequency = np.zeros(TOP_SCORE + 1)
    for score, n_windows in score_counts.groupBy("score").sum("windows").collect():
        frequency[score] = n_windows
    frequency[: _WEAK_SCORE + 1] = np.inf
    return frequency.argsort(kind="stable").argsort()


def digest(text: Column | str, rarity: np.ndarray) -> Column:
    """Return the Bloom filter chain of a whole text as binary. Equal texts have equal digests; null counts as empty.

    A text shorter than a window is used as a single feature. A text too short for any window to reach `MIN_POPULARITY`
    falls back to its rarest window.
    """
    return apply_arrow_udf(partial(_digest_batch, rarity), "binary", encode_utf8(text))


def digest_similarity(one: Column, other: Column) -> Column:
    """Return the mutual overlap of two digests: 1 if equal, about 0 if unrelated, and null if either is null."""
    return apply_arrow_udf(_similarity_batch, "double", one, other)


def iter_entropy_scores(text: bytes) -> Iterator[np.ndarray]:
    """Yield the Shannon entropy of each sliding window, scaled from 0 to `TOP_SCORE`, in chunks of a few thousand.

    Scores are computed incrementally, since only the counts of the outgoing and incoming bytes change between windows.
    """
    n_windows = len(text) - WINDOW + 1
    for start in range(0, n_windows, _WINDOWS_AT_ONCE):
        windows = np.ndarray(
            (WINDOW, min(_WINDOWS_AT_ONCE, n_windows - start)),
            np.uint8,
            text,
            start,
            (1, 1),
        )
        outgoing_counts, incoming_counts = (
            np.add.reduce((windows == windows[end]).view(np.uint8), dtype=np.uint8)
            for end in (0, -1)
        )
        deltas = _ORDER_STEP.take(incoming_counts)
        deltas[1:] -= _ORDER_STEP.take(outgoing_counts[:-1])
        deltas[0] = _ORDER.take(np.bincount(windows[:, 0])).sum()
        yield TOP_SCORE - (deltas.cumsum() >> 16)


def select_feature_offsets(text: bytes, rarity: np.ndarray) -> list[int]:
    """Return the features' byte offsets. Each neighbourhood of windows votes for its rarest, or the first if tied."""
    if len(text) < WINDOW:
        return [0]
    ranks = np.concatenate(
        [rarity.take(scores) for scores in iter_entropy_scores(text)]
    )
    votes = ranks << 32 | np.arange(len(ranks))
    span = 1
    while span < NEIGHBOURHOOD:
        votes = np.minimum(votes[:-span], votes[span:])
        span = 2 * span
    # Votes for the same window are consecutive, so a shifted comparison finds those with enough votes.
    shifted_votes = votes[MIN_POPULARITY - 1 :]
    offsets = shifted_votes[shifted_votes == votes[: len(shifted_votes)]] & 0xFFFFFFFF
    if not offsets.size:
        return [int(ranks.argmin())]
    return [int(offsets[0]), *offsets[1:][offsets[1:] != offsets[:-1]].tolist()]


def compute_digest(text: bytes, rarity: np.ndarray) -> bytes:
    """Compute the `digest` of a single text. Duplicate features are inserted only once."""
    unique_hashes = dict.fromkeys(
        [
            xxh64_intdigest(text[offset : offset + WINDOW])
            for offset in select_feature_offsets(text, rarity)
        ]
    )
    hashes = np.fromiter(unique_hashes, np.uint64, len(unique_hashes))[:, None]
    filter_ids = np.arange(len(hashes))[:, None] // _FILTER_FEATURES
    bits = np.zeros((filter_ids[-1, 0] + 1, _FILTER_BITS), bool)
    bits[filter_ids, (hashes >> _HASH_SHIFTS) % _FILTER_BITS] = True
    return np.packbits(bits).tobytes()


def likeness_of(one: bytes, other: bytes) -> float:
    """Compute the `digest_similarity` of one pair: the mean of each filter's best match score, weighted by set bits.

    A significant overlap is scaled from 0, the overlap expected by chance, to 1, all of the filter's set bits.
    """
    if one == other:
        return 1.0
    filters = np.frombuffer(one + other, np.uint64).reshape(-1, _FILTER_BITS // 64)
    bit_counts = np.bitwise_count(filters).sum(axis=1)
    scores = np.zeros(len(filters))
    n_left = 8 * len(one) // _FILTER_BITS
    right = slice(n_left, None)
    chunk_size = max(_FILTER_PAIRS_AT_ONCE // (len(filters) - n_left), 1)
    for start in range(0, n_left, chunk_size):
        left = slice(start, min(start + chunk_size + 1, n_left))
        left_bits = bit_counts[left, None]
        right_bits = bit_counts[right]
        overlap = np.bitwise_count(filters[left, None] & filters[right]).sum(axis=2)
        if (
            is_significant := overlap >= _compute_min_overlaps()[left_bits, right_bits]
        ).any():
            expected = left_bits * right_bits / _FILTER_BITS
            excess = is_significant * (overlap - expected)
            scores[left] = _best_match_scores((excess / (left_bits - expected)).T)
            scores[right] = np.maximum(
                scores[right], _best_match_scores(excess / (right_bits - expected))
            )
    return round(float(np.minimum(scores, 1) @ bit_counts / bit_counts.sum()), 9)


def _best_match_scores(pair_scores: np.ndarray) -> np.ndarray:
    """Return each column's largest sum of two adjacent rows, since an insertion shifts features into the next filter."""
    return (
        (pair_scores[1:] + pair_scores[:-1]).max(axis=0)
        if len(pair_scores) > 1
        else pair_scores[0]
    )


@cache
def _compute_min_overlaps() -> np.ndarray:
    """Return the minimum overlap that is significant and can hold a feature, indexed by two filters' set-bit counts."""
    left_bits, right_bits = np.ogrid[: _FILTER_BITS + 1, : _FILTER_BITS + 1]
    expected = left_bits * right_bits / _FILTER_BITS
    stddev = np.sqrt(
        expected * (1 - left_bits / _FILTER_BITS) * (1 - right_bits / _FILTER_BITS)
    )
    return np.maximum(
        expected + _STANDARD_DEVIATIONS * stddev,
        np.minimum(left_bits, right_bits).clip(max=len(_HASH_SHIFTS)),
    )


def _count_entropy_scores(batches: Batches) -> Batches:
    histogram = np.zeros(TOP_SCORE + 1, np.int64)
    for (text,) in iter_rows(batches):
        for scores in iter_entropy_scores(text):
            histogram += np.bincount(scores, minlength=len(histogram))
    yield pa.record_batch(
        {"score": np.flatnonzero(histogram), "windows": histogram[histogram > 0]}
    )


def _digest_batch(rarity: np.ndarray, texts: pa.Array) -> pa.Array:
    return pa.array(
        [compute_digest(text, rarity) for text in values(texts)], pa.binary()
    )


def _similarity_batch(ones: pa.Array, others: pa.Array) -> pa.Array:
    pairs = zip(values(ones), values(others), strict=True)
    return pa.array(
        [likeness_of(one, other) if one and other else None for one, other in pairs],
        pa.float64(),
    )
