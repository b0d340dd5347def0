"""An ordinal quality classifier, trained on graded ratings, that predicts the probability of a text reaching a grade."""

import math
import string
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidroster.llm.ordinal import Features, OrdinalModel, fit_ordinal
from bidroster.llm.workers import apply_arrow_udf, encode_utf8, values
from bidroster.validation import require_positive

N_FEATURES = 1 << 20

_WORD_FEATURE_VALUE = 0.25
_WORD_TRANSLATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
# Character classes for trigram features, numbered from 1. Class 0 covers the rest, such as lowercase and non-ASCII.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\t\n\r",
    ".,;:'\"",
    "!?",
    "#$%&()*+-/<=>@[\\]^_`{|}~",
)
_CHAR_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)


def extract_text_features(text: bytes) -> Features:
    """Extract hashed features from the full text: words, length and repetition buckets, and character-class trigrams.

    Word features record presence only and are not length-normalized, because one slur is as strong a signal in a long
    text as in a short one. Trigram features measure how often each sequence of three character classes occurs.
    """
    words = text.translate(_WORD_TRANSLATION_TABLE).split()
    lines = text.splitlines()
    unique_words = set(words)
    length_bucket = len(words).bit_length()
    word_diversity = 10 * len(unique_words) // max(len(words), 1)
    line_diversity = 5 * len(set(lines)) // max(len(lines), 1)
    doc_features = (
        b"any text",
        b"length %d" % length_bucket,
        b"variety %d" % word_diversity,
        b"length %d variety %d" % (length_bucket, word_diversity),
        b"fresh lines %d" % line_diversity,
    )
    class_ids = np.frombuffer(text.translate(_CHAR_CLASS_TABLE), np.uint8).astype(
        np.uint16
    )
    trigram_counts = np.bincount(
        class_ids[:-2] << 6 | class_ids[1:-1] << 3 | class_ids[2:]
    )
    trigram_indices = np.flatnonzero(trigram_counts)

    hashed_indices = (
        np.fromiter(
            map(crc32, (*unique_words, *doc_features)),
            np.int64,
            len(unique_words) + len(doc_features),
        )
        % N_FEATURES
    )
    hashed_indices[: len(unique_words)].sort()
    feature_values = np.ones(len(hashed_indices) + len(trigram_indices), np.float32)
    feature_values[: len(unique_words)] = _WORD_FEATURE_VALUE
    feature_values[len(hashed_indices) :] = np.sqrt(trigram_counts[trigram_indices]) * (
        4 / math.sqrt(len(text) or 1)
    )
    return (
        np.concatenate([hashed_indices, trigram_indices], dtype=np.int32),
        feature_values,
    )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_examples: int = 20_000,
    l1: float = 0.3,
    n_updates: int = 1500,
) -> OrdinalModel:
    """Train a quality model on `ratings`, which assign each `doc_id` a `grade` from 0 (worst) to `n_grades` - 1.

    Training uses a hash-based sample of at most `max_examples` distinct ratings. Only features, not texts, are collected
    to the driver. Ratings with a null, an invalid grade or no matching document are ignored. A document with several
    grades yields one example per grade. If several texts share an id, the first in byte order is used.
    """
    require_positive(max_examples=max_examples, n_updates=n_updates)
    if n_grades < 2:
        raise ValueError("there must be at least two grades")
    valid_ratings = (
        ratings.filter(F.col("grade").isin(*range(n_grades)))
        .select("doc_id", F.col("grade").cast("int"))
        .distinct()
    )
    sort_keys = [F.xxhash64("doc_id", "grade"), "doc_id", "grade"]
    sampled_ratings = (
        valid_ratings.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    rated_docs = docs.select("doc_id", encode_utf8("text").alias("text")).join(
        F.broadcast(sampled_ratings), "doc_id"
    )
    texts = rated_docs.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
    packed_features = apply_arrow_udf(
        _pack_features, "indexes binary, amounts binary", F.col("text")
    ).alias("features")
    rows = sorted(
        texts.select("doc_id", "grade", packed_features)
        .select("doc_id", "grade", "features.*")
        .collect()
    )
    examples = [
        (np.frombuffer(row.indexes, np.int32), np.frombuffer(row.amounts, np.float32))
        for row in rows
    ]
    return fit_ordinal(
        examples,
        np.array([row.grade for row in rows]),
        n_grades,
        N_FEATURES,
        l1,
        n_updates,
    )


def with_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add or replace `expected_grade`, `tail_probability` (the probability of `min_grade` or higher) and `keep`.

    `keep` is true when `tail_probability` is at least `min_probability`. Null texts are scored as empty strings. Rows
    are scored independently without a shuffle, so duplicate rows get identical results.
    """
    if not 0 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be from 0 to {len(model.thresholds)}")
    score = apply_arrow_udf(partial(_score_batch, model), "double", encode_utf8("text"))
    exceedance_probs = [
        1 / (1 + F.exp(threshold - score)) for threshold in model.thresholds.tolist()
    ]
    tail_prob = [F.lit(1.0), *exceedance_probs][min_grade]
    return docs.withColumns(
        {
            "expected_grade": sum(exceedance_probs),
            "tail_probability": tail_prob,
            "keep": tail_prob >= min_probability,
        }
    )


def _pack_features(texts: pa.Array) -> pa.Array:
    packed_features = [
        tuple(array.tobytes() for array in extract_text_features(text))
        for text in values(texts)
    ]
    return pa.array(
        packed_features, pa.struct({"indexes": pa.binary(), "amounts": pa.binary()})
    )


def _score_batch(model: OrdinalModel, texts: pa.Array) -> pa.Array:
    return pa.array(
        [model.score(extract_text_features(text)) for text in values(texts)],
        pa.float64(),
    )
