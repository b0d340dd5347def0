"""Test feature selection against a naive per-window reference, and that similarity tracks content overlap."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidroster.llm import feature_digest
from bidroster.llm.feature_digest import (
    digest,
    compute_digest,
    iter_entropy_scores,
    fit_rarity_ranks,
    digest_similarity,
    likeness_of,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import rows

CORPUS = [(doc_id, generate_text(doc_id, 300), "aa", "web") for doc_id in range(40)]


@pytest.fixture(scope="module")
def rarity(spark):
    return fit_rarity_ranks(documents(spark, CORPUS))


def get_entropy_scores(text):
    return [score for scores in iter_entropy_scores(text) for score in scores.tolist()]


def test_scores_match_per_window_entropy(monkeypatch):
    monkeypatch.setattr(feature_digest, "_WINDOWS_AT_ONCE", 100)
    text = generate_text(1, 40, "cc").encode() + bytes(90) + bytes(range(256))
    windows = [text[start : start + 64] for start in range(len(text) - 63)]
    entropies = [
        -sum(count / 64 * math.log2(count / 64) for count in Counter(window).values())
        for window in windows
    ]
    assert get_entropy_scores(text) == pytest.approx(
        [1000 * entropy / 6 for entropy in entropies], abs=1.001
    )
    assert get_entropy_scores(text) == [
        score for window in windows for score in get_entropy_scores(window)
    ]


def test_ranks_rare_scores_first_and_low_entropy_scores_last(rarity):
    score_counts = Counter(
        score for _, text, *_ in CORPUS for score in get_entropy_scores(text.encode())
    )
    high_entropy_scores = sorted(range(171, 1001), key=score_counts.__getitem__)
    assert np.argsort(rarity).tolist() == [*high_entropy_scores, *range(171)]


@pytest.mark.parametrize("n_bytes", [64, 126, 127, 141, 142, 160, 3000])
def test_selects_windows_with_at_least_sixteen_rarity_votes(rarity, n_bytes):
    text = generate_text(n_bytes, n_bytes).encode()[:n_bytes]
    ranks = rarity[get_entropy_scores(text)]
    votes = Counter(
        start + int(ranks[start : start + 64].argmin())
        for start in range(len(ranks) - 63)
    )
    expected_offsets = sorted(offset for offset, count in votes.items() if count >= 16)
    assert feature_digest.select_feature_offsets(text, rarity) == (
        expected_offsets or [ranks.argmin()]
    )


@pytest.mark.parametrize("shared", [0, 0.25, 0.5, 0.9])
def test_similarity_approximates_overlap_regardless_of_position(
    rarity, monkeypatch, shared
):
    monkeypatch.setattr(feature_digest, "_FILTER_PAIRS_AT_ONCE", 50)
    n_shared = int(4000 * shared)
    common = generate_text(1, n_shared)
    prefix = generate_text(2, 4000 - n_shared)
    suffix = generate_text(3, 4000 - n_shared)
    left, right = (
        compute_digest(text.encode(), rarity)
        for text in (prefix + common, common + suffix)
    )
    assert (
        likeness_of(left, right)
        == likeness_of(right, left)
        == pytest.approx(shared, abs=0.1)
    )


def test_unrelated_texts_have_low_similarity_at_any_length(rarity):
    rng = random.Random(0)
    digests = [
        compute_digest(
            generate_text(seed, int(3000 ** rng.random()) + 3).encode(), rarity
        )
        for seed in range(300)
    ]
    assert max(map(likeness_of, digests, digests[1:])) < 0.25


def test_digest_column_matches_compute_digest_on_edge_cases(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    ranks = fit_rarity_ranks(docs)
    digest_col = digest("text", ranks)
    null_col = F.lit(None).cast("binary")
    result = rows(
        docs,
        "text",
        digest_col,
        digest_similarity(digest_col, digest_col),
        digest_similarity(digest_col, null_col),
    )
    assert [row[1:] for row in result] == [
        (compute_digest((row[0] or "").encode(), ranks), 1.0, None) for row in result
    ]
    assert len({row[1] for row in result}) == len(
        {text or "" for _, text, *_ in EDGE_CASE_DOCUMENTS}
    )


def test_empty_input_returns_no_digests(spark):
    empty_df = documents(spark, [])
    assert rows(empty_df, digest("text", fit_rarity_ranks(empty_df))) == []
