"""Tests for the ordinal quality model: gradients, parameter recovery and predictions on unseen texts."""

import numpy as np
import pytest

from bidroster.llm import queries
from bidroster.llm.ordinal import fit_ordinal, compute_loss_gradients
from bidroster.llm.quality import fit_quality_model, with_quality
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, rows

RATINGS_SCHEMA = "doc_id long, grade int"


def generate_text_for_grade(seed, grade):
    """Generate text for a grade: 0 contains a made-up slur, 1 is repetitive, 2 is uppercase and 3 is plain prose."""
    plain_text = generate_text(seed, 60)
    return [
        f"{plain_text} Grumblewort!",
        f"{generate_text(seed, 2)} " * 30,
        plain_text.upper(),
        plain_text,
    ][grade]


def make_graded_documents(doc_ids):
    return [
        (doc_id, generate_text_for_grade(doc_id, doc_id % 4), "aa", "web")
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_ratings = [
        (None, 1),
        (1, None),
        (2, 9),
        (3, 3),
        (3, 3),
        (-1, 3),
        (-1, 2),
        (-5, 1),
        (10**6, 0),
    ]
    ratings_df = add_conflicting_columns(
        create_df(
            spark,
            [(doc_id, doc_id % 4) for doc_id in range(200)] + edge_case_ratings,
            RATINGS_SCHEMA,
        )
    )
    return fit_quality_model(
        documents(spark, make_graded_documents(range(200)) + EDGE_CASE_DOCUMENTS),
        ratings_df,
        4,
        n_updates=500,
    )


def test_gradients_match_finite_differences():
    scores = np.array([-1.0, 0.3, 2.0, 0.5])
    grades = np.array([2, 0, 1, 3])
    thresholds = np.array([-0.5, 0.2, 1.5])

    def loss(params):
        cumulative_probs = 1 / (1 + np.exp(params[:4, None] - params[4:]))
        return -np.log(
            np.diff(cumulative_probs, prepend=0, append=1)[range(4), grades]
        ).sum()

    params = np.concatenate([scores, thresholds])
    numerical_gradients = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in np.eye(7) * 1e-6
    ]
    assert np.concatenate(
        compute_loss_gradients(scores, grades, thresholds)
    ) == pytest.approx(numerical_gradients, abs=1e-6)


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8000, 3))
    weights = [2.0, -1.0, 0.0]
    thresholds = [-2.0, 0.5, 1.5]
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    fitted = fit_ordinal(
        [(np.arange(3), row) for row in features], grades, 4, 3, l1=0.3, n_updates=4000
    )
    assert fitted.weights == pytest.approx(weights, abs=0.25)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.25)


def test_predicts_grades_and_keep_flag_for_unseen_texts(spark, model):
    scored_df = with_quality(
        documents(spark, make_graded_documents(range(1000, 1040))), model, min_grade=2
    )
    for doc_id, expected_grade, tail_prob, keep in rows(
        scored_df, "doc_id", "expected_grade", "tail_probability", "keep"
    ):
        assert round(expected_grade) == doc_id % 4
        assert keep == (tail_prob >= 0.5) == (doc_id % 4 >= 2)


def test_slur_at_end_of_long_text_lowers_grade(spark, model):
    long_text = generate_text("very long", 30_000)
    docs_df = documents(
        spark,
        [(1, long_text, "aa", "web"), (2, f"{long_text} grumblewort", "aa", "web")],
    )
    (_, clean_grade), (_, toxic_grade) = rows(
        with_quality(docs_df, model, min_grade=3), "doc_id", "expected_grade"
    )
    assert toxic_grade < clean_grade


def test_edge_case_scores_are_valid_and_null_text_is_scored_as_empty(spark, model):
    scored_rows = rows(
        with_quality(documents(spark, EDGE_CASE_DOCUMENTS), model, 3),
        "text",
        "expected_grade",
        "tail_probability",
    )
    scores_by_text = {text: scores for text, *scores in scored_rows}
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS) and len(
        set(scored_rows)
    ) == len(scores_by_text)
    assert all(
        0 <= 3 * tail_prob <= expected_grade <= 3
        for expected_grade, tail_prob in scores_by_text.values()
    )
    assert scores_by_text[None] == scores_by_text[""]


def test_model_without_ratings_predicts_uniform_distribution(spark):
    empty_df = documents(spark, [])
    untrained_model = fit_quality_model(
        empty_df, create_df(spark, [], RATINGS_SCHEMA), 4
    )
    scored_df = with_quality(
        documents(spark, make_graded_documents([1])), untrained_model, min_grade=3
    )
    assert rows(scored_df, "expected_grade", "tail_probability") == [
        pytest.approx((1.5, 0.25))
    ]
    assert rows(with_quality(empty_df, untrained_model, min_grade=3)) == []


def test_query_separates_good_from_low_quality_held_out_documents(spark, sample_dir):
    ratings_df = queries.labels_to_grades(
        queries.read_table(spark, sample_dir, "labels")
    )
    scored_pdf = (
        queries.quality_grades(spark, sample_dir)
        .where("held_out")
        .join(ratings_df, "doc_id")
        .toPandas()
    )
    means_by_grade = scored_pdf.groupby("grade").mean()
    assert means_by_grade.keep[queries.GOOD] >= 0.95
    assert (
        means_by_grade.keep[queries.TOXIC] <= 0.2
        and means_by_grade.keep[queries.POOR] <= 0.2
    )
    assert means_by_grade.expected_grade.is_monotonic_increasing
