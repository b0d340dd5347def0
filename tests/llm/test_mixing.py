"""Test that source targets are allocated by weight up to a cap, and documents are sampled at their source's rate."""

from collections import Counter

import pytest

from bidroster.llm import queries
from bidroster.llm.mixing import plan_mix
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, as_given, documents
from tests.support import sort_rows, rows


def make_two_word_documents(spark, counts_by_source):
    sources = Counter(counts_by_source).elements()
    return documents(
        spark,
        [(doc_id, "two words", "aa", source) for doc_id, source in enumerate(sources)],
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    # In code point order the weights are 5, 2, 1 and 5, and the budget is 4,500 words. "Z" is capped immediately. Its
    # excess raises the null source from 1,731 to 2,688, above its cap of 2,000, which leaves 2,300 for the other two.
    docs = make_two_word_documents(spark, {"Z": 50, "a": 500, "é": 450, None: 500})
    report_df = plan_mix(docs, (5, 2, 1), budget=1.5, max_rate=2).report()
    totals = rows(report_df.groupBy("source", "source_size", "target").sum("taken"))

    assert [row[:2] for row in totals] == [
        (None, 1000),
        ("Z", 100),
        ("a", 1000),
        ("é", 900),
    ]
    assert [row[2] for row in totals] == pytest.approx([2000, 200, 4600 / 3, 2300 / 3])
    assert [row[3] for row in totals] == pytest.approx(
        [row[2] for row in totals], rel=0.01
    )
    assert set(rows(report_df, "source", "copies")) == {
        (None, 2),
        ("Z", 2),
        ("a", 1),
        ("a", 2),
        ("é", 0),
        ("é", 1),
    }


def test_samples_extra_copy_at_fractional_rate_regardless_of_partitioning(spark):
    docs = make_two_word_documents(spark, {"wanted": 4000, "unnamed": 1000})
    mix_plan = plan_mix(docs, {"wanted": 1}, budget=2.6, n_seeds=1)
    emitted = rows(mix_plan.emit(docs), "doc_id")
    copy_histogram = Counter(Counter(emitted).values())

    assert copy_histogram.keys() == {3, 4} and copy_histogram.total() == 4000
    assert copy_histogram[4] / 4000 == pytest.approx(0.25, abs=0.03)
    assert rows(mix_plan.emit(docs.repartition(2)), "doc_id") == emitted


def test_edge_case_documents_are_sized_by_word_count_and_emitted_unchanged(spark):
    records = [*EDGE_CASE_DOCUMENTS, (7, "", "aa", "wordless")]
    docs = documents(spark, records)
    mix_plan = plan_mix(docs, [1], budget=9, max_rate=2)
    assert rows(mix_plan.report(), "doc_id", "size") == sort_rows(
        (doc_id, len((text or "").encode().split())) for doc_id, text, *_ in records
    )
    assert rows(mix_plan.emit(docs)) == sort_rows(
        map(as_given, EDGE_CASE_DOCUMENTS * 2)
    )


def test_empty_input_returns_empty_mix(spark):
    empty_df = documents(spark, [])
    mix_plan = queries.build_mix_plan(empty_df)
    assert rows(mix_plan.report()) == rows(mix_plan.emit(empty_df)) == []


def test_query_samples_each_source_close_to_its_target(spark, sample_dir):
    report_pdf = queries.source_mix(spark, sample_dir).toPandas()
    source_totals = report_pdf.groupby("source").agg(
        {"taken": "sum", "target": "first"}
    )
    assert source_totals.target.sum() == pytest.approx(1.5 * report_pdf["size"].sum())
    assert list(source_totals.taken) == pytest.approx(
        list(source_totals.target), rel=0.1
    )
    assert (report_pdf.taken <= 2 * report_pdf["size"]).all()
