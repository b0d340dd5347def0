"""Tests for the corpus pipeline, where each stage consumes the output of the previous one."""

from collections import Counter

import pytest

import corpus_pipeline
from bidroster.storage.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    as_given,
    documents,
    generate_text,
)
from tests.support import sort_rows, rows

CLEAN_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 900, lang), lang, lang)
    for doc_id, lang in enumerate(list(SYLLABLES) * 12)
]
UNKNOWN_LANGUAGE_DOCUMENTS = [(100, None, "aa", "aa"), (101, "1, 2, 3", "aa", "aa")]
EXACT_DUPLICATES = [
    CLEAN_DOCUMENTS[0],
    (102, CLEAN_DOCUMENTS[1][1].replace(" ", "\n "), "bb", "cc"),
]
NEAR_DUPLICATES = [
    (103, f"{CLEAN_DOCUMENTS[3][1]} ka", "aa", "bb"),
    (104, CLEAN_DOCUMENTS[6][1].capitalize(), "aa", "aa"),
]


def test_each_stage_removes_only_its_target_rows(spark):
    docs_df = documents(
        spark,
        CLEAN_DOCUMENTS
        + UNKNOWN_LANGUAGE_DOCUMENTS
        + EXACT_DUPLICATES
        + NEAR_DUPLICATES,
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs_df = materialize(stage(spark, docs_df, "unused"))

    assert rows(stage_outputs["language_id"]) == sorted(
        map(as_given, CLEAN_DOCUMENTS + EXACT_DUPLICATES + NEAR_DUPLICATES)
    )
    assert rows(stage_outputs["exact_dedup"]) == sorted(
        map(as_given, CLEAN_DOCUMENTS + NEAR_DUPLICATES)
    )
    assert rows(stage_outputs["simhash_near_dedup"]) == sorted(
        map(as_given, CLEAN_DOCUMENTS)
    )
    mixed_rows = rows(stage_outputs["source_mix"])
    assert set(mixed_rows) <= set(map(as_given, CLEAN_DOCUMENTS))
    # With a word budget equal to 54 documents, the highest-weighted source hits its cap and the rest is split 2:1.
    assert Counter(row[3] for row in mixed_rows) == {"aa": 24, "bb": 20, "cc": 10}
    assert rows(stage_outputs["best_fit_packing"].filter("piece = 0"), "doc_id") == [
        row[:1] for row in mixed_rows
    ]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_filter_stage_returns_unmodified_subset_of_edge_case_rows(spark, name):
    output_rows = rows(
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, EDGE_CASE_DOCUMENTS), "unused"
        )
    )
    assert output_rows and set(output_rows) <= set(map(as_given, EDGE_CASE_DOCUMENTS))


def test_packing_stage_packs_every_edge_case_row(spark):
    packed_df = corpus_pipeline.pack_sequences(
        spark, documents(spark, EDGE_CASE_DOCUMENTS), "unused"
    )
    assert rows(packed_df.filter("piece = 0"), "doc_id") == sort_rows(
        record[:1] for record in EDGE_CASE_DOCUMENTS
    )


@pytest.mark.parametrize(
    ("records", "survivor"),
    [(EDGE_CASE_DOCUMENTS, [2**62]), ([], [])],
    ids=["odd", "empty"],
)
def test_pipeline_runs_end_to_end_from_directory(spark, tmp_path, records, survivor):
    documents(spark, records).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    doc_ids = {doc_id for (doc_id,) in rows(packed_df, "doc_id")}
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert (
        set(survivor)
        <= doc_ids
        <= {doc_id for doc_id, text, *_ in records if any(map(str.isalpha, text or ""))}
    )
