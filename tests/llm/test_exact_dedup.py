"""Test exact deduplication against a plain Python reference that groups by normalised text."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from bidroster.llm import lookups, queries, queries_sql
from bidroster.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    merge_runs,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    as_given,
    documents,
    generate_text,
    smallest,
)
from tests.support import assert_matches_sql, get_final_plan, sort_rows, rows

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n\x0b\x0cb",
    " a b",
    "\n\na b",
    "a b ",
    "A b",
    "a\N{NO-BREAK SPACE}b",
    "a\x1cb",
]
RECORDS = [
    *EDGE_CASE_DOCUMENTS,
    *((doc_id, text, "aa", "web") for doc_id, text in enumerate(WHITESPACE_VARIANTS)),
    *(
        (100 + index, generate_text(index % 40 if index % 3 else "hot", 8), "aa", "web")
        for index in range(90)
    ),
]


def normalise_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected_duplicate_groups():
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in RECORDS:
        ids_by_text[normalise_whitespace(text)].append(doc_id)
    return ids_by_text


@pytest.mark.parametrize(
    "settings",
    [{}, {"fan_in": 2, "digest_digits": 1}],
    ids=["default", "colliding digests"],
)
def test_groups_duplicates_by_normalised_text(spark, settings):
    groups_df = find_exact_duplicate_groups(documents(spark, RECORDS), **settings)
    assert rows(groups_df.drop("text_hash")) == sort_rows(
        (
            doc_id,
            smallest(ids),
            len(ids),
            doc_id == smallest(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in expected_duplicate_groups().items()
        for doc_id in ids
    )


def test_full_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    docs = documents(spark, RECORDS)
    expected = rows(find_exact_duplicate_groups(docs).drop("text_sha256"))
    monkeypatch.setattr(F, "sha2", lambda text, bits: F.hex(F.length(text) % 3))
    assert rows(find_exact_duplicate_groups(docs).drop("text_sha256")) == expected


def test_group_join_excludes_text_column(spark, like_a_cluster, capsys):
    plan = get_final_plan(
        find_exact_duplicate_groups(documents(spark, RECORDS)), capsys
    )
    assert "SortMergeJoin" in plan and not re.search(r"\btext#", plan)


def test_keeps_one_unchanged_row_per_group_with_broadcast_disabled(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(lookups, "_BROADCAST_BYTES", -1)
    deduplicated_rows = rows(drop_exact_duplicates(documents(spark, RECORDS)))
    assert set(deduplicated_rows) <= set(map(as_given, RECORDS))
    expected = sort_rows(
        (smallest(ids), text) for text, ids in expected_duplicate_groups().items()
    )
    assert (
        sort_rows(
            (doc_id, normalise_whitespace(text))
            for doc_id, text, *_ in deduplicated_rows
        )
        == expected
    )


def test_merge_runs_uses_one_shuffle_per_tree_level(spark, capsys):
    entries_df = spark.range(0, 9, 1, 3).selectExpr(
        "id AS run", "id AS doc_id", "id AS text_hash", "id % 2 AS key"
    )
    merged_df = merge_runs(entries_df, ["key"], n_runs=9, fan_in=2)
    plan = get_final_plan(merged_df, capsys)
    assert (plan.count("Exchange hashpartitioning"), plan.count("SortAggregate")) == (
        4,
        8,
    )
    assert rows(merged_df, "key", "first.doc_id", "group_size") == [
        (0, 0, 5),
        (1, 1, 4),
    ]


def test_empty_input_returns_no_rows_and_preserves_columns(spark):
    empty_df = documents(spark, [])
    deduplicated_df = drop_exact_duplicates(empty_df)
    assert (deduplicated_df.columns, rows(deduplicated_df)) == (empty_df.columns, [])


def test_query_matches_reference_sql(spark, sample_dir):
    assert assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir),
        queries_sql.EXACT_DUPLICATES,
        sample_dir,
    )
