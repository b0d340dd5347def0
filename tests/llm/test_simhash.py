"""Tests that SimHash near-duplicate groups match a brute-force comparison of all fingerprint pairs."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from bidroster.llm import queries
from bidroster.llm.pigeonring import Ring, find_spanning_edges
from bidroster.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    as_given,
    documents,
    generate_text,
    smallest,
)
from tests.support import connect_duckdb, create_df, sort_rows, rows

LONG_TEXT = generate_text("edited", 1500)
RECORDS = [
    *EDGE_CASE_DOCUMENTS,
    *(
        (doc_id, f"{LONG_TEXT} {generate_text(doc_id, doc_id)}", "aa", "web")
        for doc_id in range(6)
    ),
    (0, f"{LONG_TEXT} again", "aa", "web"),
    (10, "One TWO", "aa", "web"),
    (11, "one\n two ", "aa", "web"),
    (12, "a b c d e", "aa", "web"),
]


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & 1 << bit) > len(hashes)
    )


def find_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_components(fingerprints, max_distance=4):
    edges = (
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_components(fingerprints, edges)


def expected_groups(records):
    """Return (doc id, fingerprint, minimum doc id in the group, group size) for each record."""
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in records]
    components = brute_force_components([value for _, value in fingerprints])
    doc_ids = {
        members: [doc_id for doc_id, value in fingerprints if value in members]
        for members in set(components.values())
    }
    return sort_rows(
        (
            doc_id,
            value,
            smallest(doc_ids[components[value]]),
            len(doc_ids[components[value]]),
        )
        for doc_id, value in fingerprints
    )


@pytest.mark.parametrize("length", [1, 2, 3, 4, 5])
def test_every_four_bit_difference_matches_a_key_within_all_chain_budgets(length):
    ring = Ring(4)
    differences = (
        np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64)
    ).sum(axis=1)
    found = np.zeros(len(differences), bool)
    for start in range(ring.size):
        within_budget = [
            np.bitwise_count(differences & ring.chain(start, n)) <= ring.budget(n)
            for n in range(1, 6)
        ]
        key_matches = [
            differences & mask == 0
            for key_start, mask in ring.keys(length)
            if key_start == start
        ]
        found |= np.all(within_budget, axis=0) & np.any(key_matches, axis=0)
    assert found.all()


def test_key_chain_length_grows_with_corpus_size():
    assert [Ring(4).cheapest_chain(n) for n in (0, 10**6, 10**9, 10**11)] == [
        2,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize(
    ("max_distance", "keyed_chain", "block_rows"),
    [(4, None, 8), (4, 3, 1000), (7, None, 30)],
)
def test_spanning_edges_match_brute_force_components(
    spark, configure, max_distance, keyed_chain, block_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    rng, fingerprints = random.Random(1), set()
    for n_copies in [300 if block_rows < 100 else 2000] + [3] * 100:
        centre = rng.getrandbits(64)
        for _ in range(n_copies):
            flipped_bits = rng.sample(range(64), rng.randrange(max_distance + 3))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = rows(
        find_spanning_edges(fingerprints_df, max_distance, keyed_chain, block_rows)
    )
    assert find_components(fingerprints, edges) == brute_force_components(
        fingerprints, max_distance
    )


def test_fully_connected_cluster_produces_few_edges(spark):
    fingerprints = [
        (1 << bit_a | 1 << bit_b,) for bit_a, bit_b in combinations(range(63), 2)
    ]
    assert (
        len(fingerprints) - 1
        <= find_spanning_edges(
            create_df(spark, fingerprints, "fingerprint long"), 4
        ).count()
        < 10 * len(fingerprints)
    )


def test_groups_edge_case_and_near_duplicate_documents(spark):
    groups_df = find_near_duplicate_groups(documents(spark, RECORDS))
    signed_rows = rows(groups_df, "doc_id", "fingerprint", "component_id", "group_size")
    assert sort_rows(
        (doc_id, value % 2**64, *rest) for doc_id, value, *rest in signed_rows
    ) == expected_groups(RECORDS)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    deduplicated_rows = rows(drop_near_duplicates(documents(spark, RECORDS)))
    assert set(deduplicated_rows) <= set(map(as_given, RECORDS))
    assert Counter(row[0] for row in deduplicated_rows) == Counter(
        [None, None, -5, -2, -1, -1, 0, 10, 12, 2**62, 2**62 + 1]
    )


def test_deduplication_handles_empty_input(spark):
    assert rows(drop_near_duplicates(documents(spark, []))) == []


def test_query_matches_brute_force_on_full_corpus(spark, sample_dir):
    expected = expected_groups(
        connect_duckdb(sample_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert rows(queries.simhash_near_dedup(spark, sample_dir)) == [
        (doc_id, f"{value:016x}", min_doc_id, size, doc_id == min_doc_id)
        for doc_id, value, min_doc_id, size in expected
    ]
