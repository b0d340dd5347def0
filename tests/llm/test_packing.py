"""Tests that token ids match the tokenizer, dominance reduction stays optimal, and each piece is packed once."""

import math
import random
import zlib
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bidroster.llm import queries
from bidroster.llm.bin_packing import pack, reduce_by_dominance
from bidroster.llm.packing import tokenize_and_chunk, assemble_sequences, pack_pieces
from bidroster.llm.tokens import Encoder, as_bytes, resolve_tokenizer_path
from bidroster.storage.scratch import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    add_conflicting_columns,
)
from tests.support import connect_duckdb, sort_rows, rows

FRAGMENTS = [
    *map(chr, range(0x180)),
    *" \t\n\r\x0b\x0c" * 20,
    *[
        "the",
        "The",
        "café",
        "CAFÉ",
        "straße",
        "'s",
        "'LL",
        "...",
        "12",
        "ΟΔΟΣ",
        "İ",
        "日本",
        "\N{AUTOMOBILE}",
    ]
    * 10,
    *[
        "\N{COMBINING ACUTE ACCENT}",
        "\N{EM SPACE}",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ]
    * 5,
]


def expected_chunks(records, sequence_length):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.VOCABULARY_FILE))
    for doc_id, text, *_ in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), sequence_length)):
            yield doc_id, piece, start, len(
                ids[start : start + sequence_length]
            ), as_bytes(ids[start : start + sequence_length])


def count_gapless_sequences(packed_df, sequence_length):
    next_offsets = {}
    for sequence_id, offset, size in rows(packed_df, "sequence_id", "offset", "length"):
        assert (
            offset == next_offsets.get(sequence_id, 0)
            and offset + size <= sequence_length
        )
        next_offsets[sequence_id] = offset + size
    return len(next_offsets)


def optimal_bin_count(lengths, capacity):
    @cache
    def solve(items):
        """Return the minimum (bin count, load of the last bin) over all packings of the items."""
        subproblems = ((*solve(items - {item}), lengths[item]) for item in items)
        candidates = (
            (bins, load + size) if load + size <= capacity else (bins + 1, size)
            for bins, load, size in subproblems
        )
        return min(candidates, default=(0, capacity))

    return solve(frozenset(range(len(lengths))))[0]


@pytest.mark.parametrize("specials_as_text", [False, True])
@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.VOCABULARY_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word, specials_as_text):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = specials_as_text
    encoder = Encoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"), specials_as_text
    )

    assert encoder.by_word == by_word
    expected = [
        as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts[3:]
    ]
    assert encoder.encode(pa.array(texts)[3:]).to_pylist() == expected


@pytest.mark.parametrize(
    ("lengths", "first_bin"),
    [
        ([95, 10, 10], [95]),
        ([60, 40, 5, 5, 5], [60, 40]),
        ([60, 35, 30], [60, 35]),
        ([60, 36, 16, 15, 14], [60, 36]),
        ([50, 30, 19, 18, 17], [50, 30, 19]),
    ],
    ids=[
        "nothing fits",
        "exact fit",
        "only one fits",
        "one outweighs any two",
        "dominant pair",
    ],
)
def test_reduction_assigns_dominant_set_to_first_bin(lengths, first_bin):
    fixed_bins, _ = reduce_by_dominance(lengths, 100)
    assert [lengths[item] for item in fixed_bins[0]] == first_bin


def test_fixed_bins_are_part_of_an_optimal_packing():
    rng = random.Random(1)
    for _ in range(400):
        min_length = rng.randint(1, 12)
        lengths = [
            rng.randint(min_length, rng.choice([16, 24, 40]))
            for _ in range(rng.randrange(10))
        ]
        fixed_bins, remaining = reduce_by_dominance(lengths, 40)
        assert len(fixed_bins) + optimal_bin_count(
            [lengths[item] for item in remaining], 40
        ) == optimal_bin_count(lengths, 40)
        bins = pack(lengths, 40)
        assert sorted(item for bin_items in bins for item in bin_items) == list(
            range(len(lengths))
        )
        assert all(sum(lengths[item] for item in bin_items) <= 40 for bin_items in bins)


def test_edge_case_documents_round_trip_through_sequences(spark):
    pieces_df = tokenize_and_chunk(
        documents(spark, EDGE_CASE_DOCUMENTS),
        resolve_tokenizer_path(queries.VOCABULARY_FILE),
        1,
        sequence_length=100,
    )
    packed_df = materialize(
        pack_pieces(
            add_conflicting_columns(pieces_df), sequence_length=100, shard_pieces=500
        )
    )
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    placements = rows(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    actual = [
        (*piece, size, sequences[sequence_id][4 * offset : 4 * (offset + size)])
        for *piece, size, sequence_id, offset in placements
    ]

    assert sort_rows(actual) == sort_rows(expected_chunks(EDGE_CASE_DOCUMENTS, 100))
    assert count_gapless_sequences(packed_df, 100) == len(sequences)
    assert packed_df.columns == [
        *pieces_df.columns,
        *CONFLICTING_COLUMNS,
        "sequence_id",
        "offset",
    ]


def test_empty_input_produces_no_sequences(spark):
    assert rows(queries.build_packing_plan(documents(spark, []))) == []


def test_query_packs_full_corpus_near_optimally(spark, sample_dir):
    expected = list(
        expected_chunks(
            connect_duckdb(sample_dir)
            .sql("SELECT doc_id, text FROM documents")
            .fetchall(),
            4096,
        )
    )
    packed_df = materialize(queries.best_fit_packing(spark, sample_dir))
    assert rows(packed_df.drop("sequence_id", "offset")) == sorted(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    )
    assert (
        count_gapless_sequences(packed_df, 4096)
        <= math.ceil(sum(piece[3] for piece in expected) / 4096) + 1
    )
