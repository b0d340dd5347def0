"""Tests that the block-wise scan finds the same documents as a sequential read of each token file."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bidroster.llm import blobs
from bidroster.llm.token_counts import count_tokens
from tests.support import rows

# The same two bytes also span the boundary between ids 0x0200 and 0x0001, where they must not match as a separator.
EOS_TOKEN_ID = 0x0102
FILES = {
    "plain.bin": [5, 0x0200, 0x0001, EOS_TOKEN_ID, 7, EOS_TOKEN_ID],
    "gaps.bin": [EOS_TOKEN_ID, EOS_TOKEN_ID, 1, EOS_TOKEN_ID, EOS_TOKEN_ID],
    "open.bin": [1, 2, EOS_TOKEN_ID, 3, 4],
    "endless.bin": [9] * 23,
    "empty.bin": [],
    "nested/long.bin": [1, EOS_TOKEN_ID, *[2] * 500, EOS_TOKEN_ID, 3, EOS_TOKEN_ID],
    "random.bin": np.random.default_rng(0)
    .choice([1, 2, 3, EOS_TOKEN_ID], 300)
    .tolist(),
}


def expected_documents(file_name):
    ids = FILES[file_name]
    eos_offsets = [offset for offset, token in enumerate(ids) if token == EOS_TOKEN_ID]
    for position, (prev_end, end) in enumerate(
        zip([-1, *eos_offsets], [*eos_offsets, len(ids)], strict=True)
    ):
        if prev_end + 1 < len(ids):
            yield file_name, position, prev_end + 1, end - prev_end - 1, end < len(ids)


@pytest.mark.parametrize(
    ("dtype", "block_tokens", "through_spark"),
    [("<u2", 1, False), (">u4", 7, False), ("<u2", 7, True), ("<i4", 999, False)],
)
def test_counts_documents_spanning_blocks(
    spark, tmp_path, monkeypatch, dtype, block_tokens, through_spark
):
    (tmp_path / "nested").mkdir()
    (tmp_path / "notes.txt").write_text("not tokens!")
    for file_name, ids in FILES.items():
        np.array(ids, dtype).tofile(tmp_path / file_name)
    if through_spark:
        monkeypatch.setattr(blobs, "_ARROW_SCHEMES", {})
    counts_df = count_tokens(
        spark, str(tmp_path), EOS_TOKEN_ID, dtype, block_tokens=block_tokens
    )
    relative_paths_df = counts_df.withColumn(
        "file", F.substring_index("file", f"{tmp_path}/", -1)
    )
    assert rows(relative_paths_df) == sorted(
        row for file_name in FILES for row in expected_documents(file_name)
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert rows(count_tokens(spark, str(tmp_path), EOS_TOKEN_ID)) == []


def test_rejects_truncated_file_and_out_of_range_separator(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(PySparkException, match="cut.bin ends in the middle"):
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID)
    with pytest.raises(ValueError, match="cannot be 70000"):
        count_tokens(spark, str(tmp_path), 70_000)


def test_counts_documents_spanning_block_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("bidroster.llm.token_counts._BLOCKS_PER_STRETCH", 3)
    lengths = [40, 0, 5, 11, 0, 0, 70, 1, 12]
    np.array([token for n in lengths for token in [7] * n + [9]], "<u2").tofile(
        tmp_path / "tokens.bin"
    )
    counts_df = count_tokens(spark, str(tmp_path), separator=9, block_tokens=4)
    assert rows(counts_df, "position", "n_tokens") == list(enumerate(lengths))
