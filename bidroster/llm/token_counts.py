"""Count tokens per document in flat token files, which have no index and end each document with a separator id.

Files are split into blocks that are searched for the separator independently. A prefix scan over small per-block
summaries then gives each block the number of preceding documents and the start offset of its first document, which
may be many blocks earlier.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidroster.llm import blobs
from bidroster.llm.workers import Batches, map_arrow_partitions, iter_rows
from bidroster.operators.joins import repartition_by_keys
from bidroster.storage.scratch import materialize
from bidroster.validation import require_positive

_BLOCK_KEYS = ["file", "block_start"]
_BLOCK_GROUP_KEYS = ["file", "stretch"]
_BLOCKS_PER_STRETCH = 4096
_BLOCK_ENDS_SCHEMA = "file string, block_start long, ends array<long>, open_end long"


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    pattern: str = "*.bin",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document in the token files at or under `path`, reading ids as the NumPy type `dtype`.

    The columns are `file`, the document's zero-based `position` in the file, its `start` offset in tokens, `n_tokens`
    (excluding the separator) and `terminated` (whether it ends with a separator). Consecutive separators delimit an
    empty document. Tokens after a file's last separator form an unterminated document. An empty file has no documents,
    and a file truncated in the middle of an id fails the job. `block_tokens` does not affect the result.
    """
    require_positive(block_tokens=block_tokens)
    token_dtype = np.dtype(dtype)
    if not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max:
        raise ValueError(f"ids of the type {dtype} cannot be {separator}")
    blocks = _split_into_blocks(
        blobs.list_files(spark, path, pattern), token_dtype.itemsize, block_tokens
    )
    block_ends = map_arrow_partitions(
        repartition_by_keys(blocks, *_BLOCK_KEYS),
        partial(_find_document_ends, separator, token_dtype),
        _BLOCK_ENDS_SCHEMA,
    )
    block_stats = materialize(
        block_ends.withColumns(
            {"n_ends": F.size("ends"), "last_end": F.array_max("ends")}
        )
    )

    doc_ends = block_stats.join(
        _prefix_scan(block_stats, block_tokens), _BLOCK_KEYS
    ).select("*", F.posexplode("ends").alias("index", "end"))
    start = F.coalesce(F.get("ends", F.col("index") - 1), "end_before") + 1
    return doc_ends.select(
        "file",
        (F.col("n_before") + F.col("index")).alias("position"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (~F.col("end").eqNullSafe(F.col("open_end"))).alias("terminated"),
    )


def _prefix_scan(block_stats: DataFrame, block_tokens: int) -> DataFrame:
    """For each block, compute the number of preceding document ends in its file and the offset of the last one.

    The scan runs across block groups (`stretch`), then within each group, so no task holds all blocks of a huge file.
    """
    group_id = F.floor(
        F.col("block_start") / (block_tokens * _BLOCKS_PER_STRETCH)
    ).alias("stretch")
    blocks = block_stats.select(*_BLOCK_KEYS, group_id, "n_ends", "last_end")
    group_stats = blocks.groupBy(*_BLOCK_GROUP_KEYS).agg(
        F.sum("n_ends").alias("n_ends"), F.max("last_end").alias("last_end")
    )
    # Seed each group with a row that has a null block_start and carries the aggregates of all preceding groups.
    seed_rows = _with_prefix_aggregates(group_stats, ["file"], "stretch").select(
        *_BLOCK_GROUP_KEYS,
        F.col("n_before").alias("n_ends"),
        F.col("end_before").alias("last_end"),
    )
    scanned = _with_prefix_aggregates(
        blocks.unionByName(seed_rows, allowMissingColumns=True),
        _BLOCK_GROUP_KEYS,
        "block_start",
    )
    return scanned.select(*_BLOCK_KEYS, "n_before", "end_before").dropna()


def _with_prefix_aggregates(
    summaries: DataFrame, partition_cols: list[str], order_col: str
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_before = F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0))
    end_before = F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1))
    return summaries.withColumns({"n_before": n_before, "end_before": end_before})


def _split_into_blocks(files: DataFrame, id_bytes: int, block_tokens: int) -> DataFrame:
    truncation_error = F.raise_error(
        F.concat("file", F.lit(" ends in the middle of a token id"))
    )
    total_tokens = F.when(
        F.col("length") % id_bytes == 0, (F.col("length") / id_bytes).cast("long")
    ).otherwise(truncation_error)
    start = F.col("block_start")
    size = F.least(total_tokens - start, F.lit(block_tokens))
    content = F.substring(
        "content", (start * id_bytes + 1).try_cast("int"), (size * id_bytes).cast("int")
    )
    return (
        files.filter(F.col("length") > 0)
        .withColumn(
            "block_start",
            F.explode(F.sequence(F.lit(0), total_tokens - 1, F.lit(block_tokens))),
        )
        .select(
            *_BLOCK_KEYS,
            size.alias("size"),
            (start + size == total_tokens).alias("is_last"),
            content.alias("content"),
        )
    )


def _find_document_ends(separator: int, kind: np.dtype, blocks: Batches) -> Batches:
    """Yield each block's document end offsets in its file. `open_end` marks the end of an unterminated document."""
    for file, start, size, is_last, content in iter_rows(blocks):
        if content is None:
            with blobs.open_file(file) as stream:
                stream.seek(start * kind.itemsize)
                content = stream.read(size * kind.itemsize)
        ids = np.frombuffer(content, kind, size)
        ends = np.flatnonzero(ids == separator) + start
        unterminated_end = start + size if is_last and ids[-1] != separator else None
        if unterminated_end is not None:
            ends = np.append(ends, unterminated_end)
        columns = [
            [file],
            [start],
            pa.array([ends], pa.list_(pa.int64())),
            pa.array([unterminated_end], pa.int64()),
        ]
        yield pa.record_batch(columns, names=[*_BLOCK_KEYS, "ends", "open_end"])
