"""Pack documents into fixed-length training sequences, splitting only documents that exceed the sequence length."""

import math
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidroster.llm import bin_packing
from bidroster.llm.tokens import ID_BYTES, as_bytes, encode_documents
from bidroster.llm.workers import prepare_workers
from bidroster.operators.joins import repartition_by_keys
from bidroster.storage.scratch import materialize_with_metrics
from bidroster.validation import require_positive


def tokenize_and_chunk(
    docs: DataFrame, vocabulary_file: str, end_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of `sequence_length` tokens plus any remainder.

    Each piece has a `doc_id`, a zero-based `piece` index, its `start` offset in the document, its `length`, and `ids`
    as little-endian 32-bit integers. A null or empty text yields a one-token piece. Duplicate rows yield duplicate pieces.
    """
    require_positive(sequence_length=sequence_length)
    tokenized_docs = encode_documents(docs, vocabulary_file).withColumn(
        "ids", F.concat("ids", F.lit(as_bytes([end_id])))
    )
    n_tokens = (F.length("ids") / ID_BYTES).cast("int")
    starts = F.posexplode(
        F.sequence(F.lit(0), n_tokens - 1, F.lit(sequence_length))
    ).alias("piece", "start")
    return tokenized_docs.select("doc_id", "ids", starts).select(
        "doc_id",
        "piece",
        F.col("start").cast("long"),
        F.least(n_tokens - F.col("start"), F.lit(sequence_length))
        .cast("long")
        .alias("length"),
        F.substring(
            "ids", F.col("start") * ID_BYTES + 1, sequence_length * ID_BYTES
        ).alias("ids"),
    )


def pack_pieces(
    pieces: DataFrame, sequence_length: int = 4096, shard_pieces: int = 16_384
) -> DataFrame:
    """Add or replace each piece's `sequence_id` and `offset`. `length` must be between 1 and `sequence_length`.

    Pieces are hash-partitioned into shards of about `shard_pieces` rows, so each shard approximates the corpus's length
    distribution and can be bin-packed independently, wasting about one sequence per shard. The packer receives lengths
    only, not token ids. Ties between pieces of equal length are broken by input order.
    """
    require_positive(sequence_length=sequence_length, shard_pieces=shard_pieces)
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "length"
    )
    indexed_rows, metrics = materialize_with_metrics(
        rows.withColumn("item", F.monotonically_increasing_id()), n=F.count("*")
    )
    shard = F.pmod(
        F.xxhash64("item"), F.lit(max(math.ceil(metrics["n"] / shard_pieces), 1))
    ).alias("shard")

    def sort_and_pack(items: pa.Table) -> pa.Table:
        return _pack_shard(items.sort_by("item"), sequence_length)

    prepare_workers(pieces.sparkSession)
    shards = repartition_by_keys(
        indexed_rows.select(shard, "item", "length"), "shard"
    ).groupBy("shard")
    assignments = shards.applyInArrow(
        sort_and_pack, "item long, sequence_id long, offset long"
    )
    return indexed_rows.join(assignments, "item").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' concatenated `ids`, `doc_ids` and `lengths` in offset order."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _pack_shard(shard: pa.Table, sequence_length: int) -> pa.Table:
    """Bin-pack one shard. Each sequence uses its first item's id as `sequence_id`, which is unique across shards."""
    item_ids = shard["item"].to_pylist()
    lengths = shard["length"].fill_null(0).to_pylist()
    assignments = [
        (item_ids[index], item_ids[bin_indices[0]], offset)
        for bin_indices in bin_packing.pack(lengths, sequence_length)
        for index, offset in zip(
            bin_indices,
            accumulate((lengths[i] for i in bin_indices), initial=0),
            strict=False,
        )
    ]
    return pa.table(
        list(map(list, zip(*assignments, strict=True))),
        names=["item", "sequence_id", "offset"],
    )
