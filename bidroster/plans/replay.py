"""Helpers that replay stored tables as job inputs: text files, streaming file sources and a snapshot history."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.sources import schemas
from bidroster.sources.streams import FolderSource
from bidroster.storage import files
from bidroster.storage.history import SnapshotHistory
from bidroster.storage.scratch import create_scratch_folder
from bidroster.streaming.runtime import StreamingJob


def write_text_files(lines_df: DataFrame) -> str:
    """Write a DataFrame of raw lines as text files in a scratch directory and return their path."""
    path = f"{create_scratch_folder(lines_df.sparkSession, 'file')}/lines"
    lines_df.write.text(path)
    return path


@contextmanager
def scratch_history(
    spark: SparkSession, snapshots: DataFrame | None = None
) -> Iterator[SnapshotHistory]:
    """Yield a snapshot history in a temporary database, seeded with `snapshots` if given and without tables otherwise.

    The database is dropped on exit. The table files are kept, so DataFrames read from them remain usable.
    """
    history = SnapshotHistory(
        f"auction_{uuid4().hex}", location=create_scratch_folder(spark, "history")
    )
    # Dropping a database deletes its directory, so give it an empty one separate from the tables.
    replace(history, location=create_scratch_folder(spark, "database")).create_database(
        spark
    )
    try:
        if snapshots is not None:
            history.create(spark)
            history.append(snapshots)
        yield history
    finally:
        spark.sql(f"DROP DATABASE {history.database} CASCADE")


def create_empty_source(
    spark: SparkSession,
    schema: str = schemas.MESSAGES_SCHEMA,
    from_latest: bool = False,
) -> FolderSource:
    """Create an empty source for `append_to_source`. Each append is read as one batch, as its files are unordered."""
    return FolderSource(
        create_scratch_folder(spark, "source"),
        schema,
        from_latest,
        max_bytes_per_batch=None,
    )


def append_to_source(source: FolderSource, df: DataFrame) -> None:
    """Append the rows to the source directory as Parquet files."""
    df.write.mode("append").parquet(source.path, compression=files.COMPRESSION)


def split_by_time(
    df: DataFrame, time_column: str, cutoff_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those before the cutoff, given in epoch seconds, and those at or after it."""
    is_before_cutoff = F.col(time_column) < F.timestamp_seconds(F.lit(cutoff_seconds))
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def split_messages_by_arrival(
    messages: DataFrame, num_chunks: int = 3
) -> list[DataFrame]:
    """Split messages into consecutive chunks by `message_id`, which is their original arrival order."""
    message_id = F.col("message_id")
    return [
        messages.filter(message_id.between(*bounds))
        for bounds in _split_into_equal_ranges(messages, message_id, num_chunks)
    ]


def split_bids_by_delivery(bids: DataFrame, num_chunks: int = 3) -> list[DataFrame]:
    """Split bids into consecutive chunks by delivery time, oldest first."""
    ranges = _split_into_equal_ranges(bids, F.unix_micros("delivered_at"), num_chunks)
    return [
        bids.filter(F.col("delivered_at").between(*map(F.timestamp_micros, bounds)))
        for bounds in ranges
    ]


def replay(
    spark: SparkSession,
    job: StreamingJob,
    chunks_by_source: dict[FolderSource, Sequence[DataFrame]],
) -> None:
    """Append one chunk at a time to every source, resuming the job from its checkpoint after each round."""
    for chunks in zip(*chunks_by_source.values(), strict=True):
        for source, chunk in zip(chunks_by_source, chunks, strict=True):
            append_to_source(source, chunk)
        job.catch_up(spark)


def _split_into_equal_ranges(
    df: DataFrame, split_col: Column, num_ranges: int
) -> list[tuple[Column, Column]]:
    """Return the inclusive bounds of `num_ranges` ranges that cover all values of the integer column `split_col`."""
    min_value, max_value = (
        bound or 0 for bound in df.agg(F.min(split_col), F.max(split_col)).first()
    )
    boundaries = [
        min_value + (max_value + 1 - min_value) * i // num_ranges
        for i in range(num_ranges + 1)
    ]
    return [(F.lit(start), F.lit(end - 1)) for start, end in pairwise(boundaries)]
