"""Helpers for running this package's Python code on the executors, one Arrow batch at a time."""

import io
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.storage import files
from bidroster.storage.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

# Several copies of each batch are held off-heap, and Spark's default of 64 MiB is no faster for these operators.
_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

_shipped_application_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers, and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable in the executors' Python workers, once per application.

    Skipped if the library was imported from an archive, since `--py-files` has then already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _shipped_application_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    path = (
        f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-{uuid4().hex}.zip"
    )
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_application_ids.add(sc.applicationId)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply `func` as an Arrow UDF that receives one array per input column."""
    prepare_workers(SparkSession.active())
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type)(*columns)


def map_arrow_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def encode_utf8(text: Column | str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def values(array: pa.Array) -> Iterator:
    """Lazily convert an array's elements to Python values, to avoid holding two copies of a batch in memory."""
    return (value.as_py() for value in array)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of the batches as tuples of Python values."""
    for batch in batches:
        yield from zip(*map(values, batch.columns), strict=True)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Split batches at row boundaries into slices with about `target_bytes` in `column`, which must have no nulls."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // target_bytes
        )
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)
