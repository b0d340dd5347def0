"""Streaming I/O for binary files on shared storage, used by the executors' Python workers."""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.storage import files

# Maps each Hadoop URI scheme that Arrow supports to its Arrow equivalent.
_ARROW_SCHEMES = {"file": "file", "gs": "gs", "hdfs": "hdfs", "s3": "s3", "s3a": "s3"}
_BUFFER_BYTES = 1 << 20


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Return `file`, `length` and `content` for each non-empty file at or below `path` whose name matches a glob.

    `content` is null if workers can open the file directly. On other filesystems, Spark reads each file in full.
    """
    files_df = spark.read.format("binaryFile").load(
        path, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    is_streamable = files.qualify_path(spark, path).partition(":")[0] in _ARROW_SCHEMES
    content = F.lit(None).cast("binary") if is_streamable else F.col("content")
    return files_df.select(
        F.col("path").alias("file"), "length", content.alias("content")
    )


def open_file(file: str, content: bytes | None = None) -> BinaryIO:
    """Open a file returned by `list_files`."""
    if content is not None:
        return io.BytesIO(content)
    filesystem, path = _resolve_filesystem(file)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Ensure that `folder` exists and is empty, and return its fully qualified path for use on the executors."""
    folder = files.qualify_path(spark, folder)
    if folder.partition(":")[0] not in _ARROW_SCHEMES:
        raise ValueError(
            f"cannot write to {folder}: the scheme must be one of {', '.join(_ARROW_SCHEMES)}"
        )
    if files.matching(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    return folder


def get_task_output_path(folder: str, suffix: str) -> str:
    """Return the output path of the current task, which is the same for every task attempt."""
    return f"{folder}/part-{TaskContext.get().partitionId():06d}{suffix}"


@contextmanager
def create_file(file: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it on success, so a lost executor never exposes a partial file."""
    filesystem, path = _resolve_filesystem(file)
    temp_path = f"{path.rpartition('/')[0]}/.attempt-{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(file: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = file.partition(":")
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES[scheme]}:{quote(rest, safe='/:@')}")
