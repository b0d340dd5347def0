"""File utilities that work on any Hadoop-compatible file system."""

from collections.abc import Container
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

# Snappy, Spark's default, finds no repeated sequences in hexadecimal IDs. Zstandard halves their size.
COMPRESSION = "zstd"


def _location(spark: SparkSession, path: str):
    # Looking up the fully qualified class name takes one JVM call instead of one per package.
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _location(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its file system scheme, such as 'hdfs:' or 'file:'."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_folders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted directories under `folder` that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().toString()
        for status in fs.globStatus(hadoop_path) or ()
        if status.isDirectory()
    )


def sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file under `folder` that matches a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, f"{folder}/{pattern}")
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.globStatus(hadoop_path) or ()
    }


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    rename(spark, temp_path, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. Raise OSError if `new_path` already exists or the rename fails."""
    fs, source_path = _resolve_path(spark, path)
    target_path = _location(spark, new_path)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {path} to {new_path}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


class ManagedFolder:
    """A new, uniquely named directory under `parent`. Nothing outside it is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self._system.delete(self._location, True)

    def keep_only(self, qualified_paths: Container[str]) -> bool:
        """Delete entries not in `qualified_paths`, and the directory if none remain. Return whether it still exists."""
        entries = [
            status.getPath() for status in self._system.listStatus(self._location)
        ]
        entries_to_delete = [
            entry for entry in entries if entry.toString() not in qualified_paths
        ]
        has_retained_entries = len(entries_to_delete) < len(entries)
        for entry in entries_to_delete if has_retained_entries else [self._location]:
            self._system.delete(entry, True)
        return has_retained_entries


class TemporaryFolder(ManagedFolder):
    """A managed directory that is deleted on application exit unless it is removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent, label)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory now and cancel its deletion on exit."""
        super().remove()
        self._system.cancelDeleteOnExit(self._location)
