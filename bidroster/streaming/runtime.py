"""Shared runtime for streaming jobs: query lifecycle and stateful deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, fields
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidroster.sources.streams import FolderSource
from bidroster.storage import files
from bidroster.storage.batches import BatchTable
from bidroster.storage.scratch import cached
from bidroster.streaming import ownership
from bidroster.validation import require_non_blank

# Jobs must never evict a key, so use RocksDB to keep state on executor disks rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted file system, Spark's default checkpoint file manager spawns about twenty subprocesses per file. Renames
# are already atomic there, and Hadoop already writes a checksum alongside each file.
_MOUNTED_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True, kw_only=True)
class StreamingJob(ABC):
    """Base class for `foreachBatch` streaming jobs, configured through their dataclass fields.

    After a failure Spark replays a micro-batch with the same ID and rows, so `process` must be idempotent.
    """

    checkpoint: str

    output_mode: ClassVar[str] = "append"
    can_skip_folder_backlog: ClassVar[bool] = False

    def __post_init__(self) -> None:
        required = {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.default is not None
        }
        require_non_blank(**required)
        skips_backlog = any(
            isinstance(value, FolderSource) and value.from_latest
            for value in required.values()
        )
        if skips_backlog and not self.can_skip_folder_backlog:
            raise ValueError(
                f"{type(self).__name__} must read a source folder from its start"
            )

    @abstractmethod
    def stream(self, spark: SparkSession) -> DataFrame:
        """Build the job's streaming DataFrame."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of `stream` and write the results."""

    def output_folders(self) -> list[str]:
        """Return the job's `path`, if it has one, and the paths of its `BatchTable` sinks."""
        settings = {field.name: getattr(self, field.name) for field in fields(self)}
        sink_paths = [
            value.path for value in settings.values() if isinstance(value, BatchTable)
        ]
        return [settings["path"], *sink_paths] if "path" in settings else sink_paths

    def start(self, spark: SparkSession, **trigger: str | bool) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint. Keyword arguments are passed to Spark's `trigger`.

        Raises ForeignOutputError if an output folder was written by a job with a different checkpoint.
        """
        ownership.validate_output_ownership(
            spark, self.checkpoint, self.output_folders()
        )
        writer = (
            self.stream(spark)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
        )
        ownership.write_ownership_markers(spark, self.checkpoint, self.output_folders())
        if trigger:
            writer = writer.trigger(**trigger)
        is_mounted = files.qualify_path(spark, self.checkpoint).startswith("file:")
        with _apply_session_defaults(
            spark,
            _STATE_STORE_DEFAULTS
            | (_MOUNTED_CHECKPOINT_DEFAULTS if is_mounted else {}),
        ):
            return writer.start(checkpointLocation=self.checkpoint)

    def catch_up(self, spark: SparkSession) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(spark, availableNow=True).awaitTermination()

    @contextmanager
    def running(self, spark: SparkSession) -> Iterator[StreamingQuery]:
        """Start the query on entering the context and stop it on exit."""
        query = self.start(spark)
        try:
            yield query
        finally:
            query.stop()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)


class StatefulJob(StreamingJob):
    """A streaming job backed by Spark's state store. Each micro-batch contains only the updated rows."""

    output_mode = "update"

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialise the batch so every state partition commits, even if `process` skips an already written batch.
        with cached(batch):
            batch.count()
            # Spark disables adaptive query execution for stateful plans, but downstream joins need it to handle skew.
            with _override_session_conf(
                batch.sparkSession, "spark.sql.adaptive.enabled", "true"
            ):
                self.process(batch, batch_id)


def arrivals(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit one row per key in each micro-batch, with an `is_new` flag and running `aggregates` for that key.

    Unlike `dropDuplicates`, this pre-aggregates duplicates before the shuffle, so a hot key does not overload one task,
    and the surviving values are deterministic. In a stream, `current_timestamp` is the batch timestamp, which is
    stored in the checkpoint, so a replayed batch flags the same keys as new.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(is_new, *aggregates)
    )


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key only in the first micro-batch that contains it, with `aggregates` over its rows in that batch."""
    return arrivals(stream_df, keys, *aggregates).filter("is_new").drop("is_new")


@contextmanager
def _override_session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def _apply_session_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query started in the context keeps its own copy."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
