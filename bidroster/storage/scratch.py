"""Working space that outlives executors: folders under the shared `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from bidroster.storage import files


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions may leave it unconfigured."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir must name a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bidroster-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that lasts until the application ends, and return its path."""
    return _create_temp_folder(spark, label).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back.

    This avoids recomputation when several steps read it. It also truncates the lineage in a way that survives executor
    loss, freezes non-deterministic columns, and gives Spark accurate size statistics for planning later joins.
    """
    return IterationCheckpointer().advance(rows)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return global aggregates of the materialized data.

    An `Observation` would avoid rescanning the aggregated columns, but in Spark 4.1 it leaves the session in a state
    in which no fitted Spark ML classifier can be applied.
    """
    materialized_df = materialize(rows)
    return (
        materialized_df,
        materialized_df.agg(*(expr.alias(name) for name, expr in metrics.items()))
        .first()
        .asDict(),
    )


class IterationCheckpointer:
    """Checkpoints each step of an iterative computation, keeping only the latest in scratch storage."""

    def __init__(self) -> None:
        self._newest: files.TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state. It may derive from the previous checkpoint, which is deleted afterwards."""
        spark = rows.sparkSession
        folder = _create_temp_folder(spark, "step")
        rows.write.parquet(f"{folder.path}/rows", compression=files.COMPRESSION)
        self.release()
        self._newest = folder
        return spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")

    def release(self) -> None:
        """Delete the latest checkpoint, if any."""
        if self._newest:
            self._newest.remove()
            self._newest = None


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def pinned(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but eager. Spark only knows and reuses the partitioning once the cache is populated."""
    with cached(rows):
        rows.count()
        yield rows


def _create_temp_folder(spark: SparkSession, label: str) -> files.TemporaryFolder:
    return files.TemporaryFolder(spark, get_scratch_root(spark), f"bidroster-{label}")
