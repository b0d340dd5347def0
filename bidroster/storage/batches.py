"""Append-only Parquet tables partitioned by batch ID, with idempotent batch writes."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bidroster.storage import files
from bidroster.validation import require_non_blank

BATCH_COL = "batch"
_SUCCESS_MARKER = re.compile(
    rf"(?P<folder>.*/{BATCH_COL}=(?P<number>\d+)/attempt=\w+)/_SUCCESS"
)
# Up to this many batches are looked up directly by path, so the cost does not grow with the table.
_MAX_DIRECT_LOOKUPS = 32


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. Unlike an empty row list alone, `limit(0)` lets Spark optimise away joins with it."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class BatchTable:
    """An append-only table stored in `path/batch=N/attempt=X`, used as the streaming jobs' exactly-once sink.

    Only attempts with a `_SUCCESS` marker are read, and nothing is ever renamed, overwritten or deleted.
    Streaming batch IDs are tied to the checkpoint, so a new checkpoint requires a new table path.
    """

    path: str
    schema: str
    partition_by: Sequence[str] = ()
    compression: str | None = None

    def __post_init__(self) -> None:
        require_non_blank(path=self.path)

    def batch_ids(
        self, spark: SparkSession, candidate_ids: Collection[int] | None = None
    ) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally restricted to `candidate_ids`."""
        return sorted(self._folders(spark, candidate_ids))

    def last_id(self, spark: SparkSession, max_batch_id: int | None = None) -> int:
        """Return the highest committed batch ID, up to and including `max_batch_id` if given, or -1 if there is none.

        A stream commits every batch, so passing its current batch ID as the limit avoids listing the table directory.
        """
        if max_batch_id is None:
            return max(self._folders(spark), default=-1)
        candidate_ids = range(max_batch_id + 1)
        return max(
            self._folders(spark, candidate_ids[-2:])
            or self._folders(spark, candidate_ids[:-2]),
            default=-1,
        )

    def folder(self, spark: SparkSession, batch_id: int) -> str:
        """Return the directory of a committed batch."""
        return self._folders(spark, [batch_id])[batch_id]

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return bool(self._folders(spark, [batch_id]))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch conformed to the table schema, unless an earlier attempt already committed it."""
        if not self.has(df.sparkSession, batch_id):
            schema = StructType.fromDDL(self.schema)
            writer = (
                df.select(*schema.names)
                .to(schema)
                .write.partitionBy(*self.partition_by)
            )
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(
                f"{self.path}/{BATCH_COL}={batch_id}/attempt=a{uuid4().hex}",
                compression=self.compression,
            )

    def read(
        self, spark: SparkSession, batch_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self.read_numbered(spark, batch_ids).drop(BATCH_COL)

    def read_numbered(
        self, spark: SparkSession, batch_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Like `read`, but include each row's batch ID in the `batch` column."""
        schema = StructType.fromDDL(f"{self.schema}, {BATCH_COL} bigint")
        batch_dirs = self._folders(spark, batch_ids).values()
        if not batch_dirs:
            return create_empty_df(spark, schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*batch_dirs)
            .select(*schema.names)
        )

    def read_last(
        self, spark: SparkSession, max_batch_id: int | None = None
    ) -> DataFrame:
        """Read only the batch given by `last_id`, for tables in which each batch supersedes the previous one."""
        return self.read(spark, [self.last_id(spark, max_batch_id)])

    def _folders(
        self, spark: SparkSession, batch_ids: Collection[int] | None = None
    ) -> dict[int, str]:
        """Map each committed batch ID to its directory, optionally restricted to `batch_ids`."""
        id_patterns = (
            ["*"]
            if batch_ids is None or len(batch_ids) > _MAX_DIRECT_LOOKUPS
            else batch_ids
        )
        marker_paths = (
            path
            for pattern in id_patterns
            for path in files.matching(
                spark, self.path, f"{BATCH_COL}={pattern}/*/_SUCCESS"
            )
        )
        committed_dirs = {
            int(match["number"]): match["folder"]
            for match in map(_SUCCESS_MARKER.fullmatch, marker_paths)
            if match
        }
        return {
            batch_id: batch_dir
            for batch_id, batch_dir in committed_dirs.items()
            if batch_ids is None or batch_id in batch_ids
        }
