"""The ORC table of ranking snapshots, the only state shared by the ranking job and the advice stream."""

import json
import re
from collections import Counter
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidroster.operators.snapshots import RUN_TIMESTAMP_COL
from bidroster.sources import schemas
from bidroster.sources.streams import UNLIMITED_FILE_AGE
from bidroster.storage import files
from bidroster.validation import require_non_blank

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64
# Matches the file name suffix shared by all files of one append and captures that append's file count.
_APPEND_ENDING = re.compile(r"-of-(\d+)-\w+\.orc\Z")


class EmptyHistoryError(RuntimeError):
    """Raised when no ranking run has been stored yet, so there are no ranked lists to base advice on."""

    def __init__(self, table: str):
        super().__init__(f"{table} holds no snapshot; run the ranking job first")


@dataclass(frozen=True)
class SnapshotHistory:
    """An append-only catalog table with one row per ranking run and category, and its staging table.

    If `location` is set, both tables are stored in that directory, so applications can share them without a metastore.
    Concurrent writers are not supported.
    """

    database: str = "auction"
    table: str = "ranked_traders"
    location: str | None = None

    def __post_init__(self) -> None:
        require_non_blank(database=self.database, table=self.table)
        if self.location is not None:
            require_non_blank(location=self.location)
        if not re.fullmatch(r"\w+\.\w+", self.name, re.ASCII):
            raise ValueError(
                f"database and table may hold only letters, digits and underscores: {self.name!r}"
            )

    @property
    def name(self) -> str:
        """Fully qualified name of the history table."""
        return f"{self.database}.{self.table}"

    @property
    def staging_name(self) -> str:
        """Fully qualified name of the staging table, which holds only the current run's ranked lists."""
        return f"{self.name}_tmp"

    def create(self, spark: SparkSession) -> None:
        """Create the database and both tables if they do not exist."""
        self.create_database(spark)
        self._create_table(spark, self.name, schemas.SNAPSHOTS_SCHEMA)
        self._create_table(spark, self.staging_name, schemas.RANKED_LISTS_SCHEMA)

    def create_database(self, spark: SparkSession) -> None:
        """Create only the database, if it does not exist."""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} {self._location_clause(spark, '')}"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all snapshots, including those appended by other applications since the last read.

        Files from in-progress or aborted appends are excluded.
        """
        spark.catalog.refreshTable(self.name)
        snapshots = spark.table(self.name)
        file_counts = Counter(
            match.group(0, 1)
            for match in map(_APPEND_ENDING.search, snapshots.inputFiles())
            if match
        )
        for (suffix, expected_count), actual_count in file_counts.items():
            if actual_count < int(expected_count):
                snapshots = snapshots.filter(
                    ~F.col("_metadata.file_name").endswith(suffix)
                )
        return snapshots

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream appended rows as a change notification. They may include incomplete runs, which only `read` excludes."""
        reader = spark.readStream.schema(schemas.SNAPSHOTS_SCHEMA).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        return reader.orc(self._folder(spark, self.name))

    def require_snapshot(self, spark: SparkSession) -> None:
        """Raise EmptyHistoryError if no run is stored."""
        if not spark.catalog.tableExists(self.name):
            if self.location is None:
                raise EmptyHistoryError(self.name)
            self.create(spark)
        if self.read(spark).isEmpty():
            raise EmptyHistoryError(self.name)

    def in_force(self, spark: SparkSession) -> DataFrame:
        """Return the latest snapshot as of this call, with a broadcast hint if its measured size is within the limit."""
        snapshots = self.read(spark)
        row_bytes = (
            F.octet_length(F.concat_ws("", "category", "category_top_traders"))
            + _ROW_OVERHEAD_BYTES
        )
        run_sizes = snapshots.groupBy(
            F.unix_micros(RUN_TIMESTAMP_COL).alias("micros")
        ).agg(F.sum(row_bytes).alias("size"))
        latest_run = run_sizes.orderBy(F.desc("micros")).first()
        if latest_run is None:
            raise EmptyHistoryError(self.name)
        latest_snapshot = snapshots.filter(
            F.col(RUN_TIMESTAMP_COL) == F.timestamp_micros(F.lit(latest_run.micros))
        )
        return (
            F.broadcast(latest_snapshot)
            if latest_run.size <= BROADCAST_LIMIT_BYTES
            else latest_snapshot
        )

    def stage(self, ranked_lists: DataFrame) -> None:
        """Overwrite the staging table with the current run's ranked lists."""
        ranked_lists.select("category", "category_top_traders").write.insertInto(
            self.staging_name, overwrite=True
        )

    def staged(self, spark: SparkSession) -> DataFrame:
        """Read the most recently staged ranked lists."""
        spark.catalog.refreshTable(self.staging_name)
        return spark.table(self.staging_name)

    def mark_ready(self, spark: SparkSession, run_time: int) -> None:
        """Write a marker file recording that the staged lists are complete for this run. The next `stage` deletes it."""
        files.touch(spark, self._ready_marker(spark, run_time))

    def is_ready(self, spark: SparkSession, run_time: int) -> bool:
        """Return whether the staging table holds the complete lists for this run."""
        return files.exists(spark, self._ready_marker(spark, run_time))

    def publish_staged(self, spark: SparkSession, run_time: int) -> None:
        """Append the staged lists with `run_time`, in epoch seconds, as their timestamp. Retries are idempotent."""
        run_timestamp = F.timestamp_seconds(F.lit(run_time))
        published_lists = self.read(spark).filter(
            F.col(RUN_TIMESTAMP_COL) == run_timestamp
        )
        self.append(
            self.staged(spark)
            .join(published_lists, "category", "left_anti")
            .withColumn(RUN_TIMESTAMP_COL, run_timestamp)
        )

    def append(self, snapshots: DataFrame) -> None:
        """Append rows unchanged. The append is atomic for `read`, even if it spans multiple files."""
        spark = snapshots.sparkSession
        schema = StructType.fromDDL(schemas.SNAPSHOTS_SCHEMA)
        folder = self._folder(spark, self.name)
        temp_dir = files.TemporaryFolder(spark, folder, "_incoming")
        snapshots.select(*schema.names).to(schema).hint(
            "rebalance", RUN_TIMESTAMP_COL
        ).write.orc(f"{temp_dir.path}/rows")
        part_files = files.matching(spark, temp_dir.path, "rows/*.orc")
        suffix = f"-of-{len(part_files)}-{uuid4().hex}.orc"
        for part_number, part_file in enumerate(part_files, 1):
            files.rename(spark, part_file, f"{folder}/part-{part_number}{suffix}")
        temp_dir.remove()
        spark.catalog.refreshTable(self.name)

    def _ready_marker(self, spark: SparkSession, run_time: int) -> str:
        return f"{self._folder(spark, self.staging_name)}/_ready_for_{run_time}"

    def _folder(self, spark: SparkSession, name: str) -> str:
        if self.location is not None:
            return f"{self.location}/{name.partition('.')[2]}"
        (metadata_json,) = spark.sql(
            f"DESCRIBE TABLE EXTENDED {name} AS JSON"
        ).collect()[0]
        return json.loads(metadata_json)["location"]

    def _create_table(self, spark: SparkSession, name: str, schema: str) -> None:
        location_clause = self._location_clause(spark, name.partition(".")[2])
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING orc {location_clause}"
        )

    def _location_clause(self, spark: SparkSession, folder: str) -> str:
        if self.location is None:
            return ""
        # Qualify the path: the catalog would resolve a relative one against the warehouse directory, unlike other job paths.
        escaped_path = (
            files.qualify_path(spark, f"{self.location}/{folder}")
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        return f"LOCATION '{escaped_path}'"
