"""An append-only table of timestamped rows, partitioned by week so that jobs read only the weeks they need."""

import json
from collections import Counter
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.functions.ids import ID_COLUMNS, pack_ids, unpack_ids
from bidroster.functions.times import WEEK, period
from bidroster.storage import files
from bidroster.storage.batches import BatchTable, create_empty_df

# The range of epoch seconds that fit in ten characters. It spans 18,189 weeks, which bounds every list of weeks below.
_EARLIEST, _LATEST = -999_999_999, 9_999_999_999
MOST_PIECES_PER_WEEK = 8

# Maps each week to its segments, oldest first, as {folder relative to the log root: size in bytes}.
Manifest = dict[int, dict[str, int]]


def _week_index(epoch_seconds: Column) -> Column:
    return period(
        F.least(F.greatest(epoch_seconds, F.lit(_EARLIEST)), F.lit(_LATEST)), WEEK
    ).cast("int")


def get_affected_weeks(
    df: DataFrame, time_expr: str, before: int = 0, after: int = 0
) -> set[int]:
    """Return the weeks that overlap any row's interval [`time_expr` - `before`, `time_expr` + `after`], in seconds."""
    weeks_df = df.select(
        F.explode(
            F.sequence(
                _week_index(F.expr(time_expr) - before),
                _week_index(F.expr(time_expr) + after),
            )
        ).alias("week")
    )
    return set(weeks_df.agg(F.collect_set("week")).first()[0])


def count_rows_per_week(df: DataFrame, time_expr: str) -> dict[int, int]:
    """Return the row count for each week of `time_expr`."""
    return dict(df.groupBy(_week_index(F.expr(time_expr))).count().collect())


def is_in_weeks(time_expr: str, weeks: Collection[int]) -> Column:
    """Return a predicate that is true when `time_expr` falls in one of the given weeks."""
    return _week_index(F.expr(time_expr)).isin(list(weeks))


def get_weeks_between(first: int, last: int) -> set[int]:
    """Return the weeks that overlap an inclusive range of epoch seconds."""
    first, last = (
        min(max(epoch_seconds, _EARLIEST), _LATEST) // WEEK
        for epoch_seconds in (first, last)
    )
    return set(range(first, last + 1))


class WeeklyLog:
    """A log of batches with increasing IDs, partitioned by the week of `time_expr`, a SQL expression in epoch seconds.

    Each batch writes a manifest of all live segments, so the next batch finds them without listing earlier batches.
    When a week has too many segments, its newer ones are compacted. The work per batch therefore does not grow with
    the age of the log. Compaction leaves its input segments in place, so readers of older manifests are unaffected.
    """

    def __init__(self, path: str, schema: str, time_expr: str):
        self.batches = BatchTable(
            path, f"{schema}, week int", ("week",), files.COMPRESSION
        )
        self._merged = BatchTable(
            f"{path}/merged", self.batches.schema, ("week",), files.COMPRESSION
        )
        self._path = path
        self._schema = schema
        self._time = time_expr

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. Retrying after a crash at any point completes the write."""
        spark = df.sparkSession
        if files.exists(spark, self._manifest_file(batch_id)):
            return
        self.batches.write(self._by_week(df), batch_id)
        manifest = self._manifest(spark, batch_id - 1)
        self._enter(spark, manifest, self.batches, batch_id)
        if to_compact := [
            segment
            for segments in manifest.values()
            for segment in _pop_segments_to_compact(segments)
        ]:
            self._merged.write(
                self._by_week(self._read_pieces(spark, to_compact)), batch_id
            )
            self._enter(spark, manifest, self._merged, batch_id)
        files.write_bytes(
            spark, self._manifest_file(batch_id), json.dumps(manifest).encode()
        )

    def read(
        self,
        spark: SparkSession,
        weeks: Collection[int] | None = None,
        up_to: int | None = None,
    ) -> DataFrame:
        """Read the log, optionally limited to the given weeks and to batch IDs up to `up_to`."""
        selected = (
            segments
            for week, segments in self._manifest(spark, up_to).items()
            if weeks is None or week in weeks
        )
        return self._read_pieces(
            spark, (segment for segments in selected for segment in segments)
        )

    def weeks(self, spark: SparkSession, up_to: int | None = None) -> set[int]:
        """Return the weeks that contain rows, optionally as of batch `up_to`."""
        return set(self._manifest(spark, up_to))

    def weeks_reached(
        self,
        spark: SparkSession,
        batch_id: int,
        among: set[int],
        before: int = 0,
        after: int = 0,
    ) -> set[int]:
        """Return the result of `get_affected_weeks` for a stored batch, restricted to the weeks in `among`.

        The batch's own weeks come from its partition paths. A partition is scanned only if its rows could affect
        an additional week in `among`.
        """
        batch_manifest: Manifest = {}
        self._enter(spark, batch_manifest, self.batches, batch_id)
        affected_weeks = set(batch_manifest)
        candidate_weeks = among - batch_manifest.keys()
        segments_to_scan = []
        for week, segments in batch_manifest.items():
            if candidate_weeks & get_weeks_between(
                week * WEEK - before, (week + 1) * WEEK - 1 + after
            ):
                segments_to_scan.extend(segments)
        if segments_to_scan:
            affected_weeks |= get_affected_weeks(
                self._read_pieces(spark, segments_to_scan), self._time, before, after
            )
        return affected_weeks & among

    def read_batches(
        self, spark: SparkSession, batch_ids: Collection[int]
    ) -> DataFrame:
        """Read the rows appended by the given batches."""
        return self.batches.read(spark, batch_ids).drop("week")

    def _by_week(self, df: DataFrame) -> DataFrame:
        """Add the `week` column, rebalance by it, and sort within partitions.

        Rebalancing writes a small week to one file and splits a large week across many. Sorting puts equal IDs next
        to each other, which improves compression both in the file and in downstream shuffles.
        """
        rebalanced_df = pack_ids(
            df.withColumn("week", _week_index(F.expr(self._time)))
        ).hint("rebalance", "week")
        return unpack_ids(
            rebalanced_df.sortWithinPartitions(
                "week", *(name for name in ID_COLUMNS if name in df.columns)
            )
        )

    def _read_pieces(self, spark: SparkSession, pieces: Iterable[str]) -> DataFrame:
        paths = [f"{self._path}/{segment}" for segment in pieces]
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_empty_df(spark, self._schema)
        )

    def _manifest_file(self, batch_id: int) -> str:
        return f"{self._path}/manifests/{batch_id}.json"

    def _manifest(self, spark: SparkSession, up_to: int | None) -> Manifest:
        """Load the latest manifest as of batch `up_to`, adding any later batches that were stored without one."""
        batch_id = self.batches.last_id(spark, up_to)
        unlisted_ids = []
        while batch_id >= 0 and not files.exists(spark, self._manifest_file(batch_id)):
            unlisted_ids.append(batch_id)
            batch_id = self.batches.last_id(spark, batch_id - 1)
        raw_manifest = (
            json.loads(files.read_bytes(spark, self._manifest_file(batch_id)))
            if batch_id >= 0
            else {}
        )
        manifest = {int(week): segments for week, segments in raw_manifest.items()}
        for batch_id in reversed(unlisted_ids):
            self._enter(spark, manifest, self.batches, batch_id)
        return manifest

    def _enter(
        self, spark: SparkSession, manifest: Manifest, origin: BatchTable, batch_id: int
    ) -> None:
        root = f"{files.qualify_path(spark, self._path)}/"
        segment_sizes = Counter()
        for file_path, size in files.sizes(
            spark, origin.folder(spark, batch_id), "week=*/*.parquet"
        ).items():
            segment_sizes[file_path.removeprefix(root).rpartition("/")[0]] += size
        for segment, size in segment_sizes.items():
            manifest.setdefault(int(segment.rpartition("=")[2]), {})[segment] = size


def _pop_segments_to_compact(pieces: dict[str, int]) -> list[str]:
    """Remove and return the segments of a week that are due for compaction.

    Beyond the two newest, a segment is included only if the newer ones together are at least as large, which limits
    write amplification.
    """
    selected = {}
    if len(pieces) > MOST_PIECES_PER_WEEK:
        while pieces and (
            len(selected) < 2
            or next(reversed(pieces.values())) <= sum(selected.values())
        ):
            selected.update([pieces.popitem()])
    return list(selected)
