"""A Parquet table with one row per key that supports upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.storage.batches import BATCH_COL, BatchTable
from bidroster.validation import require_non_blank


class KeyedTable:
    """A merge-on-read table: upserts write only the changed rows, and reads return the latest row per key.

    The table is compacted after every `compact_after` upserts to keep reads fast.
    Rows that fail the SQL condition `keep` are treated as deleted.
    """

    def __init__(
        self,
        path: str,
        schema: str,
        keys: Sequence[str],
        keep: str = "true",
        compact_after: int = 16,
    ):
        require_non_blank(path=path)
        self._changes = BatchTable(f"{path}/changes", schema)
        self._compacted = BatchTable(f"{path}/compacted", schema)
        self._keys = list(keys)
        self._keep = keep
        self._compact_after = compact_after

    def last_batch_id(self, spark: SparkSession) -> int:
        """Return the batch ID of the latest upsert, or -1 if there is none."""
        return self._changes.last_id(spark)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows. `df` must have at most one row per key. Idempotent per batch ID."""
        spark = df.sparkSession
        self._changes.write(df, batch_id)
        _, change_ids = self._parts(spark, batch_id)
        if len(change_ids) >= self._compact_after:
            self._compacted.write(self.read(spark, batch_id), batch_id)

    def read(self, spark: SparkSession, up_to: int | None = None) -> DataFrame:
        """Read the current table, or its state as of batch `up_to`. Passing `up_to` avoids listing older batches.

        The compacted snapshot is not shuffled as long as the recent changes are small.
        """
        compacted_ids, change_ids = self._parts(
            spark, self.last_batch_id(spark) if up_to is None else up_to
        )
        base_df = self._compacted.read(spark, compacted_ids)
        changes_df = self._changes.read_numbered(spark, change_ids)
        unchanged_df = base_df.join(
            changes_df,
            [base_df[key].eqNullSafe(changes_df[key]) for key in self._keys],
            "left_anti",
        )
        if len(change_ids) > 1:
            latest_row = F.max_by(
                F.struct(*(name for name in base_df.columns if name not in self._keys)),
                BATCH_COL,
            )
            changes_df = (
                changes_df.groupBy(*self._keys)
                .agg(latest_row.alias("row"))
                .select(*self._keys, "row.*")
            )
        return unchanged_df.unionByName(changes_df.drop(BATCH_COL)).filter(self._keep)

    def _parts(self, spark: SparkSession, up_to: int) -> tuple[list[int], list[int]]:
        """Return the batch ID of the latest compacted snapshot, if any, and the IDs of the upserts after it."""
        all_ids = range(up_to + 1)
        lookback = self._compact_after + 2
        recent_ids = all_ids[-lookback:]
        older_ids = all_ids[:-lookback]
        compacted_ids = self._compacted.batch_ids(
            spark, recent_ids
        ) or self._compacted.batch_ids(spark, older_ids)
        return compacted_ids[-1:], self._changes.batch_ids(
            spark, all_ids[max(compacted_ids, default=-1) + 1 :]
        )
