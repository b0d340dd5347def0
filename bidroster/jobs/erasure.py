"""Erase traders from the stored bids, trader records and ranking history, where a new ranking run would retain them."""

from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidroster.functions.texts import format_list, has_id_length, split_list
from bidroster.operators.joins import skew_safe_join
from bidroster.sources import schemas
from bidroster.storage.history import SnapshotHistory
from bidroster.storage.pieces import PieceStore
from bidroster.storage.scratch import materialize

BIDS, TRADERS, HISTORY = STORES = ("bids", "traders", "ranked_traders")
_PARQUET_SCHEMAS = {
    BIDS: schemas.DELIVERED_BIDS_SCHEMA,
    TRADERS: schemas.TRADERS_SCHEMA,
}
_LIST_COLUMN = "category_top_traders"


def find_departed_traders(raw_traders: DataFrame, next_traders: DataFrame) -> DataFrame:
    """Return the valid trader ids in `raw_traders` that are missing from `next_traders`."""
    valid_ids = (
        raw_traders.filter(has_id_length("trader_id")).select("trader_id").distinct()
    )
    return valid_ids.join(
        next_traders.select("trader_id").distinct(), "trader_id", "left_anti"
    )


class TraderStores(PieceStore):
    """The three stores that contain trader ids: bids and trader records in Parquet, and the history as an ORC table."""

    def fill(self, bids: DataFrame, traders: DataFrame, snapshots: DataFrame) -> None:
        """Overwrite the stores with the given rows, including invalid and duplicate ones."""
        self._replace({BIDS: bids, TRADERS: traders, HISTORY: snapshots})

    def read(self, store: str) -> DataFrame:
        """Read one of the `STORES`."""
        path = self.pieces().get(store)
        if path is None:
            raise ValueError(f"the store {store!r} has not been filled")
        if store == HISTORY:
            return self._history(path).read(self.spark)
        return self.spark.read.schema(_PARQUET_SCHEMAS[store]).parquet(path)

    def erase(self, traders: DataFrame) -> DataFrame:
        """Delete every `trader_id` in `traders`, which can be of any size, from all stores in a single commit.

        Ids are matched exactly, and null never matches. Stores without a match are not rewritten, so the operation is
        idempotent. Call `remove_replaced` to delete the old files. Returns the number of rows or list entries per
        store and id, as `n_before` and `n_after`.
        """
        ids = materialize(traders.select("trader_id").dropna().distinct())
        counts_before = materialize(
            self._mentions().withColumnRenamed("count", "n_before")
        )
        affected_stores = (
            counts_before.join(ids, "trader_id", "left_semi")
            .agg(F.collect_set("store_name"))
            .first()[0]
        )
        remove_fns = {
            BIDS: _remove_trader_rows,
            TRADERS: _remove_trader_rows,
            HISTORY: _remove_traders_from_lists,
        }
        self._replace(
            {
                store: remove_fns[store](self.read(store), ids)
                for store in affected_stores
            }
        )

        counts = counts_before.unionByName(
            self._mentions().withColumnRenamed("count", "n_after"),
            allowMissingColumns=True,
        )
        totals = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("n_before", "n_after")
        )
        return materialize(counts.groupBy("store_name", "trader_id").agg(*totals))

    def _mentions(self) -> DataFrame:
        store_dfs = {store: self.read(store) for store in STORES}
        store_dfs[HISTORY] = _explode_list_entries(store_dfs[HISTORY])
        labelled_dfs = (
            df.select(F.lit(store).alias("store_name"), "trader_id")
            for store, df in store_dfs.items()
        )
        return (
            reduce(DataFrame.union, labelled_dfs)
            .groupBy("store_name", "trader_id")
            .count()
        )

    def _replace(self, store_dfs: dict[str, DataFrame]) -> None:
        paths = {store: f"{self.new_folder()}/{store}" for store in store_dfs}
        for store, df in store_dfs.items():
            if store == HISTORY:
                self._history(paths[store]).append(df)
            else:
                df.write.parquet(paths[store])
        self.commit(paths)

    def _history(self, path: str) -> SnapshotHistory:
        """Open the history at `path`. A catalog table is tied to its location, so each version has its own database."""
        history = SnapshotHistory(
            f"auction_{sha256(path.encode()).hexdigest()[:32]}", location=path
        )
        history.create(self.spark)
        return history


def _explode_list_entries(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(
        _LIST_COLUMN, F.explode(split_list(_LIST_COLUMN)).alias("trader_id")
    ).filter(F.col("trader_id") != "")


def _remove_trader_rows(rows: DataFrame, ids: DataFrame) -> DataFrame:
    return skew_safe_join(rows, ids, "trader_id", "left_anti").select(*rows.columns)


def _remove_traders_from_lists(snapshots: DataFrame, ids: DataFrame) -> DataFrame:
    """Remove `ids` from each list, preserving order. Lists without a match keep their exact original string."""
    matches = skew_safe_join(
        _explode_list_entries(snapshots.select(_LIST_COLUMN).distinct()),
        ids,
        "trader_id",
        "left_semi",
    )
    joined = skew_safe_join(
        snapshots,
        matches.groupBy(_LIST_COLUMN).agg(F.collect_set("trader_id").alias("gone")),
        _LIST_COLUMN,
        "left",
    )
    filtered_list = format_list(
        F.filter(
            split_list(_LIST_COLUMN),
            lambda trader_id: ~F.array_contains("gone", trader_id),
        )
    )
    return joined.withColumn(
        _LIST_COLUMN,
        F.when(F.isnull("gone"), F.col(_LIST_COLUMN)).otherwise(filtered_list),
    ).drop("gone")
