"""The trader dimension table, updated from full trader files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.operators.traders import collect_category_sets, explode_specialisations
from bidroster.storage.keyed_table import KeyedTable


def compute_trader_changes(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return the rows to upsert so that the active traders in `stored` match the category sets in `current`."""
    previous = stored.filter("is_active").select(
        "trader_id", F.col("categories").alias("before")
    )
    change_type = (
        F.when(F.isnull("before"), "inserted")
        .when(F.isnull("categories"), "removed")
        .when(F.col("categories") != F.col("before"), "updated")
    )
    return (
        previous.join(current, "trader_id", "full")
        .select(
            "trader_id",
            F.coalesce("categories", "before").alias("categories"),
            F.isnotnull("categories").alias("is_active"),
            change_type.alias("change_type"),
        )
        .filter(F.isnotnull("change_type"))
    )


class TraderDimension:
    """A dimension table with one row per trader that ever had a category, including its latest change type.

    Removed traders are soft-deleted: they become inactive, keep their last categories, and count as inserted if they
    reappear.
    """

    def __init__(self, path: str):
        schema = "trader_id string, categories array<string>, is_active boolean, change_type string"
        self._table = KeyedTable(path, schema, ["trader_id"])

    def apply(self, raw_traders: DataFrame) -> None:
        """Sync the table with a full trader file. The first file is the baseline, so its traders are 'unchanged'."""
        spark = raw_traders.sparkSession
        current = collect_category_sets(explode_specialisations(raw_traders))
        batch_id = self._table.last_batch_id(spark) + 1
        if batch_id == 0:
            updates = current.withColumns(
                {"is_active": F.lit(True), "change_type": F.lit("unchanged")}
            )
        else:
            updates = compute_trader_changes(self.read(spark), current)
        self._table.upsert(updates, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current state of the table."""
        return self._table.read(spark)
