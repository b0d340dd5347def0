"""The raw marketplace tables, stored as `<name>.parquet` in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bidroster.sources import schemas


@dataclass(frozen=True)
class Tables:
    """Lazy readers for the tables in `folder`."""

    spark: SparkSession
    folder: str

    @property
    def bids(self) -> DataFrame:
        """The unvalidated bid history, with each row's delivery timestamp."""
        return self._read("bids", schemas.DELIVERED_BIDS_SCHEMA)

    @property
    def traders(self) -> DataFrame:
        """The unvalidated trader records that correspond to `bids`."""
        return self._read("traders", schemas.TRADERS_SCHEMA)

    @property
    def bid_lines(self) -> DataFrame:
        """The latest bid file, one row per line."""
        return self._read("bid_lines", schemas.LINES_SCHEMA)

    @property
    def trader_lines(self) -> DataFrame:
        """The next full trader file, one row per line."""
        return self._read("trader_lines", schemas.LINES_SCHEMA)

    @property
    def messages(self) -> DataFrame:
        """The messages retained from the vehicle announcement stream."""
        return self._read("vehicle_messages", schemas.MESSAGES_SCHEMA)

    @property
    def snapshots(self) -> DataFrame:
        """The ranked lists from all previous ranking runs."""
        return self._read("ranked_traders", schemas.SNAPSHOTS_SCHEMA)

    @property
    def official_categories(self) -> DataFrame:
        """The official vehicle categories. The other tables are not validated against them."""
        return self._read("vehicle_categories", schemas.CATEGORIES_SCHEMA)

    @property
    def reviews(self) -> DataFrame:
        """Staff review verdicts, zero or more per trader account."""
        return self._read("account_reviews", schemas.REVIEWS_SCHEMA)

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
