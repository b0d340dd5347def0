"""Plans that read, clean, validate and store the raw inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.analytics import quality
from bidroster.jobs.bid_history import merge_bid_file
from bidroster.jobs.compaction import DeliveryStore
from bidroster.jobs.erasure import TraderStores, find_departed_traders
from bidroster.jobs.quarantine import quarantine_bids, quarantine_traders
from bidroster.jobs.ranking import prepare_bids
from bidroster.jobs.trader_dimension import TraderDimension
from bidroster.operators.bids import (
    deduplicate_bids,
    get_first_deliveries,
    filter_valid_bids,
)
from bidroster.operators.traders import explode_specialisations
from bidroster.operators.vehicles import parse_vehicle_details
from bidroster.plans.dates import CHANGEOVER, NEWEST_FILE_DELIVERED
from bidroster.plans.replay import write_text_files, split_by_time
from bidroster.sources.json_lines import read_bid_file, read_trader_file
from bidroster.sources.tables import Tables
from bidroster.storage.bid_store import BidStore
from bidroster.storage.scratch import create_scratch_folder


def bid_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of the latest bid file. Malformed lines become all-null rows."""
    return read_bid_file(spark, write_text_files(Tables(spark, data_dir).bid_lines))


def trader_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of the incoming trader file. Malformed lines become all-null rows."""
    return read_trader_file(
        spark, write_text_files(Tables(spark, data_dir).trader_lines)
    )


def bids_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of the bid history with numeric timestamps, before deduplication."""
    return filter_valid_bids(Tables(spark, data_dir).bids)


def bids_distinct(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the deduplicated valid bids from the bid history."""
    return deduplicate_bids(Tables(spark, data_dir).bids, strict)


def bid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trader ID and value of each bid in the latest bid file, as input to the ranking aggregation."""
    return prepare_bids(spark, write_text_files(Tables(spark, data_dir).bid_lines))


def traders_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid trader and declared category."""
    return explode_specialisations(Tables(spark, data_dir).traders)


def trader_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trader IDs from `traders_by_category`, including duplicates."""
    return traders_by_category(spark, data_dir).select("trader_id")


def vehicle_message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every retained vehicle message into typed columns."""
    return parse_vehicle_details(Tables(spark, data_dir).messages).select(
        "message_id",
        F.unix_seconds("sent_at").alias("sent_second"),
        *(
            "is_object",
            "vehicle_id",
            "category",
            "brand",
            "model",
            "model_year",
            "mileage",
        ),
    )


def bid_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest bid file and return the quarantined records with their raw lines and rejection reasons."""
    scratch_dir = create_scratch_folder(spark, "load")
    bids_path = write_text_files(Tables(spark, data_dir).bid_lines)
    return quarantine_bids(
        spark, bids_path, f"{scratch_dir}/valid", f"{scratch_dir}/quarantine"
    )


def trader_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine trader records with an invalid ID or no categories and return them with their rejection reasons."""
    return quarantine_traders(
        Tables(spark, data_dir).traders,
        f"{create_scratch_folder(spark, 'load')}/quarantine",
    )


def bid_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid, duplicate, redelivered, new and late rows in each bid delivery."""
    return quality.compute_delivery_quality(Tables(spark, data_dir).bids)


def trader_bid_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile traders with bids to show which traders are excluded from the ranking and why."""
    tables = Tables(spark, data_dir)
    return quality.reconcile_traders(tables.bids, tables.traders)


def category_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the category spellings in trader records and messages with the official categories."""
    tables = Tables(spark, data_dir)
    return quality.match_category_spellings(
        tables.traders, tables.messages, tables.official_categories
    )


def bid_history_merge(
    spark: SparkSession, data_dir: str, delivered: int = NEWEST_FILE_DELIVERED
) -> DataFrame:
    """Merge the latest bid file into the stored history and return it. The merge runs twice to exercise idempotency."""
    tables = Tables(spark, data_dir)
    store = BidStore(create_scratch_folder(spark, "bids"))
    store.merge(get_first_deliveries(tables.bids, packed=True))
    bids_path = write_text_files(tables.bid_lines)
    merge_bid_file(spark, store, bids_path, delivered)
    merge_bid_file(spark, store, bids_path, delivered)
    return store.read(spark)


def trader_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming trader file and return the dimension. The upsert runs twice to exercise idempotency."""
    tables = Tables(spark, data_dir)
    dimension = TraderDimension(create_scratch_folder(spark, "traders"))
    dimension.apply(tables.traders)
    incoming_traders = read_trader_file(spark, write_text_files(tables.trader_lines))
    dimension.apply(incoming_traders)
    dimension.apply(incoming_traders)
    return dimension.read(spark)


def bid_store_compaction(
    spark: SparkSession, data_dir: str, first_compaction: int = CHANGEOVER
) -> DataFrame:
    """Return the stored bids after two compactions into weekly partitions. The second is interrupted and retried."""
    earlier_bids, later_bids = split_by_time(
        Tables(spark, data_dir).bids, "delivered_at", first_compaction
    )
    store = DeliveryStore(spark, create_scratch_folder(spark, "bids"))
    store.add(earlier_bids)
    store.compact()
    store.remove_replaced()
    store.add(later_bids)
    store.write_weeks()
    store.compact()
    store.remove_replaced()
    return store.read()


def trader_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase traders absent from the incoming trader file and return before and after counts per store and trader."""
    tables = Tables(spark, data_dir)
    stores = TraderStores(spark, create_scratch_folder(spark, "stores"))
    stores.fill(tables.bids, tables.traders, tables.snapshots)
    incoming_traders = read_trader_file(spark, write_text_files(tables.trader_lines))
    erasure_report = stores.erase(
        find_departed_traders(tables.traders, incoming_traders)
    )
    stores.remove_replaced()
    return erasure_report
