"""Approximate queries that are cheaper to compute than their exact equivalents."""

from pyspark.sql import DataFrame, SparkSession

from bidroster.analytics import estimates, networks
from bidroster.operators.bids import deduplicate_bids, filter_valid_bids
from bidroster.operators.ranking import LIST_SIZE
from bidroster.operators.traders import explode_specialisations
from bidroster.operators.vehicles import auctions
from bidroster.sources.tables import Tables
from bidroster.storage.scratch import materialize


def approx_top_traders(
    spark: SparkSession, data_dir: str, list_size: int = LIST_SIZE
) -> DataFrame:
    """Preview the ranked lists using approximate bid counts."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_top_traders(
        filter_valid_bids(tables.bids),
        explode_specialisations(tables.traders),
        list_size,
    )


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week distinct bidders per category from one materialized sketch per category and day."""
    tables = Tables(spark, data_dir)
    sketches_df = estimates.build_daily_bidder_sketches(
        filter_valid_bids(tables.bids), auctions(tables.messages)
    )
    return estimates.estimate_weekly_reach(materialize(sketches_df))


def approx_heavy_bidders(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: traders that account for approximately `share` or more of the valid bid rows."""
    return estimates.find_heavy_hitters(
        filter_valid_bids(Tables(spark, data_dir).bids), share
    )


def approx_bid_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-category quantiles of the delay between an auction opening and its bids."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_delay_quantiles(
        deduplicate_bids(tables.bids), auctions(tables.messages)
    )


def approx_similar_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that share at least half of their vehicles."""
    return networks.find_similar_accounts(
        filter_valid_bids(Tables(spark, data_dir).bids)
    )
