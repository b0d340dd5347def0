"""Plans for individual invitations: their recipients and outcomes."""

from pyspark.sql import DataFrame, SparkSession

from bidroster.analytics.allocation import allocate_invitations
from bidroster.analytics.invitations import (
    compute_conversion,
    compute_invitation_corrections,
    count_daily_invitations,
    find_overlooked_traders,
)
from bidroster.operators.advice import invitations
from bidroster.operators.bids import filter_valid_bids
from bidroster.operators.ranking import LIST_SIZE, full_ranking
from bidroster.operators.vehicles import auctions
from bidroster.sources.tables import Tables


def trader_invitations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per auction and invited trader, using the ranking snapshot in effect when the auction opened."""
    tables = Tables(spark, data_dir)
    invited = invitations(auctions(tables.messages), tables.snapshots)
    return invited.select(
        "vehicle_id", "trader_id", "category", "list_rank", "opened_second"
    )


def invitation_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of invitations that lead to a bid within three days, by category and list rank."""
    tables = Tables(spark, data_dir)
    return compute_conversion(
        auctions(tables.messages), tables.snapshots, filter_valid_bids(tables.bids)
    )


def uninvited_bidders(
    spark: SparkSession, data_dir: str, list_size: int = LIST_SIZE
) -> DataFrame:
    """Return the traders in each category who bid in the most auctions without an invitation."""
    tables = Tables(spark, data_dir)
    return find_overlooked_traders(
        auctions(tables.messages),
        tables.snapshots,
        filter_valid_bids(tables.bids),
        list_size,
    )


def trader_invitation_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invitations per trader and day, to show how many a daily limit would suppress."""
    tables = Tables(spark, data_dir)
    return count_daily_invitations(auctions(tables.messages), tables.snapshots)


def invitation_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invitations to add or withdraw for vehicles whose category was corrected by a later message."""
    tables = Tables(spark, data_dir)
    return compute_invitation_corrections(tables.messages, tables.snapshots)


def invitation_allocation(
    spark: SparkSession, data_dir: str, places: int = LIST_SIZE, daily_limit: int = 5
) -> DataFrame:
    """Allocate each auction's invitation slots to the top-ranked traders who are still under their daily limit."""
    tables = Tables(spark, data_dir)
    ranking = full_ranking(tables.bids, tables.traders)
    return allocate_invitations(auctions(tables.messages), ranking, places, daily_limit)
