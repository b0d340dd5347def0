"""Plans that report on auctions, bidding behaviour and bidder networks."""

from pyspark.sql import DataFrame, SparkSession

from bidroster.analytics import behaviour, market, networks, reviews
from bidroster.analytics.evaluation import count_category_participations
from bidroster.operators.bids import deduplicate_bids, filter_valid_bids
from bidroster.operators.vehicles import auctions
from bidroster.sources.tables import Tables
from bidroster.storage.scratch import materialize


def auction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vehicle's auction announcement with its bid statistics."""
    tables = Tables(spark, data_dir)
    return market.summarise_auctions(
        auctions(tables.messages), deduplicate_bids(tables.bids)
    )


def category_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count auctions, bids and bidders by category and week, with subtotals."""
    tables = Tables(spark, data_dir)
    return market.compute_supply_and_demand(
        auctions(tables.messages), deduplicate_bids(tables.bids)
    )


def category_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure bidder concentration per category, which indicates the impact of losing a major trader."""
    tables = Tables(spark, data_dir)
    return market.compute_bidder_concentration(
        count_category_participations(tables.bids, auctions(tables.messages))
    )


def trader_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new bidders, which indicates how quickly a ranking goes stale."""
    tables = Tables(spark, data_dir)
    return market.retention(auctions(tables.messages), filter_valid_bids(tables.bids))


def trader_bid_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each trader's bids into sessions separated by more than 30 minutes of inactivity."""
    return behaviour.sessionize_bids(deduplicate_bids(Tables(spark, data_dir).bids))


def bid_burst_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traders who placed ten or more bids within a minute."""
    return behaviour.detect_bursts(deduplicate_bids(Tables(spark, data_dir).bids))


def co_bidding_pairs(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Find pairs of traders who bid on at least `min_shared` of the same vehicles."""
    return networks.find_co_bidders(
        filter_valid_bids(Tables(spark, data_dir).bids), min_shared
    )


def bidding_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of traders linked by unusually frequent bidding on the same vehicles."""
    return networks.find_bidding_rings(filter_valid_bids(Tables(spark, data_dir).bids))


def ring_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review queue of accounts that have no verdict and share a bidding ring with a known offender."""
    verdicts = reviews.get_latest_verdicts(Tables(spark, data_dir).reviews)
    return reviews.build_review_queue(
        materialize(bidding_rings(spark, data_dir)), verdicts
    )


def trader_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score each bidder with PageRank on the graph of who outbids whom."""
    return networks.influence(
        filter_valid_bids(Tables(spark, data_dir).bids), iterations
    )
