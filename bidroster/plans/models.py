"""Machine learning plans. Those that take a `cut` train on data before that cutoff and predict on the rest."""

from pyspark.sql import DataFrame, SparkSession

from bidroster.analytics.evaluation import count_category_participations
from bidroster.models.categories import predict_categories
from bidroster.models.churn import predict_churn
from bidroster.models.communities import find_communities
from bidroster.models.demand import predict_demand
from bidroster.models.invitation_lists import learn_invitation_lists
from bidroster.models.response import predict_responses
from bidroster.models.segments import segment_traders
from bidroster.models.suspicion import compute_suspicion_scores
from bidroster.operators.bids import deduplicate_bids, filter_valid_bids
from bidroster.operators.traders import explode_specialisations
from bidroster.operators.vehicles import (
    auctions,
    get_detailed_auctions,
    parse_vehicle_details,
)
from bidroster.plans.dates import HOLD_OUT_FROM
from bidroster.sources.tables import Tables


def learned_invitation_lists(
    spark: SparkSession, data_dir: str, cut: int = HOLD_OUT_FROM
) -> DataFrame:
    """Recommend 20 traders per vehicle based on their category and brand preferences."""
    tables = Tables(spark, data_dir)
    trader_categories = explode_specialisations(tables.traders)
    return learn_invitation_lists(
        get_detailed_auctions(tables.messages),
        filter_valid_bids(tables.bids),
        trader_categories,
        cut,
    )


def invitation_response_model(
    spark: SparkSession, data_dir: str, cut: int = HOLD_OUT_FROM
) -> DataFrame:
    """Predict the probability that each invitation leads to a bid."""
    tables = Tables(spark, data_dir)
    return predict_responses(
        get_detailed_auctions(tables.messages),
        tables.snapshots,
        filter_valid_bids(tables.bids),
        cut,
    )


def auction_demand_model(
    spark: SparkSession, data_dir: str, cut: int = HOLD_OUT_FROM
) -> DataFrame:
    """Predict the number of bidders for each auction."""
    tables = Tables(spark, data_dir)
    return predict_demand(
        get_detailed_auctions(tables.messages), filter_valid_bids(tables.bids), cut
    )


def trader_churn_model(
    spark: SparkSession, data_dir: str, cut: int = HOLD_OUT_FROM
) -> DataFrame:
    """Predict each trader's probability of churn, defined as placing no bids in the next two weeks."""
    return predict_churn(filter_valid_bids(Tables(spark, data_dir).bids), cut)


def vehicle_category_model(
    spark: SparkSession, data_dir: str, cut: int = HOLD_OUT_FROM
) -> DataFrame:
    """Predict the official category for each message from its vehicle details."""
    tables = Tables(spark, data_dir)
    return predict_categories(
        parse_vehicle_details(tables.messages), tables.official_categories, cut
    )


def trader_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 8
) -> DataFrame:
    """Cluster traders into segments by the mix of categories they bid in."""
    tables = Tables(spark, data_dir)
    participation_counts = count_category_participations(
        tables.bids, auctions(tables.messages)
    )
    return segment_traders(participation_counts, tables.official_categories, n_segments)


def trader_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of traders who compete with each other, regardless of their declared categories."""
    return find_communities(filter_valid_bids(Tables(spark, data_dir).bids))


def suspicious_bidder_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each bidder from bid rate, timing and co-bidding patterns."""
    tables = Tables(spark, data_dir)
    return compute_suspicion_scores(
        deduplicate_bids(tables.bids, packed=True), auctions(tables.messages)
    )
