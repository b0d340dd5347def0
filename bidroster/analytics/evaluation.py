"""Evaluate ranked lists and declared categories against actual bidding.

A participation is a distinct (trader, auction) pair with at least one bid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidroster.analytics.rankings import rank_by_own_category
from bidroster.functions.aggregates import sum_if
from bidroster.operators.bids import (
    deduplicate_bids,
    get_trader_vehicle_pairs,
    filter_valid_bids,
)
from bidroster.operators.joins import skew_safe_join
from bidroster.operators.ranking import (
    LIST_SIZE,
    join_trader_categories,
    rank_top_traders,
    top_traders,
    sum_bid_values_by_trader,
)
from bidroster.operators.traders import explode_specialisations
from bidroster.storage.scratch import materialize

LIST_SIZES = (1, 5, 10, 20, 50, 100, 500, 1000)
_TRADER_CATEGORY_KEYS = ["trader_id", "category"]


def count_category_participations(
    raw_bids: DataFrame, auctions: DataFrame
) -> DataFrame:
    """Count the auctions that each trader bid on per non-null category, as `n_auctions`."""
    categorised_auctions = auctions.filter(F.isnotnull("category"))
    participations = skew_safe_join(
        get_trader_vehicle_pairs(filter_valid_bids(raw_bids)),
        categorised_auctions,
        "vehicle_id",
    )
    return participations.groupBy(*_TRADER_CATEGORY_KEYS).agg(
        F.count("*").alias("n_auctions")
    )


def compute_list_coverage(
    raw_bids: DataFrame,
    raw_traders: DataFrame,
    auctions: DataFrame,
    list_sizes: Sequence[int] = LIST_SIZES,
) -> DataFrame:
    """Compute the share of each category's participations that its list would cover at each list size."""
    ranks = top_traders(raw_bids, raw_traders, max(list_sizes))
    covered_by_size = (
        F.struct(
            F.lit(size).alias("list_size"),
            sum_if(F.col("trader_rank") <= size, F.col("n_auctions")).alias(
                "n_covered"
            ),
        )
        for size in list_sizes
    )
    coverage = (F.col("n_covered") / F.col("n_participations")).alias("coverage")
    return (
        count_category_participations(raw_bids, auctions)
        .join(ranks, _TRADER_CATEGORY_KEYS, "left")
        .groupBy("category")
        .agg(
            F.sum("n_auctions").alias("n_participations"),
            F.array(*covered_by_size).alias("reached"),
        )
        .select("category", "n_participations", F.inline("reached"))
        .select("category", "list_size", "n_participations", "n_covered", coverage)
    )


def backtest(
    raw_bids: DataFrame,
    raw_traders: DataFrame,
    auctions: DataFrame,
    cut: int,
    list_size: int = LIST_SIZE,
) -> DataFrame:
    """Build lists with two ranking methods from bids before `cut`, and score them on auctions opened at or after it."""
    auctions = materialize(auctions)
    train_bids = deduplicate_bids(raw_bids).filter(F.col("bid_time") < cut)
    specialisations = explode_specialisations(raw_traders)
    all_bids_ranking = rank_top_traders(
        join_trader_categories(sum_bid_values_by_trader(train_bids), specialisations),
        list_size,
    )
    rankings = all_bids_ranking.withColumn(
        "ranking_method", F.lit("all_bids")
    ).unionByName(
        rank_by_own_category(
            train_bids, specialisations, auctions, list_size
        ).withColumn("ranking_method", F.lit("own_category"))
    )

    test_auctions = auctions.filter(
        (F.col("opened_second") >= cut) & F.isnotnull("category")
    )
    participation_counts = count_category_participations(raw_bids, test_auctions)
    category_totals = participation_counts.groupBy("category").agg(
        F.sum("n_auctions").alias("n_participations")
    )
    hits = (
        rankings.join(participation_counts, _TRADER_CATEGORY_KEYS, "left")
        .groupBy("ranking_method", "category")
        .agg(F.count("*").alias("n_listed"), F.sum("n_auctions").alias("n_hits"))
    )
    n_invited = F.col("n_auctions") * F.col("n_listed")
    return (
        test_auctions.groupBy("category")
        .agg(F.count("*").alias("n_auctions"))
        .join(category_totals, "category", "left")
        .withColumn("ranking_method", F.explode(F.lit(["all_bids", "own_category"])))
        .join(hits, ["ranking_method", "category"], "left")
        .fillna(0)
        .select(
            "ranking_method",
            "category",
            "n_auctions",
            n_invited.alias("n_invited"),
            "n_participations",
            "n_hits",
            F.try_divide("n_hits", n_invited).alias("hit_rate"),
            F.try_divide("n_hits", "n_participations").alias("coverage"),
        )
    )


def compute_specialisation_fit(
    raw_bids: DataFrame, raw_traders: DataFrame, auctions: DataFrame
) -> DataFrame:
    """Return each category that a trader declares or bids in, with its share of the trader's auctions."""
    specialisations = explode_specialisations(raw_traders).withColumn(
        "is_declared", F.lit(True)
    )
    participation_counts = count_category_participations(raw_bids, auctions)
    trader_totals = participation_counts.groupBy("trader_id").agg(
        F.sum("n_auctions").alias("total")
    )
    trader_categories = specialisations.join(
        participation_counts, _TRADER_CATEGORY_KEYS, "full"
    ).fillna({"is_declared": False, "n_auctions": 0})
    return skew_safe_join(trader_categories, trader_totals, "trader_id", "left").select(
        *_TRADER_CATEGORY_KEYS,
        "is_declared",
        "n_auctions",
        F.try_divide("n_auctions", "total").alias("auction_share")
    )
