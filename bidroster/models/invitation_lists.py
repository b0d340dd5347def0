"""Build per-vehicle invitation lists from the traders who recently bid on similar vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidroster.functions.texts import normalise_spelling
from bidroster.functions.times import WEEK
from bidroster.operators.joins import skew_safe_join
from bidroster.operators.ranking import LIST_SIZE, build_ranking_order, rank_top_traders
from bidroster.storage.scratch import materialize, materialize_with_metrics

_HALF_LIFE = 4 * WEEK
_MIN_WEIGHT = 1e-6
# Smoothing strength: the number of participations a segment needs to outweigh the prior from its parent segment.
_PRIOR_WEIGHT = 50.0
_SEGMENT_KEYS = ["category", "brand"]


def learn_invitation_lists(
    auctions: DataFrame,
    bids: DataFrame,
    specialisations: DataFrame,
    cutoff: int,
    list_size: int = LIST_SIZE,
) -> DataFrame:
    """Return the top `list_size` traders, with `list_rank`, for each detailed auction opening at or after `cutoff`.

    A trader's score is its recency-weighted share of the participations before `cutoff` in auctions of the same
    category and brand. Sparse segments are smoothed towards the trader's category share, which is in turn smoothed
    using the declared `specialisations` and its overall market share, so cold-start vehicles still get a full list.
    """
    segment_cols = (
        F.coalesce(normalise_spelling(name), F.lit("")).alias(name)
        for name in _SEGMENT_KEYS
    )
    auction_segments = materialize(
        auctions.select("vehicle_id", "opened_second", *segment_cols)
    )
    recency_weight = F.greatest(
        F.pow(0.5, (cutoff - F.max("bid_time")) / _HALF_LIFE), F.lit(_MIN_WEIGHT)
    )
    participations = (
        bids.filter(F.col("bid_time") < cutoff)
        .groupBy("trader_id", "vehicle_id")
        .agg(recency_weight.alias("weight"))
    )
    weights, metrics = materialize_with_metrics(
        skew_safe_join(participations, auction_segments, "vehicle_id", "left")
        .groupBy("trader_id", *_SEGMENT_KEYS)
        .agg(F.sum("weight").alias("weight")),
        total=F.sum("weight"),
    )

    upcoming_auctions = auction_segments.filter(F.col("opened_second") >= cutoff)
    segments = upcoming_auctions.select(*_SEGMENT_KEYS).distinct()
    market_scores = weights.groupBy("trader_id").agg(
        (F.sum("weight") / (metrics["total"] or 1.0)).alias("score")
    )
    market_top_traders = (
        market_scores.orderBy(*build_ranking_order("score"))
        .limit(list_size)
        .agg(F.collect_list("trader_id"))
        .scalar()
    )
    categories = (
        segments.select("category").distinct().withColumn("listed", market_top_traders)
    )
    market_candidates = categories.select(
        "category", F.explode("listed").alias("trader_id")
    )
    weights_with_priors = weights.drop("brand").unionByName(
        _compute_prior_weights(specialisations, market_scores)
    )
    category_scores = materialize(
        _refine_scores(
            weights_with_priors, ["category"], market_scores, market_candidates
        )
    )
    category_candidates = skew_safe_join(
        segments, rank_top_traders(category_scores, list_size, by=["score"]), "category"
    )
    segment_scores = _refine_scores(
        weights, _SEGMENT_KEYS, category_scores, category_candidates
    )
    ranked_lists = rank_top_traders(
        segment_scores, list_size, by=["score"], within=_SEGMENT_KEYS
    )
    return skew_safe_join(upcoming_auctions, ranked_lists, _SEGMENT_KEYS).select(
        "vehicle_id", F.col("trader_rank").alias("list_rank"), "trader_id"
    )


def _compute_prior_weights(
    specialisations: DataFrame, market_scores: DataFrame
) -> DataFrame:
    """Split each category's pseudo-counts among the bidders who specialise in it, in proportion to market score."""
    trader_categories = specialisations.select(
        "trader_id", normalise_spelling("category").alias("category")
    ).distinct()
    bidders = trader_categories.join(market_scores, "trader_id")
    totals = bidders.groupBy("category").agg(F.sum("score").alias("total"))
    weight = (_PRIOR_WEIGHT * F.col("score") / F.col("total")).alias("weight")
    return skew_safe_join(bidders, totals, "category").select(
        "trader_id", "category", weight
    )


def _refine_scores(
    weights: DataFrame,
    keys: list[str],
    parent_scores: DataFrame,
    parent_candidates: DataFrame,
) -> DataFrame:
    """Score traders within each `keys` group, smoothing towards `parent_scores`, which omit the last key.

    Traders with no weight in a group keep their parent-level order, so only the top-ranked ones, given in
    `parent_candidates`, need to be scored.
    """
    group_weights = (
        weights.select(*keys, "trader_id", "weight")
        .dropna()
        .union(parent_candidates.select(*keys, "trader_id", F.lit(0.0)))
        .groupBy(*keys, "trader_id")
        .agg(F.sum("weight").alias("weight"))
    )
    totals = weights.groupBy(*keys).agg(F.sum("weight").alias("total"))
    joined = skew_safe_join(
        skew_safe_join(group_weights, totals, keys, "left"),
        parent_scores,
        [*keys[:-1], "trader_id"],
    )
    score = (F.col("weight") + _PRIOR_WEIGHT * F.col("score")) / (
        F.coalesce("total", F.lit(0.0)) + _PRIOR_WEIGHT
    )
    return joined.select(*keys, "trader_id", score.alias("score"))
