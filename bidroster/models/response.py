"""Predict the probability that an invited trader will bid."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidroster.analytics.invitations import (
    RESPONSE_WINDOW,
    filter_listed_trader_bids,
    find_responses,
)
from bidroster.functions.ids import pack_ids, unpack_ids
from bidroster.functions.times import WEEK, period
from bidroster.models.regression import vehicle_features, add_predicted_probability
from bidroster.operators.advice import invitations
from bidroster.operators.joins import skew_safe_join
from bidroster.storage.scratch import materialize

# Pseudo-count that smooths each response rate towards its parent level's rate. New traders start at the base rate.
_PRIOR_INVITATIONS = 10
_BASE_RATE = 0.1
_COUNTS = ("asked", "answered")
_HISTORY_FEATURES = ["overall_odds", "recent_odds", "category_odds", "brand_odds"]


def predict_responses(
    auctions: DataFrame, snapshots: DataFrame, bids: DataFrame, cutoff: int
) -> DataFrame:
    """Return the response `probability` for each invitation to a detailed auction opening at or after `cutoff`.

    `accepted` holds the actual outcome. The model combines vehicle features with the trader's response history, and is
    trained on all invitations whose response window ended before `cutoff`. To prevent target leakage, the history
    features of an invitation use only the weeks before its own.
    """
    auctions = materialize(auctions)
    opening_times = pack_ids(auctions.select("vehicle_id", "opened_second"))
    responses = unpack_ids(
        find_responses(
            pack_ids(filter_listed_trader_bids(bids, snapshots)), opening_times
        )
    )
    # Responses come only from listed traders, so join them per auction before expanding to one row per invitation.
    respondents = responses.groupBy("vehicle_id").agg(
        F.collect_list("trader_id").alias("respondents")
    )
    # With this sort order, adjacent auctions invite the same traders, so the trader ids compress well.
    auctions_with_respondents = auctions.join(
        respondents, "vehicle_id", "left"
    ).sortWithinPartitions("category", "brand", "sent_at")
    # Weeks count back from the end of the training period. All rows to be scored fall in week 0.
    week = F.least(
        period(F.col("opened_second") - (cutoff - RESPONSE_WINDOW), WEEK), F.lit(0)
    )
    features = vehicle_features() | {"log_rank": F.log("list_rank")}
    invitations_df = materialize(
        invitations(materialize(auctions_with_respondents), snapshots).select(
            *(
                "vehicle_id",
                "trader_id",
                "list_rank",
                "category",
                "brand",
                "opened_second",
            ),
            week.alias("week"),
            F.coalesce(
                F.array_contains("respondents", F.col("trader_id")), F.lit(False)
            ).alias("accepted"),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    invitations_df = materialize(_add_response_history_features(invitations_df))
    predictions = add_predicted_probability(
        invitations_df.filter(F.col("week") < 0),
        invitations_df.filter(F.col("opened_second") >= cutoff),
        F.col("accepted"),
        [*features, *_HISTORY_FEATURES],
    )
    return predictions.select(
        "vehicle_id", "trader_id", "list_rank", "accepted", "probability"
    )


def _add_response_history_features(invitations_df: DataFrame) -> DataFrame:
    """Add the trader's response log odds from earlier weeks: overall, previous week, by category and by brand."""
    response_counts = materialize(
        invitations_df.groupBy("trader_id", "category", "brand", "week").agg(
            F.count("*").alias("asked"), F.count_if("accepted").alias("answered")
        )
    )

    def add_window_counts(
        df: DataFrame, keys: list[str], **window_starts: int
    ) -> DataFrame:
        weekly_counts = response_counts.groupBy(*keys, "week").agg(
            *(F.sum(count_col).alias(count_col) for count_col in _COUNTS)
        )
        for name, window_start in window_starts.items():
            # Each window partition has only one row per week.
            window = (
                Window.partitionBy(*keys).orderBy("week").rangeBetween(window_start, -1)
            )
            weekly_counts = weekly_counts.withColumn(
                name,
                F.struct(
                    *(
                        F.sum(count_col).over(window).alias(count_col)
                        for count_col in _COUNTS
                    )
                ),
            )
        return skew_safe_join(df, weekly_counts.drop(*_COUNTS), [*keys, "week"], "left")

    def compute_smoothed_rate(counts_col: str, prior: Column) -> Column:
        n_responses, n_invitations = (
            F.coalesce(F.col(counts_col)[field], F.lit(0))
            for field in ("answered", "asked")
        )
        return (n_responses + _PRIOR_INVITATIONS * prior) / (
            n_invitations + _PRIOR_INVITATIONS
        )

    history = response_counts.drop(*_COUNTS)
    history = add_window_counts(
        history, ["trader_id"], overall_tally=Window.unboundedPreceding, recent_tally=-1
    )
    history = add_window_counts(
        history, ["trader_id", "category"], category_tally=Window.unboundedPreceding
    )
    history = add_window_counts(
        history, ["trader_id", "brand"], brand_tally=Window.unboundedPreceding
    )
    overall_rate = compute_smoothed_rate("overall_tally", F.lit(_BASE_RATE))
    rates = [
        overall_rate,
        *(
            compute_smoothed_rate(f"{level}_tally", overall_rate)
            for level in ("recent", "category", "brand")
        ),
    ]
    log_odds = F.struct(
        *(
            F.log(p / (1 - p)).alias(name)
            for name, p in zip(_HISTORY_FEATURES, rates, strict=True)
        )
    )

    # The join key excludes the trader, so an auction's invitations stay co-located and compress well. Using a struct
    # makes the join null-safe on brand. Each map is bounded by the number of traders on one category's lists.
    join_key = F.struct("category", "brand", "week")
    log_odds_by_trader = F.map_from_entries(
        F.collect_list(F.struct("trader_id", log_odds))
    )
    history_lookup = history.groupBy(join_key.alias("kind")).agg(
        log_odds_by_trader.alias("records")
    )
    return (
        skew_safe_join(
            invitations_df.withColumn("kind", join_key), history_lookup, "kind"
        )
        .withColumn("record", F.col("records")[F.col("trader_id")])
        .select(*invitations_df.columns, "record.*")
    )
