"""Predict trader churn from recent bidding activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidroster.functions.times import DAY, period
from bidroster.models.regression import add_predicted_probability
from bidroster.storage.scratch import materialize

_LOOKBACK_DAYS = (7, 14, 28)
_FEATURES = [
    "silence",
    *(f"active_of_{days}" for days in _LOOKBACK_DAYS),
    "broken_habit",
]


def predict_churn(bids: DataFrame, cutoff: int, horizon_days: int = 14) -> DataFrame:
    """Return the churn `probability` and actual outcome (`went_quiet`) for each trader with a bid before `cutoff`.

    Churn means placing no bid in the following `horizon_days`. The model is trained on features and labels computed
    one horizon earlier, so every training label is known at `cutoff`.
    """
    daily_activity = materialize(
        bids.groupBy(
            "trader_id", period(F.col("bid_time") - cutoff, DAY).alias("day")
        ).agg(((F.max("bid_time") - cutoff) / DAY).alias("last_bid"))
    )
    training_df, scoring_df = (
        _build_trader_features(daily_activity, as_of_day, horizon_days)
        for as_of_day in (-horizon_days, 0)
    )
    predictions = add_predicted_probability(
        training_df, scoring_df, F.col("went_quiet"), _FEATURES
    )
    return predictions.select("trader_id", "went_quiet", "probability")


def _build_trader_features(
    daily_activity: DataFrame, as_of_day: int, horizon_days: int
) -> DataFrame:
    """Build the features and label for each trader with a bid before `as_of_day`. Day 0 starts at the cutoff."""

    def count_active_days(start: int, end: int) -> Column:
        return F.count_if((F.col("day") >= start) & (F.col("day") < end))

    days_since_last_bid = as_of_day - F.max(
        F.when(F.col("day") < as_of_day, F.col("last_bid"))
    )
    max_lookback = max(_LOOKBACK_DAYS)
    return (
        daily_activity.groupBy("trader_id")
        .agg(
            days_since_last_bid.alias("silent_days"),
            *(
                F.log1p(count_active_days(as_of_day - lookback, as_of_day)).alias(
                    f"active_of_{lookback}"
                )
                for lookback in _LOOKBACK_DAYS
            ),
            (count_active_days(as_of_day, as_of_day + horizon_days) == 0).alias(
                "went_quiet"
            ),
        )
        .filter(F.isnotnull("silent_days"))
        .withColumn("silence", F.log1p(F.least("silent_days", F.lit(max_lookback))))
        # Interaction term: inactivity is a stronger churn signal for a daily bidder than for an occasional one.
        .withColumn(
            "broken_habit", F.col("silence") * F.col(f"active_of_{max_lookback}")
        )
    )
