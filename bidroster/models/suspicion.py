"""Anomaly scores for detecting bots and fake accounts. A high score warrants review but is not proof of abuse.

Each signal counts the anomalous events among a trader's total events. The score reflects how unlikely that count is for
a typical trader, so sample size matters: 40 scripted bids out of 50 score higher than 2 out of 2.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidroster.analytics.behaviour import pace
from bidroster.analytics.networks import find_closest_links
from bidroster.functions.ids import pack_ids, unpack_ids
from bidroster.functions.times import DAY, HOUR, MINUTE
from bidroster.operators.joins import skew_safe_join
from bidroster.storage.scratch import materialize, materialize_with_metrics

# Maps each anomaly count column to the total count column used as its denominator.
_DENOMINATOR_COLUMNS = {
    "burst_bids": "bid_count",
    "instant_entries": "n_vehicles",
    "premature_entries": "n_vehicles",
    "night_entries": "n_vehicles",
}
# Legitimate traders vary, so only rates above this multiple of the baseline rate contribute to a score.
_TOLERANCE = 3


def compute_suspicion_scores(
    bids: DataFrame, auctions: DataFrame, night_end_second: int = 5 * HOUR
) -> DataFrame:
    """Return one row per trader in the deduplicated `bids`, with three scores in standard deviations and their counts.

    - `pace_score`: based on `burst_bids`, the bids placed at a rate of ten or more per minute.
    - `timing_score`: based on the vehicles where the trader's first bid came within a minute of the announcement
      (`instant_entries`), before the announcement (`premature_entries`), or between midnight UTC and
      `night_end_second` (`night_entries`).
    - `company_score`: based on the `shared_vehicles` with the most similar account among those linked to the trader
      under the bidding-ring criteria. `closest_overlap` is their Jaccard similarity.

    `suspicion_score` is the Euclidean norm of the three scores, and `main_signal` names the largest.
    """
    bids = pack_ids(bids)
    auctions = pack_ids(auctions)
    first_bids = materialize(
        bids.groupBy("trader_id", "vehicle_id").agg(F.min("bid_time").alias("entered"))
    )
    trader_features, baseline_rates = materialize_with_metrics(
        pace(bids)
        .drop("peak_time")
        .join(
            _aggregate_timing_features(first_bids, auctions, night_end_second),
            "trader_id",
        )
        .join(
            pack_ids(find_closest_links(first_bids.drop("entered"))),
            "trader_id",
            "left",
        )
        .fillna(0),
        **{
            count_col: F.avg(F.col(count_col) / F.col(total_col))
            for count_col, total_col in _DENOMINATOR_COLUMNS.items()
        },
    )
    deviance_scores = {
        count_col: binomial_deviance_score(
            F.col(count_col), F.col(total_col), F.lit(baseline_rates[count_col] or 0.0)
        )
        for count_col, total_col in _DENOMINATOR_COLUMNS.items()
    }

    # Two independent traders who each bid on n of v vehicles share about n * n / v of their combined 2 * n.
    union_size = F.try_divide("shared_vehicles", "closest_overlap")
    total_vehicles = max(
        unpack_ids(first_bids).agg(F.approx_count_distinct("vehicle_id")).first()[0], 1
    )
    scores = {
        "pace": deviance_scores["burst_bids"],
        "timing": F.greatest(
            deviance_scores["instant_entries"],
            deviance_scores["premature_entries"],
            deviance_scores["night_entries"],
        ),
        "company": binomial_deviance_score(
            F.col("shared_vehicles"), union_size, union_size / (4 * total_vehicles)
        ),
    }
    score_structs = (
        F.struct(F.col(f"{signal}_score").alias("score"), F.lit(signal).alias("signal"))
        for signal in scores
    )
    return (
        unpack_ids(trader_features)
        .withColumns({f"{signal}_score": score for signal, score in scores.items()})
        .withColumn(
            "suspicion_score",
            F.sqrt(sum(F.pow(f"{signal}_score", 2) for signal in scores)),
        )
        .withColumn(
            "main_signal",
            F.when(F.col("suspicion_score") > 0, F.greatest(*score_structs)["signal"]),
        )
    )


def binomial_deviance_score(
    anomaly_count: Column, total_count: Column, baseline_rate: Column
) -> Column:
    """Return the number of standard deviations by which the anomaly rate exceeds the threshold, or 0 if it does not.

    The score is the square root of the binomial deviance. The first anomaly is ignored, since a single bad timestamp
    can cause it.
    """
    rate = (anomaly_count - 1) / total_count
    threshold = _TOLERANCE * baseline_rate
    deviance = (
        2
        * total_count
        * (
            rate * F.log(rate / threshold)
            + (1 - rate) * F.log((1 - rate) / (1 - threshold))
        )
    )
    return F.when(rate > threshold, F.sqrt(F.abs(deviance))).otherwise(0.0)


def _aggregate_timing_features(
    first_bids: DataFrame, auctions: DataFrame, night_end_second: int
) -> DataFrame:
    delay = F.col("entered") - F.col("opened_second")
    return (
        skew_safe_join(first_bids, auctions, "vehicle_id", "left")
        .groupBy("trader_id")
        .agg(
            F.count("*").alias("n_vehicles"),
            F.count_if(delay.between(0, MINUTE)).alias("instant_entries"),
            F.count_if(delay < 0).alias("premature_entries"),
            F.count_if(F.pmod("entered", F.lit(DAY)) < night_end_second).alias(
                "night_entries"
            ),
        )
    )
