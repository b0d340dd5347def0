"""Predict the number of bidders in an auction from its announcement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidroster.analytics.invitations import RESPONSE_WINDOW
from bidroster.functions.texts import normalise_spelling
from bidroster.models.regression import vehicle_features, add_predicted_value
from bidroster.storage.scratch import materialize


def predict_demand(auctions: DataFrame, bids: DataFrame, cutoff: int) -> DataFrame:
    """Return `predicted_bidders` and the actual `bidder_count` for each detailed auction opening at or after `cutoff`.

    The model is fitted to the log of the bidder count, using only auctions whose response window ended before `cutoff`
    and bids placed before it.
    """
    bidder_counts = (
        bids.groupBy("vehicle_id", "trader_id")
        .agg(F.min("bid_time").alias("joined"))
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("bidder_count"),
            F.count_if(F.col("joined") < cutoff).alias("known_bidders"),
        )
    )
    numeric_features = vehicle_features()
    categorical_features = {
        name: normalise_spelling(name) for name in ("category", "brand")
    }
    auction_features = materialize(
        auctions.join(bidder_counts, "vehicle_id", "left")
        .fillna(0, ["bidder_count", "known_bidders"])
        .withColumns(numeric_features | categorical_features)
    )
    predictions = add_predicted_value(
        auction_features.filter(F.col("opened_second") < cutoff - RESPONSE_WINDOW),
        auction_features.filter(F.col("opened_second") >= cutoff),
        F.log1p("known_bidders"),
        list(numeric_features),
        list(categorical_features),
    )
    predicted_bidders = F.expm1(F.greatest("expected", F.lit(0.0)))
    return predictions.select(
        "vehicle_id", "bidder_count", predicted_bidders.alias("predicted_bidders")
    )
