"""Segment traders by the mix of categories they bid on."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidroster.operators.joins import skew_safe_join
from bidroster.storage.scratch import materialize_with_metrics

_RESTARTS = 3


def segment_traders(
    auction_counts: DataFrame, official_categories: DataFrame, n_segments: int = 8
) -> DataFrame:
    """Cluster traders with k-means on the share of their auctions in each official category.

    `auction_counts` holds `n_auctions` per `trader_id` and `category`. The lowest-cost model from several restarts is
    used, since a single run can converge to a poor local optimum.
    """
    sorted_categories = official_categories.agg(
        F.sort_array(F.collect_list("category"))
    ).scalar()
    shares = F.transform(
        "axes",
        lambda category: F.coalesce(F.col("counts")[category], F.lit(0))
        / F.col("n_auctions"),
    )
    profiles, metrics = materialize_with_metrics(
        skew_safe_join(auction_counts, official_categories, "category", "left_semi")
        .groupBy("trader_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("category", "n_auctions"))
            ).alias("counts"),
            F.sum("n_auctions").alias("n_auctions"),
        )
        .withColumn("axes", sorted_categories)
        .select("trader_id", "n_auctions", shares.alias("shares")),
        traders=F.count("*"),
    )
    if not metrics["traders"]:
        return profiles.select("trader_id", "n_auctions", F.lit(0).alias("segment"))
    features_df = profiles.withColumn("features", array_to_vector(F.col("shares")))
    models = (
        KMeans(k=n_segments, seed=seed, maxIter=30, tol=0.005).fit(features_df)
        for seed in range(_RESTARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(
        "trader_id", "n_auctions", F.col("prediction").alias("segment")
    )
