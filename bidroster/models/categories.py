"""Predict a vehicle's category from its brand and model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidroster.functions.texts import normalise_spelling
from bidroster.operators.joins import skew_safe_join
from bidroster.storage.scratch import materialize

_FALLBACK_KEYS = (("brand", "model"), ("model",), ("brand",))


def predict_categories(
    vehicles: DataFrame, official_categories: DataFrame, cutoff: int
) -> DataFrame:
    """Return a `predicted_category` for each parsed message with no official category or sent at or after `cutoff`.

    The prediction is the most frequent category for the brand and model among messages sent before `cutoff` with an
    official category. Unseen combinations fall back to the model alone, then the brand, then the overall mode.
    """
    flagged = skew_safe_join(
        vehicles,
        official_categories.withColumn("is_official", F.lit(True)),
        "category",
        "left",
    )
    is_training_example = F.isnotnull("is_official") & (
        F.unix_seconds("sent_at") < cutoff
    )
    messages = flagged.filter("is_object").select(
        "message_id",
        "category",
        is_training_example.alias("is_example"),
        *(normalise_spelling(name).alias(name) for name in ("brand", "model")),
    )
    label_counts = materialize(
        messages.filter("is_example").groupBy("brand", "model", "category").count()
    )

    unlabelled = messages.filter(~F.col("is_example"))
    candidate_cols = []
    for keys in _FALLBACK_KEYS:
        candidate_cols.append("by_" + "_".join(keys))
        totals = label_counts.groupBy(*keys, "category").agg(
            F.sum("count").alias("count")
        )
        unlabelled = skew_safe_join(
            unlabelled,
            totals.groupBy(*keys).agg(
                _most_frequent_category().alias(candidate_cols[-1])
            ),
            keys,
            "left",
        )
    overall_counts = official_categories.join(
        label_counts.groupBy("category").agg(F.sum("count").alias("count")),
        "category",
        "left",
    ).fillna(0)
    prediction = F.coalesce(
        *candidate_cols, overall_counts.agg(_most_frequent_category()).scalar()
    )
    return unlabelled.select(
        "message_id", "category", prediction.alias("predicted_category")
    )


def _most_frequent_category() -> Column:
    return F.min_by("category", F.struct(-F.col("count"), "category"))
