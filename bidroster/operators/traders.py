"""Validate raw trader records and extract the categories in which each trader can be invited."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidroster.functions.texts import has_id_length, split_categories


def explode_specialisations(raw_traders_df: DataFrame) -> DataFrame:
    """Return one row per `trader_id` and `category`, taking the union of categories across a trader's records."""
    return (
        raw_traders_df.filter(has_id_length("trader_id"))
        .select(
            "trader_id",
            F.explode(split_categories("specialised_categories")).alias("category"),
        )
        .distinct()
    )


def collect_category_sets(specialisations_df: DataFrame) -> DataFrame:
    """Return one row per trader with its `categories` as a sorted array."""
    return specialisations_df.groupBy("trader_id").agg(
        F.sort_array(F.collect_set("category")).alias("categories")
    )


def get_rejected_traders(raw_traders_df: DataFrame) -> DataFrame:
    """Return the records that yield no category, each with the first matching rejection `reason`."""
    reason = (
        F.when(F.isnull("trader_id"), "missing_id")
        .when(~has_id_length("trader_id"), "id_length")
        .when(
            F.coalesce("specialised_categories", F.lit("")) == "", "missing_categories"
        )
        .when(F.isnull(split_categories("specialised_categories")), "only_separators")
    )
    return raw_traders_df.withColumn("reason", reason).filter(F.isnotnull("reason"))
