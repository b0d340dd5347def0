"""Supply and demand metrics per auction and per week. `bids` must be valid and deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidroster.functions.times import utc_monday
from bidroster.operators.bids import get_trader_vehicle_pairs
from bidroster.operators.joins import skew_safe_join
from bidroster.storage.scratch import materialize

# Names of the grouping sets of cube(category, week_start), indexed by grouping ID.
_GRAINS = ["category_week", "category", "week", "total"]


def summarise_auctions(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Return the opening time, bid and bidder counts, and last bidder of each vehicle that was announced or bid on."""
    bid_stats = (
        bids.groupBy("vehicle_id", "trader_id")
        .agg(
            F.count("*").alias("bids"),
            F.min("bid_time").alias("first"),
            F.max("bid_time").alias("last"),
        )
        .groupBy("vehicle_id")
        .agg(
            F.sum("bids").alias("bid_count"),
            F.count("*").alias("bidder_count"),
            F.min("first").alias("first_bid_time"),
            F.max("last").alias("last_bid_time"),
            F.max(F.struct("last", "trader_id"))["trader_id"].alias("last_bidder"),
        )
    )
    openings = auctions.select("vehicle_id", "category", "opened_second")
    return openings.join(bid_stats, "vehicle_id", "full").fillna(
        0, ["bid_count", "bidder_count"]
    )


def compute_supply_and_demand(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Count auctions, bids and distinct bidders by category and opening week, with subtotals labelled by `grain`."""
    auction_weeks = materialize(
        auctions.select(
            "vehicle_id", "category", utc_monday("opened_second").alias("week_start")
        )
    )
    bid_counts = bids.groupBy("vehicle_id", "trader_id").agg(F.count("*").alias("bids"))
    supply = (
        auction_weeks.join(
            bid_counts.groupBy("vehicle_id").agg(F.sum("bids").alias("bids")),
            "vehicle_id",
            "left",
        )
        .groupBy("category", "week_start")
        .agg(
            F.count("*").alias("auctions"),
            F.count_if(F.isnull("bids")).alias("without_bids"),
        )
    )
    demand = (
        skew_safe_join(bid_counts, auction_weeks, "vehicle_id")
        .groupBy("category", "week_start", "trader_id")
        .agg(F.sum("bids").alias("bids"))
    )
    return (
        supply.unionByName(demand, allowMissingColumns=True)
        .cube("category", "week_start")
        .agg(
            F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain"),
            F.sum("auctions").alias("n_auctions"),
            F.sum("without_bids").alias("n_without_bids"),
            F.coalesce(F.sum("bids"), F.lit(0)).alias("n_bids"),
            F.count_distinct("trader_id").alias("n_bidders"),
        )
        .select(
            "grain",
            "category",
            "week_start",
            "n_auctions",
            "n_without_bids",
            "n_bids",
            "n_bidders",
        )
    )


def compute_bidder_concentration(participation_counts: DataFrame) -> DataFrame:
    """Compute bidder concentration per category. `participation_counts` holds `n_auctions` per trader and category.

    `effective_bidders` is the inverse Herfindahl index: the number of equally active traders that would give the same
    concentration.
    """
    total = F.sum("n_auctions")
    return participation_counts.groupBy("category").agg(
        F.count("*").alias("n_bidders"),
        total.alias("n_participations"),
        (F.max("n_auctions") / total).alias("leader_share"),
        (F.pow(total, 2) / F.sum(F.pow("n_auctions", 2))).alias("effective_bidders"),
    )


def retention(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Compute trader retention by week of first bid (`cohort_week`) and `weeks_later`. `bids` may contain duplicates.

    Bids are attributed to the week their auction opened, so an outlier timestamp cannot create a spurious cohort.
    """
    auction_weeks = auctions.select(
        "vehicle_id", utc_monday("opened_second").alias("week")
    )
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_week"))
    # Each window partition has at most one row per week.
    return (
        skew_safe_join(get_trader_vehicle_pairs(bids), auction_weeks, "vehicle_id")
        .select("trader_id", "week")
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("trader_id")))
        .groupBy(
            "cohort_week",
            (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("n_active"))
        .withColumn("retention", F.col("n_active") / cohort_size)
    )
