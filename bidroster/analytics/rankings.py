"""Other ways to rank traders than by their number of bids.

`bids` are distinct valid bids unless a function says otherwise; `specialised` has one row per trader and category.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidroster.functions.times import DAY, WEEK, period
from bidroster.operators.joins import skew_safe_join
from bidroster.operators.ordering import add_row_number, top_n_per_group
from bidroster.operators.ranking import (
    LIST_SIZE,
    build_ranking_order,
    join_trader_categories,
    rank_top_traders,
    sum_bid_values_by_trader,
)


def rank_by_own_category(
    bids: DataFrame,
    specialised: DataFrame,
    auctions: DataFrame,
    list_size: int = LIST_SIZE,
) -> DataFrame:
    """Rank each category's specialists by their bids on vehicles of that very category."""
    placed = skew_safe_join(bids, auctions, "vehicle_id")
    values = placed.groupBy("trader_id", "category").agg(
        F.sum("bid_value").alias("category_value")
    )
    return rank_top_traders(
        values.join(specialised, ["trader_id", "category"]), list_size
    )


def rank_by_closing_bids(
    bids: DataFrame, specialised: DataFrame, list_size: int = LIST_SIZE
) -> DataFrame:
    """Rank traders by how often they placed a vehicle's last bid, then by vehicles bid on. Bids may repeat."""
    entries = bids.groupBy("vehicle_id", "trader_id").agg(
        F.max("bid_time").alias("last")
    )
    closers = entries.groupBy("vehicle_id").agg(
        F.max(F.struct("last", "trader_id"))["trader_id"].alias("trader_id")
    )
    closed = closers.groupBy("trader_id").agg(F.count("*").alias("closing_bids"))
    # Counting `last` keeps the same columns in both uses of the entries, so that one scan and shuffle serves both.
    entered = entries.groupBy("trader_id").agg(F.count("last").alias("vehicles_bid"))
    scores = closed.join(entered, "trader_id", "right").fillna(0)
    return rank_top_traders(
        join_trader_categories(scores, specialised),
        list_size,
        by=("closing_bids", "vehicles_bid"),
    )


def rank_by_recency(
    bids: DataFrame,
    specialised: DataFrame,
    as_of: int,
    list_size: int = LIST_SIZE,
    halvings: int = 8,
) -> DataFrame:
    """Rank by a bid value that starts at 2 ** `halvings` and halves with each whole week of age, down to 1."""
    age = F.least(period(as_of - F.col("bid_time"), WEEK), F.lit(halvings))
    weighted = bids.filter(F.col("bid_time") <= as_of).withColumn(
        "bid_value", F.pow(2, halvings - age).cast("bigint")
    )
    return rank_top_traders(
        join_trader_categories(sum_bid_values_by_trader(weighted), specialised),
        list_size,
    )


def rolling(
    bids: DataFrame,
    specialised: DataFrame,
    start: int,
    end: int,
    list_size: int = LIST_SIZE,
    window_days: int = 7,
) -> DataFrame:
    """A ranking over the trailing days for each day from `start` to `end`, with the rank a day before."""
    first_day, last_day = start // DAY, end // DAY
    day = F.col("day")
    days_counted = F.sequence(
        F.greatest(day, F.lit(first_day)),
        F.least(day + (window_days - 1), F.lit(last_day)),
    )
    values = (
        bids.withColumn("day", period("bid_time", DAY))
        .filter(day.between(first_day - (window_days - 1), last_day))
        .groupBy("trader_id", "day")
        .agg(F.sum("bid_value").alias("day_value"))
        .withColumn("day", F.explode(days_counted))
        .groupBy("trader_id", "day")
        .agg(F.sum("day_value").alias("category_value"))
    )
    listed_days = Window.partitionBy("category", "trader_id").orderBy(day)
    previous_rank = F.when(
        F.lag(day).over(listed_days) == day - 1, F.lag("trader_rank").over(listed_days)
    )
    return rank_top_traders(
        join_trader_categories(values, specialised),
        list_size,
        within=("day", "category"),
    ).select(
        F.date_from_unix_date(day.cast("int")).alias("ranking_day"),
        "trader_id",
        "category",
        "category_value",
        "trader_rank",
        previous_rank.alias("previous_rank"),
    )


def rank_with_ties(values: DataFrame, list_size: int = LIST_SIZE) -> DataFrame:
    """The lists made from each trader's `category_value`, extended by all traders tied at the cut-off.

    A tie can be as large as its category, so shared ranks come from counts per value, not from a window over traders.
    """
    level = ["category", "category_value"]
    best_value_first = F.desc("category_value")
    levels = values.groupBy(*level).agg(F.count("*").alias("tie_size"))
    at_or_above = F.sum("tie_size").over(
        Window.partitionBy("category").orderBy(best_value_first)
    )
    listed_levels = (
        top_n_per_group(
            levels, ["category"], [best_value_first], list_size, "level_rank"
        )
        .withColumn("shared_rank", at_or_above - F.col("tie_size") + 1)
        .filter(F.col("shared_rank") <= list_size)
    )
    listed = skew_safe_join(values, listed_levels, level)
    return add_row_number(
        listed, ["category"], build_ranking_order("category_value"), "trader_rank"
    ).select(
        "trader_id",
        *level,
        F.col("trader_rank").cast("int"),
        F.col("shared_rank").cast("int"),
        "tie_size",
        (F.col("trader_rank") <= list_size).alias("is_invited"),
    )
