"""Rank traders within their categories.

Bids do not include the vehicle's category, so each bid counts towards all of its trader's categories. This allows
pre-aggregating bids by trader, so the join and the ranking process trader totals rather than individual bids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidroster.functions.ids import pack_ids, unpack_ids
from bidroster.functions.texts import format_list
from bidroster.operators.bids import get_bid_values
from bidroster.operators.joins import skew_safe_join
from bidroster.operators.ordering import add_row_number, top_n_per_group
from bidroster.operators.traders import explode_specialisations

LIST_SIZE = 20


def build_ranking_order(*metric_cols: str) -> list[Column]:
    """Build the sort order for all rankings: metrics descending, then trader ID descending as a deterministic tiebreaker."""
    return [F.desc_nulls_last(col_name) for col_name in (*metric_cols, "trader_id")]


def sum_bid_values_by_trader(bids_df: DataFrame) -> DataFrame:
    """Return one row per trader with the sum of its bid values as `category_value`."""
    return bids_df.groupBy("trader_id").agg(F.sum("bid_value").alias("category_value"))


def join_trader_categories(
    df: DataFrame, specialisations_df: DataFrame, busy_traders: bool = False
) -> DataFrame:
    """Join each row to every category of its trader, dropping rows for unknown traders.

    Per-trader totals are joined on their existing partitioning. Set `busy_traders` to use a skew-safe join, which
    can spread one trader's rows across many tasks.
    """
    joined_df = (
        skew_safe_join(df, specialisations_df, "trader_id")
        if busy_traders
        else df.join(specialisations_df, "trader_id")
    )
    return joined_df.select(
        "trader_id",
        "category",
        *(col_name for col_name in df.columns if col_name != "trader_id")
    )


def rank_top_traders(
    scores_df: DataFrame,
    list_size: int = LIST_SIZE,
    by: Sequence[str] = ("category_value",),
    within: Sequence[str] = ("category",),
) -> DataFrame:
    """Return the top `list_size` traders per group with their `trader_rank`, or no rows if `list_size` <= 0."""
    return top_n_per_group(
        scores_df, within, build_ranking_order(*by), list_size, "trader_rank"
    )


def compute_category_values(
    raw_bids_df: DataFrame,
    raw_traders_df: DataFrame,
    strict: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Return `trader_id` (packed if `packed` is set), `category` and `category_value` for known traders with bids."""
    totals_df = sum_bid_values_by_trader(get_bid_values(raw_bids_df, strict, packed))
    specialisations_df = explode_specialisations(raw_traders_df)
    return join_trader_categories(
        totals_df, pack_ids(specialisations_df) if packed else specialisations_df
    )


def top_traders(
    raw_bids_df: DataFrame,
    raw_traders_df: DataFrame,
    list_size: int = LIST_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Return the traders to invite in each category, with their bid count and rank."""
    return rank_top_traders(
        compute_category_values(raw_bids_df, raw_traders_df, strict), list_size
    )


def full_ranking(raw_bids_df: DataFrame, raw_traders_df: DataFrame) -> DataFrame:
    """Rank traders like `top_traders`, but without a per-category limit."""
    scores_df = unpack_ids(
        compute_category_values(raw_bids_df, raw_traders_df, packed=True)
    )
    ranked_df = add_row_number(
        scores_df, ["category"], build_ranking_order("category_value"), "trader_rank"
    )
    return ranked_df.withColumn("trader_rank", F.col("trader_rank").cast("int"))


def collect_ranked_lists(
    ranked_df: DataFrame, within: Sequence[str] = ("category",)
) -> DataFrame:
    """Aggregate the output of `rank_top_traders` to one row per group, with an '[id1, id2]' string in rank order."""
    sorted_traders = F.sort_array(F.collect_list(F.struct("trader_rank", "trader_id")))
    return ranked_df.groupBy(*within).agg(
        format_list(sorted_traders["trader_id"]).alias("category_top_traders")
    )
