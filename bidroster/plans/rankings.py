"""Plans for the trader ranking, its variants and their evaluation."""

from pyspark.sql import DataFrame, SparkSession

from bidroster.analytics import evaluation, reviews
from bidroster.analytics import rankings as variants
from bidroster.jobs.bid_history import IncrementalRanking, read_delivery
from bidroster.operators import ranking
from bidroster.operators.bids import (
    deduplicate_bids,
    get_first_deliveries,
    filter_valid_bids,
)
from bidroster.operators.ranking import LIST_SIZE
from bidroster.operators.traders import explode_specialisations
from bidroster.operators.vehicles import auctions
from bidroster.plans.dates import (
    FIRST_DAY,
    HOLD_OUT_FROM,
    LAST_DELIVERY,
    NEWEST_FILE_DELIVERED,
)
from bidroster.plans.replay import write_text_files
from bidroster.sources.json_lines import read_trader_file
from bidroster.sources.tables import Tables
from bidroster.storage.scratch import create_scratch_folder


def top_traders(
    spark: SparkSession, data_dir: str, list_size: int = LIST_SIZE
) -> DataFrame:
    """Return the traders to invite in each category, with their bid counts and ranks."""
    tables = Tables(spark, data_dir)
    return ranking.top_traders(tables.bids, tables.traders, list_size)


def trader_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every trader with bids in each of their declared categories."""
    tables = Tables(spark, data_dir)
    return ranking.full_ranking(tables.bids, tables.traders)


def bids_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bid to its trader's declared categories, giving the detail rows behind `category_value`."""
    tables = Tables(spark, data_dir)
    return ranking.join_trader_categories(
        deduplicate_bids(tables.bids),
        explode_specialisations(tables.traders),
        busy_traders=True,
    )


def category_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total bid value per trader and declared category, unranked. Traders without bids are omitted."""
    tables = Tables(spark, data_dir)
    return ranking.compute_category_values(tables.bids, tables.traders)


def category_top_traders(
    spark: SparkSession, data_dir: str, list_size: int = LIST_SIZE
) -> DataFrame:
    """Return the ranked lists that a ranking run would write, without writing them."""
    return ranking.collect_ranked_lists(top_traders(spark, data_dir, list_size))


def top_traders_incremental(
    spark: SparkSession, data_dir: str, list_size: int = LIST_SIZE
) -> DataFrame:
    """Rank from stored state and the new bid and trader files. The delivery is added twice to exercise idempotency."""
    tables = Tables(spark, data_dir)
    state = IncrementalRanking(create_scratch_folder(spark, "ranking"))
    state.add(get_first_deliveries(tables.bids, packed=True), delivery=0)
    latest_delivery = read_delivery(
        spark, write_text_files(tables.bid_lines), NEWEST_FILE_DELIVERED, packed=True
    )
    state.add(latest_delivery, delivery=1)
    state.add(latest_delivery, delivery=1)
    return state.top_traders(
        read_trader_file(spark, write_text_files(tables.trader_lines)), list_size
    )


def top_traders_by_vehicle_category(
    spark: SparkSession, data_dir: str, list_size: int = LIST_SIZE
) -> DataFrame:
    """Rank each category's specialists, counting only their bids on vehicles in that category."""
    tables = Tables(spark, data_dir)
    bids = deduplicate_bids(tables.bids)
    trader_categories = explode_specialisations(tables.traders)
    return variants.rank_by_own_category(
        bids, trader_categories, auctions(tables.messages), list_size
    )


def top_traders_by_closing_bids(
    spark: SparkSession, data_dir: str, list_size: int = LIST_SIZE
) -> DataFrame:
    """Rank traders by how often they placed the closing bid, so that bid volume alone does not earn an invitation."""
    tables = Tables(spark, data_dir)
    return variants.rank_by_closing_bids(
        filter_valid_bids(tables.bids),
        explode_specialisations(tables.traders),
        list_size,
    )


def top_traders_recency_weighted(
    spark: SparkSession,
    data_dir: str,
    as_of: int = LAST_DELIVERY,
    list_size: int = LIST_SIZE,
) -> DataFrame:
    """Rank traders by time-decayed bid value (one-week half-life), so that inactive traders drop off the lists."""
    tables = Tables(spark, data_dir)
    return variants.rank_by_recency(
        deduplicate_bids(tables.bids),
        explode_specialisations(tables.traders),
        as_of,
        list_size,
    )


def top_traders_rolling(
    spark: SparkSession,
    data_dir: str,
    start: int = FIRST_DAY,
    end: int = LAST_DELIVERY - 1,
    list_size: int = LIST_SIZE,
) -> DataFrame:
    """Return each day's top traders over a rolling seven-day window, with their ranks from the previous day."""
    tables = Tables(spark, data_dir)
    return variants.rolling(
        deduplicate_bids(tables.bids),
        explode_specialisations(tables.traders),
        start,
        end,
        list_size,
    )


def top_traders_with_ties(
    spark: SparkSession, data_dir: str, list_size: int = LIST_SIZE
) -> DataFrame:
    """Return the top traders in each category, including those excluded only by the tie-breaker."""
    return variants.rank_with_ties(category_value(spark, data_dir), list_size)


def top_traders_without_offenders(
    spark: SparkSession, data_dir: str, list_size: int = LIST_SIZE
) -> DataFrame:
    """Return the top traders in each category, excluding accounts that reviewers flagged as fake or automated."""
    verdicts = reviews.get_latest_verdicts(Tables(spark, data_dir).reviews)
    return reviews.rank_without_offenders(
        category_value(spark, data_dir), verdicts, list_size
    )


def top_n_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of actual auction participations covered by top-N lists of various sizes."""
    tables = Tables(spark, data_dir)
    return evaluation.compute_list_coverage(
        tables.bids, tables.traders, auctions(tables.messages)
    )


def ranking_backtest(
    spark: SparkSession,
    data_dir: str,
    cut: int = HOLD_OUT_FROM,
    list_size: int = LIST_SIZE,
) -> DataFrame:
    """Backtest two ranking methods by how well lists built from bids before `cut` predict bidders in later auctions."""
    tables = Tables(spark, data_dir)
    return evaluation.backtest(
        tables.bids, tables.traders, auctions(tables.messages), cut, list_size
    )


def trader_specialisation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trader's declared categories with the categories they actually bid in."""
    tables = Tables(spark, data_dir)
    return evaluation.compute_specialisation_fit(
        tables.bids, tables.traders, auctions(tables.messages)
    )
