"""The ranking job: read a bid file and a trader file, and store a snapshot of each category's top traders."""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.operators.bids import get_bid_values
from bidroster.operators.ranking import LIST_SIZE, collect_ranked_lists, top_traders
from bidroster.operators.snapshots import compute_list_turnover, get_latest_snapshot
from bidroster.operators.traders import explode_specialisations
from bidroster.sources.json_lines import read_bid_file, read_trader_file
from bidroster.storage.history import SnapshotHistory
from bidroster.validation import require_integer, require_non_blank


class ExcessiveTurnoverError(RuntimeError):
    """Raised when a run would exceed `max_turnover`. Its lists remain in the staging table for inspection."""


@dataclass(frozen=True)
class RankingSettings:
    """Input paths, output history and options for a ranking run.

    With `strict`, a bid whose ten-character timestamp is not an integer fails the run instead of being dropped.
    With `max_turnover`, a run is not published if it would drop more than that fraction of all entries in the current
    lists, as can happen with a truncated input file.
    """

    bids_path: str
    traders_path: str
    list_size: int = LIST_SIZE
    history: SnapshotHistory = SnapshotHistory()
    strict: bool = False
    max_turnover: float | None = None

    def __post_init__(self) -> None:
        require_non_blank(
            bids_path=self.bids_path,
            traders_path=self.traders_path,
            history=self.history,
        )
        require_integer(list_size=self.list_size)
        if self.max_turnover is not None and not 0 <= self.max_turnover <= 1:
            raise ValueError("max_turnover must be a share from 0 to 1")


def prepare_bids(
    spark: SparkSession, bids_path: str, strict: bool = False
) -> DataFrame:
    """Read a bid file and return one (`trader_id`, `bid_value`) row per distinct valid bid."""
    return get_bid_values(read_bid_file(spark, bids_path), strict)


def prepare_traders(spark: SparkSession, traders_path: str) -> DataFrame:
    """Read a trader file and return one row per valid trader and category."""
    return explode_specialisations(read_trader_file(spark, traders_path))


def rank_files(spark: SparkSession, settings: RankingSettings) -> DataFrame:
    """Compute the top traders of each category from the two input files, without storing the result."""
    bids = read_bid_file(spark, settings.bids_path)
    traders = read_trader_file(spark, settings.traders_path)
    return top_traders(bids, traders, settings.list_size, settings.strict)


def stage_ranking(
    ranked: DataFrame,
    history: SnapshotHistory,
    run_time: int | None = None,
    max_turnover: float | None = None,
) -> int:
    """Write the ranked lists to the staging table, unless this run is already staged.

    Returns `run_time`, which defaults to the time at which staging finished, in epoch seconds.
    """
    spark = ranked.sparkSession
    history.create(spark)
    if run_time is not None and history.is_ready(spark, run_time):
        return run_time
    history.stage(collect_ranked_lists(ranked))
    if max_turnover is not None:
        _check_turnover(spark, history, max_turnover)
    run_time = int(time.time()) if run_time is None else run_time
    history.mark_ready(spark, run_time)
    return run_time


def store_ranking(
    ranked: DataFrame,
    history: SnapshotHistory,
    run_time: int | None = None,
    max_turnover: float | None = None,
) -> int:
    """Stage the ranked lists, append them to the history under `run_time` (default: now), and return `run_time`.

    A run that failed at any point can be retried with the same `run_time`. The snapshot is stored exactly once, and
    the bids are not read again if staging had completed.
    """
    run_time = stage_ranking(ranked, history, run_time, max_turnover)
    history.publish_staged(ranked.sparkSession, run_time)
    return run_time


def run_ranking(
    spark: SparkSession, settings: RankingSettings, run_time: int | None = None
) -> int:
    """Run the job end to end and return the snapshot time in epoch seconds."""
    return store_ranking(
        rank_files(spark, settings), settings.history, run_time, settings.max_turnover
    )


def _check_turnover(
    spark: SparkSession, history: SnapshotHistory, max_turnover: float
) -> None:
    turnover = compute_list_turnover(
        get_latest_snapshot(history.read(spark)), history.staged(spark)
    )
    n_dropped, n_total = turnover.agg(
        F.sum("n_leaving"), F.sum(F.col("n_leaving") + F.col("n_staying"))
    ).first()
    if n_total and n_dropped / n_total > max_turnover:
        raise ExcessiveTurnoverError(
            f"the lists in {history.staging_name} would drop {n_dropped} of {n_total} places"
        )
