"""Plans that run the ranking job and inspect the resulting snapshot history."""

from pyspark.sql import DataFrame, SparkSession

from bidroster.analytics import audit
from bidroster.jobs.backfill import RUN_INTERVAL, backfill
from bidroster.jobs.ranking import (
    RankingSettings,
    run_ranking,
    stage_ranking,
    store_ranking,
)
from bidroster.operators.bids import filter_valid_bids
from bidroster.operators.ranking import LIST_SIZE, collect_ranked_lists, top_traders
from bidroster.operators.snapshots import (
    compute_list_turnover,
    get_latest_snapshot,
    run_epoch_seconds,
)
from bidroster.plans.dates import FIRST_DELIVERY, LAST_DELIVERY, NEXT_RUN
from bidroster.plans.replay import write_text_files, scratch_history
from bidroster.sources.json_lines import read_bid_file, read_trader_file
from bidroster.sources.tables import Tables
from bidroster.storage.history import SnapshotHistory


def ranking_batch_job(
    spark: SparkSession,
    data_dir: str,
    list_size: int = LIST_SIZE,
    run_time: int = NEXT_RUN,
) -> DataFrame:
    """Return the snapshot history after an initial ranking run on the latest bid and trader files."""
    tables = Tables(spark, data_dir)
    bid_path = write_text_files(tables.bid_lines)
    trader_path = write_text_files(tables.trader_lines)
    with scratch_history(spark) as history:
        run_ranking(
            spark, RankingSettings(bid_path, trader_path, list_size, history), run_time
        )
        return _read_history(spark, history)


def ranking_reprocess_job(
    spark: SparkSession,
    data_dir: str,
    list_size: int = LIST_SIZE,
    run_time: int = NEXT_RUN,
) -> DataFrame:
    """Return the existing history plus two more runs: one on the tables, and one that includes the new files.

    The second run stops after staging and is then retried. The incomplete attempt does not affect the result.
    """
    tables = Tables(spark, data_dir)
    with scratch_history(spark, tables.snapshots) as history:
        store_ranking(
            top_traders(tables.bids, tables.traders, list_size), history, run_time
        )

        all_bids_df = tables.bids.drop("delivered_at").unionByName(
            read_bid_file(spark, write_text_files(tables.bid_lines))
        )
        reranked_df = top_traders(
            all_bids_df,
            read_trader_file(spark, write_text_files(tables.trader_lines)),
            list_size,
        )
        stage_ranking(reranked_df, history, run_time + RUN_INTERVAL)
        store_ranking(reranked_df, history, run_time + RUN_INTERVAL)
        return _read_history(spark, history)


def ranking_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    first_run: int = FIRST_DELIVERY,
    last_run: int = LAST_DELIVERY,
    list_size: int = LIST_SIZE,
) -> DataFrame:
    """Return the history of all 12-hourly runs after backfilling to the midpoint, then backfilling the missing runs."""
    tables = Tables(spark, data_dir)
    with scratch_history(spark) as history:
        for end_time in ((first_run + last_run) // 2, last_run):
            backfill(
                tables.bids, tables.traders, history, first_run, end_time, list_size
            )
        return _read_history(spark, history)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current ranked lists from the stored history. Raises an error if the history is empty."""
    with scratch_history(spark, Tables(spark, data_dir).snapshots) as history:
        return history.in_force(spark).select("category", "category_top_traders")


def snapshot_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the ranking runs for gaps and duplicates, and report the messages each run served or failed to serve."""
    tables = Tables(spark, data_dir)
    return audit.audit_runs(tables.snapshots, tables.messages)


def snapshot_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traders that entered a list, left it or changed rank between consecutive runs."""
    return audit.compute_rank_changes(Tables(spark, data_dir).snapshots)


def ranking_turnover_preview(
    spark: SparkSession, data_dir: str, list_size: int = LIST_SIZE
) -> DataFrame:
    """Compute the turnover that a new ranking run would cause in each current list, without persisting the run."""
    tables = Tables(spark, data_dir)
    proposed_df = collect_ranked_lists(
        top_traders(tables.bids, tables.traders, list_size)
    )
    return compute_list_turnover(get_latest_snapshot(tables.snapshots), proposed_df)


def stale_list_places(
    spark: SparkSession, data_dir: str, as_of: int = LAST_DELIVERY
) -> DataFrame:
    """Return current list entries whose trader has been removed, has dropped the category or has not bid for a week."""
    tables = Tables(spark, data_dir)
    return audit.find_stale_list_entries(
        get_latest_snapshot(tables.snapshots),
        tables.traders,
        filter_valid_bids(tables.bids),
        as_of,
    )


def _read_history(spark: SparkSession, history: SnapshotHistory) -> DataFrame:
    return history.read(spark).select(
        "category", "category_top_traders", run_epoch_seconds()
    )
