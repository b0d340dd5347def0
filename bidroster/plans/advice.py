"""Generate advice for retained messages, either in batch or by replaying them through the streaming jobs."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.jobs.backfill import RUN_INTERVAL
from bidroster.jobs.ranking import RankingSettings, run_ranking, store_ranking
from bidroster.operators.advice import build_advice_message, advise, advise_as_of
from bidroster.operators.bids import get_bid_values
from bidroster.operators.ranking import (
    join_trader_categories,
    rank_top_traders,
    sum_bid_values_by_trader,
)
from bidroster.operators.snapshots import RUN_TIMESTAMP_COL, get_latest_snapshot
from bidroster.operators.traders import explode_specialisations
from bidroster.operators.vehicles import parse_vehicles
from bidroster.plans.dates import CHANGEOVER, FIRST_START, NEXT_RUN
from bidroster.plans.replay import (
    write_text_files,
    append_to_source,
    create_empty_source,
    split_messages_by_arrival,
    replay,
    scratch_history,
    split_by_time,
)
from bidroster.sources.json_lines import read_trader_file
from bidroster.sources.tables import Tables
from bidroster.storage.batches import BatchTable
from bidroster.storage.history import SnapshotHistory
from bidroster.storage.scratch import materialize, create_scratch_folder
from bidroster.streaming.advice import (
    ADVICE_SCHEMA,
    DEAD_LETTERS_SCHEMA,
    DEDUPLICATED_ADVICE_SCHEMA,
    AdviceJob,
    DeduplicatedAdviceJob,
)
from bidroster.streaming.ownership import OutputOwnershipError
from bidroster.streaming.service import AdviceSettings, build_advice_job

_ANSWER = ("message_id", "vehicle_id", "category_top_traders")


def vehicle_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advice and its JSON payload for all retained messages in batch, using the latest snapshot."""
    tables = Tables(spark, data_dir)
    return advise(
        parse_vehicles(tables.messages), get_latest_snapshot(tables.snapshots)
    ).select(*_ANSWER, build_advice_message())


def advice_as_of_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct historical advice by joining each message to the latest snapshot as of its send time."""
    tables = Tables(spark, data_dir)
    return advise_as_of(parse_vehicles(tables.messages), tables.snapshots)


def advice_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all retained announcements through the advice job and return its output messages."""
    tables = Tables(spark, data_dir)
    with scratch_history(spark, tables.snapshots) as history:
        job = _build_test_advice_job(spark, history)
        replay(spark, job, {job.messages: [tables.messages]})
    return job.sink.read(spark).select("value")


def advice_stream_restart(
    spark: SparkSession, data_dir: str, stop: int = CHANGEOVER
) -> DataFrame:
    """Return advice from a job that is down while messages from `stop` onward arrive, catches up, then restarts again."""
    tables = Tables(spark, data_dir)
    with scratch_history(spark, tables.snapshots) as history:
        job = _build_test_advice_job(spark, history)
        replay(
            spark, job, {job.messages: split_by_time(tables.messages, "sent_at", stop)}
        )
        job.catch_up(spark)
    return job.sink.read(spark).select(*_ANSWER)


def advice_stream_from_latest(
    spark: SparkSession, data_dir: str, first_start: int = FIRST_START
) -> DataFrame:
    """Return advice from a new job that skips the backlog before `first_start` and processes all later messages."""
    tables = Tables(spark, data_dir)
    with scratch_history(spark, tables.snapshots) as history:
        job = _build_test_advice_job(spark, history, from_latest=True)
        replay(
            spark,
            job,
            {job.messages: split_by_time(tables.messages, "sent_at", first_start)},
        )
    return job.sink.read(spark).select(*_ANSWER)


def advice_stream_live_refresh(
    spark: SparkSession, data_dir: str, changeover: int = CHANGEOVER
) -> DataFrame:
    """Return advice from a job that keeps running while another session appends snapshots from `changeover` onward."""
    tables = Tables(spark, data_dir)
    earlier_runs_df, _ = split_by_time(tables.snapshots, RUN_TIMESTAMP_COL, changeover)
    _, later_runs_df = split_by_time(
        Tables(spark.newSession(), data_dir).snapshots, RUN_TIMESTAMP_COL, changeover
    )
    earlier_messages_df, later_messages_df = split_by_time(
        tables.messages, "sent_at", changeover
    )
    with scratch_history(spark, earlier_runs_df) as history:
        job = _build_test_advice_job(spark, history)
        with job.running(spark) as query:
            append_to_source(job.messages, earlier_messages_df)
            query.processAllAvailable()
            job.history.append(later_runs_df)
            append_to_source(job.messages, later_messages_df)
            query.processAllAvailable()
    return job.sink.read(spark).select(*_ANSWER, RUN_TIMESTAMP_COL)


def advice_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an initial snapshot from the input files, then run the advice job and return its output messages."""
    tables = Tables(spark, data_dir)
    with scratch_history(spark) as history:
        settings = RankingSettings(
            write_text_files(tables.bid_lines),
            write_text_files(tables.trader_lines),
            history=history,
        )
        run_ranking(spark, settings, NEXT_RUN)
        job = _build_test_advice_job(spark, history)
        replay(spark, job, {job.messages: [tables.messages]})
    return job.sink.read(spark).select("value")


def advice_after_trader_removal(
    spark: SparkSession, data_dir: str, changeover: int = CHANGEOVER
) -> DataFrame:
    """Return advice from a job that keeps running while the ranking is recomputed with the next trader file."""
    tables = Tables(spark, data_dir)
    earlier_messages_df, later_messages_df = split_by_time(
        tables.messages, "sent_at", changeover
    )
    # Only the traders differ between runs, so aggregate the bids once.
    totals_df = materialize(sum_bid_values_by_trader(get_bid_values(tables.bids)))

    def compute_ranking(raw_traders_df: DataFrame) -> DataFrame:
        return rank_top_traders(
            join_trader_categories(totals_df, explode_specialisations(raw_traders_df))
        )

    with scratch_history(spark) as history:
        job = _build_test_advice_job(spark, history)
        store_ranking(
            compute_ranking(tables.traders), history, changeover - RUN_INTERVAL
        )
        with job.running(spark) as query:
            append_to_source(job.messages, earlier_messages_df)
            query.processAllAvailable()
            store_ranking(
                compute_ranking(
                    read_trader_file(spark, write_text_files(tables.trader_lines))
                ),
                history,
                changeover,
            )
            append_to_source(job.messages, later_messages_df)
            query.processAllAvailable()
    run_number = (
        F.when(F.col(RUN_TIMESTAMP_COL) < changeover, 1)
        .otherwise(2)
        .alias("run_number")
    )
    return job.sink.read(spark).select(
        "message_id", "vehicle_id", run_number, "category_top_traders"
    )


def vehicle_dead_letters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that the advice job routes to the dead-letter table, each with its failure reason."""
    tables = Tables(spark, data_dir)
    dead_letters = BatchTable(
        create_scratch_folder(spark, "dead-letters"), DEAD_LETTERS_SCHEMA
    )
    with scratch_history(spark, tables.snapshots) as history:
        job = _build_test_advice_job(spark, history, dead_letters=dead_letters)
        replay(
            spark, job, {job.messages: split_messages_by_arrival(tables.messages, 2)}
        )
    return dead_letters.read(spark).drop("value")


def advice_once_per_vehicle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advice from the streaming job that deduplicates by vehicle and category."""
    tables = Tables(spark, data_dir)
    with scratch_history(spark, tables.snapshots) as history:
        job = DeduplicatedAdviceJob(
            messages=create_empty_source(spark),
            sink=BatchTable(
                create_scratch_folder(spark, "advice"), DEDUPLICATED_ADVICE_SCHEMA
            ),
            history=history,
            checkpoint=create_scratch_folder(spark, "checkpoint"),
        )
        replay(spark, job, {job.messages: split_messages_by_arrival(tables.messages)})
    return job.sink.read(spark).drop("value")


def advice_retry_stream(
    spark: SparkSession, data_dir: str, changeover: int = CHANGEOVER
) -> DataFrame:
    """Return message statuses from the job that retries unmatched messages, with runs and messages interleaved."""
    tables = Tables(spark, data_dir)
    with scratch_history(spark) as history:
        job = build_advice_job(
            spark, replace(_build_folder_settings(spark, history), retry=True)
        )
        job.history.create(spark)
        earlier_runs_df, later_runs_df = split_by_time(
            tables.snapshots, RUN_TIMESTAMP_COL, changeover
        )
        earlier_messages_df, later_messages_df = split_by_time(
            tables.messages, "sent_at", changeover
        )
        job.history.append(earlier_runs_df)
        replay(spark, job, {job.messages: [earlier_messages_df]})
        job.history.append(later_runs_df)
        job.catch_up(spark)
        replay(spark, job, {job.messages: [later_messages_df]})
        return job.statuses(spark)


def advice_service_default_checkpoint(
    spark: SparkSession, data_dir: str, stop: int = CHANGEOVER
) -> DataFrame:
    """Return the output messages of a job that uses the default checkpoint and restarts in a new session at `stop`.

    A third start uses a different checkpoint for the same sink. It is rejected and writes nothing.
    """
    tables = Tables(spark, data_dir)
    with scratch_history(spark, tables.snapshots) as history:
        settings = _build_folder_settings(spark, history)
        earlier_messages_df, later_messages_df = split_by_time(
            tables.messages, "sent_at", stop
        )
        first_session, second_session, third_session = (
            spark.newSession() for _ in range(3)
        )
        with build_advice_job(first_session, settings).running(first_session) as query:
            append_to_source(settings.source, earlier_messages_df)
            query.processAllAvailable()
        append_to_source(settings.source, later_messages_df)
        build_advice_job(second_session, settings).catch_up(second_session)
        with suppress(OutputOwnershipError):
            build_advice_job(
                third_session,
                replace(
                    settings, checkpoint=create_scratch_folder(spark, "checkpoint")
                ),
            ).catch_up(third_session)
    return settings.sink.read(spark).select("value")


def _build_folder_settings(
    spark: SparkSession, history: SnapshotHistory
) -> AdviceSettings:
    source_folder = create_scratch_folder(spark, "source")
    sink_folder = create_scratch_folder(spark, "advice")
    return AdviceSettings(
        source_folder=source_folder, sink_folder=sink_folder, history=history
    )


def _build_test_advice_job(
    spark: SparkSession,
    history: SnapshotHistory,
    from_latest: bool = False,
    dead_letters: BatchTable | None = None,
) -> AdviceJob:
    return AdviceJob(
        messages=create_empty_source(spark, from_latest=from_latest),
        sink=BatchTable(create_scratch_folder(spark, "advice"), ADVICE_SCHEMA),
        history=history,
        dead_letters=dead_letters,
        checkpoint=create_scratch_folder(spark, "checkpoint"),
    )
