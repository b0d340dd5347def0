"""Fault injection tests checking that every streaming job produces exact results despite failures.

Each job crashes and restarts after every new write, and caching is disabled to simulate executor loss.
Logs are compacted in every micro-batch, so crashes also occur during compaction.
"""

import pytest
from pyspark.errors import StreamingQueryException

from bidroster.plans.catalog import PLANS
from bidroster.storage import weekly_log
from bidroster.storage.batches import BatchTable
from bidroster.streaming.runtime import StreamingJob
from tests.support import (
    assert_matches_sql,
    get_selected_cases,
    get_reference_sql,
    started_ahead,
)

ONE_PLAN_PER_JOB = [
    "quiet_auction_alerts_stream",
    "early_bids_stream_join",
    "top_traders_stream",
    "bids_ingest_stream",
    "invitation_daily_cap_stream",
    "vehicle_arrivals_stream",
    "vehicle_registry_upsert_stream",
    "advice_once_per_vehicle_stream",
    "advice_retry_stream",
    "vehicle_dead_letters_stream",
]
SIMULATED_CRASH_MESSAGE = "crash made up for the test"


@pytest.fixture(scope="module")
def crashes_survived(request, spark, awkward_dir):
    original_write = BatchTable.write
    original_catch_up = StreamingJob.catch_up
    crashed_sessions = []

    def write_then_crash(table, df, batch_id):
        is_retry = table.has(df.sparkSession, batch_id)
        original_write(table, df, batch_id)
        if not is_retry:
            raise RuntimeError(SIMULATED_CRASH_MESSAGE)

    def restart_until_caught_up(job, session):
        while True:
            try:
                return original_catch_up(job, session)
            except StreamingQueryException as error:
                assert SIMULATED_CRASH_MESSAGE in str(error)
                crashed_sessions.append(session)

    def verify_plan_and_count_crashes(plan_name):
        session = spark.newSession()
        assert assert_matches_sql(
            PLANS[plan_name](session, awkward_dir),
            get_reference_sql(plan_name),
            awkward_dir,
        )
        return crashed_sessions.count(session)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "write", write_then_crash)
        patch.setattr(weekly_log, "MOST_PIECES_PER_WEEK", 1)
        patch.setattr(StreamingJob, "catch_up", restart_until_caught_up)
        patch.setattr(type(spark.range(0)), "persist", lambda df: df)
        with started_ahead(
            verify_plan_and_count_crashes, get_selected_cases(request)
        ) as futures:
            yield futures


@pytest.mark.parametrize("case", ONE_PLAN_PER_JOB)
def test_output_matches_reference_sql_after_crash_recovery(crashes_survived, case):
    assert crashes_survived[case].result() >= 2
