"""Use the Spark event log to check that jobs avoid redundant scans and recomputation."""

import json
from collections import Counter
from contextlib import contextmanager

import pytest

from bidroster.functions.times import DAY
from bidroster.jobs.compaction import DeliveryStore
from bidroster.plans.replay import create_empty_source, replay
from bidroster.sources.schemas import DELIVERED_BIDS_SCHEMA, MESSAGES_SCHEMA
from bidroster.streaming.auctions import EarlyBidsJob, QuietAuctionsJob
from tests.support import (
    MICROS_PER_SECOND,
    T0,
    create_df,
    messages,
    payload,
    create_raw_bids,
    rows,
    vehicle,
)
from tests.test_data_moved import event_log


def find_parquet_scans(node):
    """Yield the location and output row accumulator id of each Parquet scan in a plan."""
    if node["nodeName"].startswith("Scan parquet"):
        row_metrics = (
            metric
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        )
        yield from (
            (node["metadata"]["Location"], metric["accumulatorId"])
            for metric in row_metrics
        )
    for child in node["children"]:
        yield from find_parquet_scans(child)


@pytest.fixture
def rows_read(spark, tmp_path_factory, configure):
    """Return a context manager that counts the rows read from paths containing each given substring."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    @contextmanager
    def count_rows_read(*substrings):
        log_dir = tmp_path_factory.mktemp("read")
        totals = {}
        metric_values = Counter()
        scans = set()
        with event_log(spark.sparkContext, log_dir):
            yield totals
        for event in map(json.loads, (log_dir / "events").read_text().splitlines()):
            if "sparkPlanInfo" in event:
                scans.update(find_parquet_scans(event["sparkPlanInfo"]))
            elif event["Event"] == "SparkListenerTaskEnd":
                metrics = (
                    metric
                    for metric in event["Task Info"]["Accumulables"]
                    if metric.get("Metadata") == "sql"
                )
                metric_values.update(
                    {metric["ID"]: int(metric["Update"]) for metric in metrics}
                )
        totals.update(
            {
                substring: sum(
                    metric_values[metric_id]
                    for location, metric_id in scans
                    if substring in location
                )
                for substring in substrings
            }
        )

    return count_rows_read


def test_compaction_scans_delivery_once_to_count_and_once_to_merge(
    spark, tmp_path, rows_read
):
    store = DeliveryStore(spark, str(tmp_path))
    store.add(create_raw_bids(spark, [(T0 + i * DAY, 1, i) for i in range(20)]))
    with rows_read("/delivery=") as row_counts:
        store.compact()
    assert row_counts == {"/delivery=": 2 * 20}


@pytest.fixture
def settings(spark, tmp_path):
    sources = {
        "messages": create_empty_source(spark),
        "bids": create_empty_source(spark, DELIVERED_BIDS_SCHEMA),
    }
    return sources | {
        "path": str(tmp_path / "tables"),
        "checkpoint": str(tmp_path / "checkpoint"),
    }


def test_early_bids_job_scans_stored_batch_once(spark, settings, rows_read):
    job = EarlyBidsJob(**settings)
    message_rows = [(1, T0, 1, None), (2, T0, 2, "Van")]
    bid_rows = [(T0, 1, 1), (T0, 1, 1), (T0 + DAY, 1, 2), (T0, 1, 3)]
    with rows_read("/tables/messages/", "/tables/bids/") as row_counts:
        replay(
            spark,
            job,
            {
                job.messages: [messages(spark, message_rows)],
                job.bids: [create_raw_bids(spark, bid_rows)],
            },
        )
    assert rows(job.matches.read(spark), "message_id", "category", "delay_seconds") == [
        (1, None, 0)
    ]
    assert row_counts == {"/tables/messages/": 2, "/tables/bids/": 3}


def test_quiet_auctions_job_scans_verdicts_and_bids_once_with_nulls_and_duplicates(
    spark, settings, rows_read
):
    job = QuietAuctionsJob(**settings)
    # The empty and null ids are synthetic edge cases.
    vehicle_ids = [vehicle(1), vehicle(2), vehicle(2), "", None]
    messages_df = create_df(
        spark,
        [
            (i, T0 * MICROS_PER_SECOND, payload(vehicle_id=vehicle_id))
            for i, vehicle_id in enumerate(vehicle_ids)
        ],
        MESSAGES_SCHEMA,
    )
    resent_df = messages(spark, [(9, T0, 2, "Van")])
    late_bids_df = create_raw_bids(spark, [(T0, 1, 1)] * 2, T0 + DAY)
    with rows_read("/tables/verdicts/", "/tables/bids/") as row_counts:
        replay(
            spark,
            job,
            {
                job.messages: [messages_df, resent_df],
                job.bids: [create_raw_bids(spark, []), late_bids_df],
            },
        )
    assert rows(job.alerts(spark)) == [("", None, T0), (vehicle(2), None, T0)]
    assert row_counts == {"/tables/verdicts/": 3, "/tables/bids/": 1}
