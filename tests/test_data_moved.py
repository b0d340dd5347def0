"""Check that expensive plans stay within a per-bid budget of shuffle, spill and output bytes, using Spark's event log."""

import json
import random
from collections import Counter
from contextlib import contextmanager
from uuid import UUID

import pytest

from bidroster.functions.times import DAY, HOUR
from bidroster.plans.catalog import PLANS
from bidroster.sources import schemas
from tests.support import (
    MICROS_PER_SECOND,
    T0,
    create_df,
    payload,
    get_selected_cases,
    started_ahead,
)

N_VEHICLES, BIDS_PER_VEHICLE = 2000, 12
BYTES_PER_BID = {
    "trader_communities": 280,
    "bid_store_compaction": 180,
    "early_bids_stream_join": 190,
    "co_bidding_pairs": 110,
    "invitation_allocation": 110,
    "suspicious_bidder_scores": 220,
    "trader_influence": 210,
    "bid_history_merge": 100,
    "invitation_response_model": 250,
    "top_traders_stream": 140,
    "bids_ingest_stream": 95,
    "top_traders_incremental": 120,
}


def write_synthetic_market_data(spark, folder):
    """Write eight weeks of synthetic bidding data across four categories. IDs are random, like those in real data."""
    rng, bids, messages = random.Random(0), [], []

    def generate_id():
        return str(UUID(int=rng.getrandbits(128)))

    traders_by_category = {
        category: [generate_id() for _ in range(300)] for category in "ABCD"
    }
    for message_id in range(N_VEHICLES):
        vehicle_id, category, opened_at = (
            generate_id(),
            rng.choice("ABCD"),
            T0 + message_id * 56 * DAY // N_VEHICLES,
        )
        messages.append(
            (
                message_id,
                opened_at * MICROS_PER_SECOND,
                payload(vehicle_id=vehicle_id, category=category, brand="Any"),
            )
        )
        for trader_id in rng.choices(
            rng.sample(traders_by_category[category], 8), k=BIDS_PER_VEHICLE
        ):
            bid_time = opened_at + rng.randrange(DAY)
            delivered_at = (bid_time // DAY + (20 if rng.random() < 0.03 else 1)) * DAY
            bids.append(
                (str(bid_time), trader_id, vehicle_id, delivered_at * MICROS_PER_SECOND)
            )
    traders = [
        (trader_id, None, category)
        for category, trader_ids in traders_by_category.items()
        for trader_id in trader_ids
    ]
    snapshots = [
        (category, f"[{', '.join(trader_ids[:20])}]", (T0 - HOUR) * MICROS_PER_SECOND)
        for category, trader_ids in traders_by_category.items()
    ]

    def to_json_lines(records, *field_names):
        return [
            (json.dumps(dict(zip(field_names, record, strict=False))),)
            for record in records
        ], schemas.LINES_SCHEMA

    tables = {
        "bids": (bids, schemas.DELIVERED_BIDS_SCHEMA),
        "bid_lines": to_json_lines(
            bids[::100] + bids[-1000:], "bidding_timestamp", "trader_id", "vehicle_id"
        ),
        "traders": (traders, schemas.TRADERS_SCHEMA),
        "trader_lines": to_json_lines(
            traders, "trader_id", "name", "specialised_categories"
        ),
        "vehicle_messages": (messages, schemas.MESSAGES_SCHEMA),
        "ranked_traders": (snapshots, schemas.SNAPSHOTS_SCHEMA),
    }
    for table_name, data_and_schema in tables.items():
        create_df(spark, *data_and_schema).coalesce(1).write.parquet(
            f"{folder}/{table_name}.parquet"
        )


@contextmanager
def event_log(context, folder):
    """Enable event logging on the running Spark application for the duration of the block."""
    jvm = context._jvm
    scala_context = context._jsc.sc()
    conf = (
        scala_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        scala_context.hadoopConfiguration(),
    )
    listener.start()
    scala_context.addSparkListener(listener)
    try:
        yield
        scala_context.listenerBus().waitUntilEmpty(60_000)
    finally:
        scala_context.removeSparkListener(listener)
        listener.stop()


@pytest.fixture(scope="module")
def bytes_moved(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("moved")
    write_synthetic_market_data(spark, folder)

    def run_plan(plan_name):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.shuffle.partitions", "2")
        session.sparkContext.setLocalProperty("plan", plan_name)
        PLANS[plan_name](session, str(folder)).write.mode("append").format(
            "noop"
        ).save()

    with event_log(spark.sparkContext, folder), started_ahead(
        run_plan, get_selected_cases(request)
    ) as futures:
        for future in futures.values():
            future.result()
    plan_by_stage, bytes_by_plan = {}, Counter()
    with (folder / "events").open() as log_file:
        for event in map(json.loads, log_file):
            if event["Event"] == "SparkListenerStageSubmitted":
                plan_by_stage[event["Stage Info"]["Stage ID"]] = event[
                    "Properties"
                ].get("plan")
            elif task_metrics := event.get("Task Metrics"):
                local_disk_bytes = (
                    task_metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
                    + task_metrics["Disk Bytes Spilled"]
                )
                bytes_by_plan[plan_by_stage.get(event["Stage ID"])] += (
                    local_disk_bytes + task_metrics["Output Metrics"]["Bytes Written"]
                )
    return bytes_by_plan


@pytest.mark.parametrize("case", BYTES_PER_BID)
def test_plan_stays_within_io_budget(bytes_moved, case):
    assert (
        0 < bytes_moved[case] / (N_VEHICLES * BIDS_PER_VEHICLE) <= BYTES_PER_BID[case]
    )
