"""Test each streaming job on small inputs with hand-computed results, covering both sides of every boundary."""

from datetime import date

import pytest

from bidroster.functions.times import DAY, WEEK
from bidroster.plans.replay import (
    append_to_source,
    create_empty_source,
    replay,
    scratch_history,
)
from bidroster.sources.schemas import DELIVERED_BIDS_SCHEMA
from bidroster.storage.batches import BatchTable
from bidroster.streaming.advice import ADVICE_SCHEMA
from bidroster.streaming.auctions import EarlyBidsJob, QuietAuctionsJob
from bidroster.streaming.bids import BidIngestJob, LiveRankingJob
from bidroster.streaming.invitations import CappedInvitationsJob
from bidroster.streaming.retries import RetryingAdviceJob
from bidroster.streaming.vehicles import VehicleArrivalsJob, VehicleRegistryJob
from tests.support import (
    T0,
    messages,
    create_raw_bids,
    create_raw_traders,
    rows,
    snapshots,
    trader,
    vehicle,
)

# A timestamp in epoch seconds, shortly before storage rolls over to the next week partition.
JUST_BEFORE_WEEK_BOUNDARY = (T0 // WEEK + 1) * WEEK - 10


@pytest.fixture
def folders(tmp_path):
    return {
        "path": str(tmp_path / "tables"),
        "checkpoint": str(tmp_path / "checkpoint"),
    }


@pytest.fixture
def announced(spark):
    return create_empty_source(spark)


@pytest.fixture
def delivered(spark):
    return create_empty_source(spark, DELIVERED_BIDS_SCHEMA)


def test_ingest_accepts_bids_up_to_172800_seconds_before_delivery(
    spark, delivered, folders
):
    job = BidIngestJob(bids=delivered, **folders)
    first_batch_df = create_raw_bids(
        spark, [(T0 - delay, 1, 1) for delay in (-1, 0, 172_800, 172_801)], T0
    )
    replay(
        spark,
        job,
        {
            delivered: [
                first_batch_df,
                create_raw_bids(spark, [(T0, 1, 1), (T0 + 1, 1, 1)], T0 + 9),
            ]
        },
    )
    accepted_rows = rows(job.clean.read(spark), "bid_time", "first_delivered")
    assert accepted_rows == [(T0 - 172_800, T0), (T0, T0), (T0 + 1, T0 + 9)]
    quarantined_rows = rows(job.set_aside.read(spark), "bidding_timestamp", "reason")
    assert quarantined_rows == [
        (str(T0 - 172_801), "too_late"),
        (str(T0 + 1), "too_early"),
    ]


def test_live_ranking_deduplicates_redelivered_bids(spark, delivered, folders):
    job = LiveRankingJob(
        bids=delivered,
        traders=create_raw_traders(spark, {1: "Van", 2: "Van"}),
        **folders,
    )
    batches = [[(T0, 2, 1)], [(T0, 2, 1), (T0, 1, 1), (T0, 1, 2)]]
    replay(
        spark, job, {delivered: [create_raw_bids(spark, batch) for batch in batches]}
    )
    assert rows(job.rankings.read_last(spark)) == [
        (trader(1), "Van", 2, 1),
        (trader(2), "Van", 1, 2),
    ]


def test_early_bids_join_matches_up_to_3600_seconds_after_message_in_any_arrival_order(
    spark, announced, delivered, folders
):
    job = EarlyBidsJob(messages=announced, bids=delivered, **folders)
    message_batches = [
        messages(
            spark, [(vehicle_number, JUST_BEFORE_WEEK_BOUNDARY, vehicle_number, "Van")]
        )
        for vehicle_number in (1, 2)
    ]
    bid_batches = [
        create_raw_bids(
            spark,
            [
                (JUST_BEFORE_WEEK_BOUNDARY + delay, 1, vehicle_number)
                for delay in (-1, 0, 3600, 3600, 3601)
            ],
        )
        for vehicle_number in (2, 1)
    ]
    replay(spark, job, {announced: message_batches, delivered: bid_batches})
    assert rows(job.matches.read(spark), "message_id", "delay_seconds") == [
        (1, 0),
        (1, 3600),
        (2, 0),
        (2, 3600),
    ]


def test_alert_fires_after_21600_seconds_without_bids_and_is_retracted_by_late_data(
    spark, announced, delivered, folders
):
    job = QuietAuctionsJob(messages=announced, bids=delivered, **folders)

    def replay_and_get_alerts(message_rows, bid_rows, delivery_time):
        replay(
            spark,
            job,
            {
                announced: [messages(spark, message_rows)],
                delivered: [create_raw_bids(spark, bid_rows, delivery_time)],
            },
        )
        return rows(job.alerts(spark), "vehicle_id", "opened_second")

    opening_messages = [
        (vehicle_number, JUST_BEFORE_WEEK_BOUNDARY, vehicle_number, "Van")
        for vehicle_number in range(1, 6)
    ]
    assert (
        replay_and_get_alerts(
            opening_messages,
            [
                (JUST_BEFORE_WEEK_BOUNDARY + 21_600, 1, 1),
                (JUST_BEFORE_WEEK_BOUNDARY - 1, 1, 3),
            ],
            JUST_BEFORE_WEEK_BOUNDARY + 21_600,
        )
        == []
    )
    assert replay_and_get_alerts(
        [],
        [(JUST_BEFORE_WEEK_BOUNDARY + 21_601, 1, 2)],
        JUST_BEFORE_WEEK_BOUNDARY + 21_601,
    ) == [
        (vehicle(vehicle_number), JUST_BEFORE_WEEK_BOUNDARY)
        for vehicle_number in range(2, 6)
    ]
    late_opening_messages = [
        (6, JUST_BEFORE_WEEK_BOUNDARY - 1, 3, "Van"),
        (7, JUST_BEFORE_WEEK_BOUNDARY - 3 * WEEK, 4, "Van"),
    ]
    active_alerts = [
        (vehicle(2), JUST_BEFORE_WEEK_BOUNDARY),
        (vehicle(4), JUST_BEFORE_WEEK_BOUNDARY - 3 * WEEK),
    ]
    assert replay_and_get_alerts(
        late_opening_messages,
        [(JUST_BEFORE_WEEK_BOUNDARY, 1, 99)],
        JUST_BEFORE_WEEK_BOUNDARY + 5 * WEEK,
    ) == [*active_alerts, (vehicle(5), JUST_BEFORE_WEEK_BOUNDARY)]
    assert (
        replay_and_get_alerts(
            [],
            [
                (JUST_BEFORE_WEEK_BOUNDARY + 60, 1, 4),
                (JUST_BEFORE_WEEK_BOUNDARY + 60, 1, 5),
            ],
            JUST_BEFORE_WEEK_BOUNDARY + 6 * WEEK,
        )
        == active_alerts
    )


def test_late_message_counts_toward_daily_cap_of_its_event_date(
    spark, announced, folders
):
    with scratch_history(
        spark, snapshots(spark, [("Van", "[a]", T0), ("Quad", "[a]", T0)])
    ) as history:
        job = CappedInvitationsJob(messages=announced, history=history, **folders)
        first_batch = [
            *((message_id, T0, message_id, "Van") for message_id in range(1, 5)),
            (5, T0 + DAY, 5, "Quad"),
        ]
        second_batch = [
            (6, T0, 1, "Van"),
            (7, T0 + DAY - 1, 7, "Quad"),
            (8, T0 + DAY - 1, 8, "Van"),
            (9, T0 + DAY, 9, "Van"),
        ]
        replay(
            spark,
            job,
            {announced: [messages(spark, first_batch), messages(spark, second_batch)]},
        )
    assert rows(job.granted.read(spark), "invite_day", "slot", "message_id") == [
        *(
            (date(2025, 3, 3), slot, message_id)
            for slot, message_id in enumerate([1, 2, 3, 4, 7], 1)
        ),
        *(
            (date(2025, 3, 4), slot, message_id)
            for slot, message_id in enumerate([5, 9], 1)
        ),
    ]


def test_registry_upsert_does_not_overwrite_newer_record_with_late_message(
    spark, announced, folders
):
    job = VehicleRegistryJob(messages=announced, **folders)
    batches = [[(1, T0 + 5, 1, "Van"), (2, T0 + 5, 1, "Quad")], [(3, T0, 1, "Estate")]]
    replay(spark, job, {announced: [messages(spark, batch) for batch in batches]})
    assert rows(job.registry.read(spark)) == [
        (vehicle(1), 2, "Quad", None, None, None, None, T0, 3)
    ]


def test_arrival_window_end_is_exclusive_at_3600_seconds(spark, announced, folders):
    job = VehicleArrivalsJob(messages=announced, **folders)
    batches = [
        [(1, T0, 1, "Van"), (2, T0 + 3600, 2, "Van")],
        [(3, T0 + 3599, 1, "Van")],
    ]
    replay(spark, job, {announced: [messages(spark, batch) for batch in batches]})
    expected_counts = [(1, 1), (1, 1), (1, 1), (2, 1), (2, 2), (2, 2), (2, 2), (1, 1)]
    assert rows(job.counts.read(spark)) == [
        (T0 + 900 * window_index, "Van", *counts)
        for window_index, counts in enumerate(expected_counts, -3)
    ]


def test_snapshot_within_259200_seconds_retries_pending_message_without_new_messages(
    spark, announced, history, folders
):
    sink = BatchTable(folders["path"], ADVICE_SCHEMA)
    job = RetryingAdviceJob(
        messages=announced, sink=sink, history=history, checkpoint=folders["checkpoint"]
    )
    categories = ["Van", "Quad", "Boat", None]
    append_to_source(
        announced,
        messages(
            spark,
            [
                (message_id, T0, message_id, category)
                for message_id, category in enumerate(categories)
            ],
        ),
    )
    history.create(spark)

    def append_snapshots_and_get_statuses(*snapshot_rows):
        history.append(snapshots(spark, snapshot_rows))
        job.catch_up(spark)
        return [
            status for _, status in rows(job.statuses(spark), "message_id", "status")
        ]

    assert append_snapshots_and_get_statuses(
        ("Quad", "[old]", T0 - 1), ("Van", "[a]", T0)
    ) == ["answered", "waiting", "waiting"]
    assert append_snapshots_and_get_statuses(("Quad", "[b]", T0 + 259_200)) == [
        "answered",
        "retried",
        "waiting",
    ]
    assert append_snapshots_and_get_statuses(("Boat", "[c]", T0 + 259_201)) == [
        "answered",
        "retried",
        "expired",
    ]
    assert rows(sink.read(spark), "message_id", "category_top_traders") == [
        (0, "[a]"),
        (1, "[b]"),
    ]
