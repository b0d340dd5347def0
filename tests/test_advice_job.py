"""Tests for the streaming advice job: output, startup validation and picking up new snapshots."""

import os
import shutil
import time
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from bidroster.functions.times import DAY
from bidroster.operators.advice import advise
from bidroster.operators.vehicles import parse_vehicles
from bidroster.plans.replay import append_to_source
from bidroster.sources import schemas
from bidroster.sources.streams import FolderSource, KafkaTopic
from bidroster.storage import history as history_module
from bidroster.storage.batches import BatchTable
from bidroster.storage.history import EmptyHistoryError, SnapshotHistory
from bidroster.streaming.advice import (
    ADVICE_SCHEMA,
    DEDUPLICATED_ADVICE_SCHEMA,
    AdviceJob,
    DeduplicatedAdviceJob,
)
from bidroster.streaming.ownership import OutputOwnershipError
from tests.kafka_stand_in import register_fake_kafka, read_sent_messages
from tests.support import (
    T0,
    get_final_plan,
    create_df,
    messages,
    payload,
    rows,
    snapshots,
)


@pytest.fixture
def job(spark, tmp_path, history):
    """Create a file-based job whose latest snapshot has "Van" and the empty category, but no longer "Estate"."""
    history.create(spark)
    history.append(
        snapshots(
            spark, [("Estate", "[old]", T0 - 1), ("Van", "[a, b]", T0), ("", "[c]", T0)]
        )
    )
    (tmp_path / "source").mkdir()
    return AdviceJob(
        messages=FolderSource(str(tmp_path / "source")),
        sink=BatchTable(str(tmp_path / "sink"), ADVICE_SCHEMA),
        history=history,
        checkpoint=str(tmp_path / "checkpoint"),
    )


def deliver_messages(spark, job, *message_ids, sent=T0):
    append_to_source(
        job.messages,
        messages(
            spark, [(message_id, sent, message_id, "Van") for message_id in message_ids]
        ).coalesce(1),
    )


def test_emits_advice_only_for_categories_in_latest_snapshot(spark, job):
    matching_payloads = [payload(vehicle_id='é"', category="Van")] * 2 + [
        payload(category="")
    ]
    # The truncated payload is synthetic test data.
    ignored_payloads = [
        payload(vehicle_id="v", category=category)
        for category in ("Estate", "van", None)
    ] + [b'{"category": "Van"']
    append_to_source(
        job.messages,
        create_df(
            spark,
            [
                (n, 0, value)
                for n, value in enumerate(matching_payloads + ignored_payloads)
            ],
            schemas.MESSAGES_SCHEMA,
        ),
    )
    job.catch_up(spark)

    assert [value for (value,) in rows(job.sink.read(spark), "value")] == [
        '{"category_top_traders":"[c]"}',
        '{"vehicle_id":"é\\"","category_top_traders":"[a, b]"}',
        '{"vehicle_id":"é\\"","category_top_traders":"[a, b]"}',
    ]


@pytest.mark.parametrize("has_folder", [True, False])
def test_start_fails_before_first_ranking_run(spark, job, tmp_path, has_folder):
    empty_history = SnapshotHistory(
        f"{job.history.database}_new",
        location=str(tmp_path / "new") if has_folder else None,
    )
    with pytest.raises(EmptyHistoryError, match="run the ranking job first"):
        replace(job, history=empty_history).start(spark)
    assert not Path(job.checkpoint).exists()


def test_running_job_picks_up_externally_added_history_files(spark, job, tmp_path):
    snapshots(spark, [("Van", "[b]", T0 + 1)]).coalesce(1).write.orc(
        str(tmp_path / "elsewhere")
    )
    with job.running(spark) as query:
        deliver_messages(spark, job, 1)
        query.processAllAvailable()
        shutil.copy(
            next((tmp_path / "elsewhere").glob("*.orc")),
            Path(job.history.location, job.history.table),
        )
        deliver_messages(spark, job, 2)
        query.processAllAvailable()
    assert rows(job.sink.read(spark), "message_id", "category_top_traders") == [
        (1, "[a, b]"),
        (2, "[b]"),
    ]


def test_restart_resumes_from_checkpoint_and_writes_nothing_without_new_data(
    spark, job
):
    for message_ids in ([1], [2, 3]):
        deliver_messages(spark, job, *message_ids)
        job.catch_up(spark)
    job.catch_up(spark)
    assert rows(job.sink.read_numbered(spark), "batch", "message_id") == [
        (0, 1),
        (1, 2),
        (1, 3),
    ]
    assert job.sink.batch_ids(spark) == [0, 1]


@pytest.mark.parametrize("backlog", [[], [1]], ids=["empty source", "backlog"])
def test_from_latest_skips_backlog_by_offset_on_first_start_only(spark, job, backlog):
    job = replace(job, messages=replace(job.messages, from_latest=True))
    for message_id in backlog:
        deliver_messages(spark, job, message_id, sent=T0 + 100)
    job.catch_up(spark)
    deliver_messages(spark, job, 2, sent=T0 - 100)
    job.catch_up(spark)
    assert rows(job.sink.read(spark), "message_id") == [(2,)]


def test_processes_new_file_with_old_modification_time(spark, job):
    deliver_messages(spark, job, 1)
    job.catch_up(spark)
    processed_files = set(Path(job.messages.path).glob("*.parquet"))
    deliver_messages(spark, job, 2)
    (backdated_file,) = set(Path(job.messages.path).glob("*.parquet")) - processed_files
    os.utime(backdated_file, (time.time() - 30 * DAY,) * 2)
    job.catch_up(spark)
    assert rows(job.sink.read(spark), "message_id") == [(1,), (2,)]


@pytest.mark.parametrize(
    "is_marked", [True, False], ids=["filled by a job", "filled by hand"]
)
def test_rejects_new_checkpoint_for_non_empty_sink(spark, job, is_marked):
    deliver_messages(spark, job, 1)
    if is_marked:
        job.catch_up(spark)
    else:
        job.sink.write(create_df(spark, [], ADVICE_SCHEMA), 0)
    for _ in range(2):
        with pytest.raises(OutputOwnershipError, match="another checkpoint"):
            replace(job, checkpoint=f"{job.checkpoint}-new").catch_up(spark)
    assert job.sink.batch_ids(spark) == [0]


def test_unmatched_vehicle_is_emitted_once_when_resent_after_its_category_is_ranked(
    spark, job
):
    sink = replace(job.sink, schema=DEDUPLICATED_ADVICE_SCHEMA)
    job = DeduplicatedAdviceJob(
        messages=job.messages, sink=sink, history=job.history, checkpoint=job.checkpoint
    )
    for batch_id in range(4):
        if batch_id == 2:
            job.history.append(
                snapshots(spark, [("Quad", "[q]", T0 + 1), ("Van", "[v]", T0 + 1)])
            )
        append_to_source(
            job.messages,
            messages(
                spark, [(2 * batch_id, T0, 1, "Van"), (2 * batch_id + 1, T0, 2, "Quad")]
            ),
        )
        job.catch_up(spark)
    assert rows(sink.read_numbered(spark), "batch", "category_top_traders") == [
        (0, "[a, b]"),
        (2, "[q]"),
    ]


def test_backlog_is_processed_in_size_limited_batches(spark, job):
    for message_id in (1, 2):
        deliver_messages(spark, job, message_id)
    replace(job, messages=replace(job.messages, max_bytes_per_batch=1)).catch_up(spark)
    assert rows(job.sink.read_numbered(spark), "batch", "message_id") == [
        (0, 1),
        (1, 2),
    ]


def test_publishes_advice_for_new_kafka_messages_to_output_topic(spark, job, tmp_path):
    make_topic = partial(
        KafkaTopic, str(tmp_path), connector=register_fake_kafka(spark)
    )
    vehicles_path = tmp_path / "vehicles"
    vehicles_path.write_bytes(payload(vehicle_id="backlog", category="Van") + b"\n")
    job = replace(job, messages=make_topic("vehicles"), sink=make_topic("advice"))
    with job.running(spark) as query, vehicles_path.open(
        "ab", buffering=0
    ) as topic_file:
        query.processAllAvailable()
        topic_file.write(payload(vehicle_id="new", category="Van") + b"\n")
        query.processAllAvailable()
    assert read_sent_messages(tmp_path / "advice") == [
        '{"vehicle_id":"new","category_top_traders":"[a, b]"}'
    ]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1000, True), (10, False)])
def test_snapshot_is_broadcast_only_within_size_limit(
    spark, job, like_a_cluster, monkeypatch, capsys, limit, is_broadcast
):
    monkeypatch.setattr(history_module, "BROADCAST_LIMIT_BYTES", limit)
    advice_df = advise(
        parse_vehicles(messages(spark, [(1, T0, 1, "Van")])),
        job.history.in_force(spark),
    )
    assert ("BroadcastHashJoin" in get_final_plan(advice_df, capsys)) == is_broadcast
    assert rows(advice_df, "category_top_traders") == [("[a, b]",)]


@pytest.mark.parametrize(
    ("build", "complaint"),
    [
        (lambda: KafkaTopic(" ", None), "bootstrap_servers, topic"),
        (lambda: FolderSource(""), "path"),
        (
            lambda: AdviceJob(
                messages=None, sink=KafkaTopic("broker", "advice"), checkpoint=" "
            ),
            "checkpoint, messages",
        ),
        (
            lambda: DeduplicatedAdviceJob(
                messages=FolderSource("in", from_latest=True),
                sink=KafkaTopic("broker", "advice"),
                checkpoint="state",
            ),
            "from its start",
        ),
    ],
)
def test_rejects_invalid_config(build, complaint):
    with pytest.raises(ValueError, match=complaint):
        build()
