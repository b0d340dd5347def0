"""Check that tables tolerate retried and interrupted writes, and that scratch data is kept on shared storage."""

from dataclasses import replace
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from bidroster.functions.times import WEEK
from bidroster.jobs.bid_history import IncrementalRanking
from bidroster.jobs.trader_dimension import TraderDimension
from bidroster.operators.bids import get_first_deliveries
from bidroster.plans.replay import scratch_history
from bidroster.storage import files, weekly_log
from bidroster.storage.batches import BatchTable
from bidroster.storage.bid_store import BidStore
from bidroster.storage.history import EmptyHistoryError
from bidroster.storage.keyed_table import KeyedTable
from bidroster.storage.scratch import (
    IterationCheckpointer,
    materialize,
    get_scratch_root,
)
from bidroster.storage.weekly_log import WeeklyLog, get_affected_weeks
from tests.support import (
    T0,
    create_df,
    create_raw_bids,
    create_raw_traders,
    rows,
    snapshots,
    trader,
    vehicle,
)


def delivery(spark, bid_rows, delivered=T0):
    return get_first_deliveries(create_raw_bids(spark, bid_rows, delivered))


def test_batch_table_keeps_first_successful_write_attempt(spark, tmp_path):
    table = BatchTable(str(tmp_path), "id bigint")
    spark.range(100, 101).write.parquet(str(tmp_path / "batch=0" / "attempt=died"))
    (tmp_path / "batch=0" / "attempt=died" / "_SUCCESS").unlink()
    assert (
        table.batch_ids(spark),
        rows(table.read(spark)),
        rows(table.read_last(spark)),
    ) == ([], [], [])

    for batch_id, value in [(0, 1), (0, 2), (10, 3), (9, 4)]:
        table.write(
            create_df(spark, [(value, "not stored")], "id int, other string"), batch_id
        )
    assert rows(table.read_numbered(spark)) == [(1, 0), (3, 10), (4, 9)]
    assert (
        rows(table.read(spark, [0, 5]))
        == rows(table.read(spark, range(-100, 9)))
        == [(1,)]
    )
    assert rows(table.read_last(spark)) == [(3,)]


def test_upserts_replace_and_delete_across_compactions(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(
        str(tmp_path), schema, ["key"], keep="value IS DISTINCT FROM 0", compact_after=2
    )
    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, "b": 1, None: 1}, {"a": 0, None: 2}, {"b": None}, {"a": 3}, {"b": 0}]
    ):
        table.upsert(create_df(spark, changes.items(), schema), batch_id)
        expected = {
            key: value for key, value in (expected | changes).items() if value != 0
        }
        assert dict(rows(table.read(spark))) == expected
    assert {path.split("/")[-3] for path in table.read(spark).inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_merge_inserts_only_new_bids_and_prunes_week_partitions(spark, tmp_path):
    store = BidStore(str(tmp_path))
    store.merge(delivery(spark, [(T0, 1, 1), (1, 1, 1)]))
    (other_week_file,) = tmp_path.glob("*/*/week=0/*.parquet")
    original_bytes = other_week_file.read_bytes()
    other_week_file.write_bytes(b"made up for the test: opening this file fails")

    overlapping_df = delivery(
        spark, [(T0, 1, 1), (T0, 2, 1), (T0 + WEEK, 1, 1)], delivered=T0 + 5
    )
    assert rows(store.merge(overlapping_df), "bid_time", "trader_id") == [
        (T0, trader(2)),
        (T0 + WEEK, trader(1)),
    ]
    assert rows(store.merge(overlapping_df)) == []

    other_week_file.write_bytes(original_bytes)
    assert rows(store.read(spark), "first_delivered") == [
        (T0,),
        (T0,),
        (T0 + 5,),
        (T0 + 5,),
    ]


def test_merge_lists_and_reads_bounded_number_of_paths(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(weekly_log, "MOST_PIECES_PER_WEEK", 3)
    store = BidStore(str(tmp_path))
    listed_paths = []
    original_matching = files.matching
    monkeypatch.setattr(
        files,
        "matching",
        lambda *args: listed_paths.extend(paths := original_matching(*args)) or paths,
    )
    n_listed, n_read = [], []
    for batch_id in range(14):
        listed_paths.clear()
        store.merge(delivery(spark, [(T0, 1, 0), (T0, 1, batch_id)]), batch_id)
        n_listed.append(len(listed_paths))
        n_read.append(len(store.read(spark, up_to=batch_id).inputFiles()))

    assert max(n_listed[7:]) <= max(n_listed[:7]) and max(n_read) == 3
    assert rows(store.read(spark), "vehicle_id") == [
        (vehicle(vehicle_num),) for vehicle_num in range(14)
    ]


@pytest.mark.parametrize(
    "crashing",
    [(WeeklyLog, "_read_pieces"), (files, "rename")],
    ids=["merge", "manifest"],
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, crashing
):
    monkeypatch.setattr(weekly_log, "MOST_PIECES_PER_WEEK", 1)
    log = WeeklyLog(str(tmp_path), "id bigint", "id")
    batches = [spark.range(n, 2 * WEEK, WEEK) for n in range(3)]
    log.append(batches[0], 0)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(*crashing, Mock(side_effect=KeyboardInterrupt))
        log.append(batches[1], 1)
    assert rows(log.read(spark)) == [(0,), (1,), (WEEK,), (WEEK + 1,)]

    for batch_id in (1, 1, 2):
        log.append(batches[batch_id], batch_id)
    assert rows(log.read(spark, weeks=[1])) == [(WEEK,), (WEEK + 1,), (WEEK + 2,)]
    assert rows(log.read(spark, up_to=0)) == [(0,), (WEEK,)]
    assert len(log.read(spark).inputFiles()) == 2


@pytest.mark.parametrize(
    "times",
    [
        [],
        [WEEK + 9, WEEK + 9, 4 * WEEK + 10, 7 * WEEK - 10, 10 * WEEK - 11],
        [None, -1, 2**40],
    ],
    ids=["empty", "borders", "null and implausible"],
)
def test_affected_weeks_of_stored_batch_match_source_dataframe(spark, tmp_path, times):
    log = WeeklyLog(str(tmp_path), "id bigint", "id")
    batch_df = create_df(spark, [(time,) for time in times], "id bigint")
    log.append(batch_df, 0)
    for lookback, lookahead in [(10, 0), (0, 10), (2 * WEEK, WEEK)]:
        expected = get_affected_weeks(batch_df, "id", lookback, lookahead)
        for candidate_weeks in (set(range(-2000, 17000)), {0, 4}, set()):
            assert (
                log.weeks_reached(spark, 0, candidate_weeks, lookback, lookahead)
                == expected & candidate_weeks
            )


def test_multi_file_snapshot_is_published_atomically(spark, history, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "1"})
    history.create(spark)
    snapshot_df = snapshots(spark, [(category, "[a]", T0) for category in "ABC"])
    visible_counts = []
    original_rename = files.rename

    def record_count_and_rename(*args):
        visible_counts.append(history.read(spark).count())
        if len(visible_counts) == 3:
            raise KeyboardInterrupt
        original_rename(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "rename", record_count_and_rename)
        with pytest.raises(KeyboardInterrupt):
            history.append(snapshot_df)
        history.append(snapshot_df)
    assert visible_counts == [0] * 6
    assert rows(history.in_force(spark), "category") == [("A",), ("B",), ("C",)]


@pytest.mark.parametrize(
    "folder", ["100% of the runs é", None], ids=["awkward name", "warehouse"]
)
def test_history_append_supports_special_character_and_default_locations(
    spark, history, tmp_path, folder
):
    history = replace(history, location=folder and str(tmp_path / folder))
    history.create(spark)
    history.append(snapshots(spark, [("Van", "[a]", T0)]))
    assert rows(history.in_force(spark), "category") == [("Van",)]


def test_incremental_ranking_recovers_stored_but_uncounted_delivery(spark, tmp_path):
    ranking = IncrementalRanking(str(tmp_path))
    ranking.add(delivery(spark, [(T0, 1, 1), (T0, 2, 1)]), 0)
    BidStore(str(tmp_path / "bids")).merge(delivery(spark, [(T0, 1, 2)]), 1)
    for _ in range(2):
        ranking.add(delivery(spark, [(T0, 1, 1), (T0, 1, 2), (T0, 1, 3)]), 2)

    ranked_df = ranking.top_traders(create_raw_traders(spark, {1: "Van", 2: "Van"}))
    assert rows(ranked_df) == [(trader(1), "Van", 3, 1, 2), (trader(2), "Van", 1, 2, 0)]


def test_removed_trader_is_marked_inserted_when_added_again(spark, tmp_path):
    dimension = TraderDimension(str(tmp_path))
    for categories in (
        {1: "Van", 2: "Van/Quad", 3: "Van"},
        {2: "Quad/Van/Van"},
        {1: "Estate", 2: "Van/Quad"},
    ):
        dimension.apply(create_raw_traders(spark, categories))
    assert rows(dimension.read(spark)) == [
        (trader(1), ["Estate"], True, "inserted"),
        (trader(2), ["Quad", "Van"], True, "unchanged"),
        (trader(3), ["Van"], False, "removed"),
    ]


def test_materialize_writes_under_scratch_root(spark):
    root = get_scratch_root(spark).removeprefix("file:")
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(path.startswith(f"file://{root}/") for path in paths)


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(1))
    second_df = checkpointer.advance(first_df.selectExpr("id + 1 AS id"))
    assert not any(files.exists(spark, path) for path in first_df.inputFiles())
    assert rows(second_df) == [(1,)]


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_root_on_cluster_requires_configured_checkpoint_dir():
    assert (
        get_scratch_root(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_cluster_session({}))


def test_scratch_history_drops_database_but_keeps_rows_readable(spark):
    with scratch_history(spark, snapshots(spark, [("Van", "[a]", T0)])) as history:
        history_df = history.read(spark)
    assert not spark.catalog.databaseExists(history.database)
    assert rows(history_df, "category", "category_top_traders") == [("Van", "[a]")]


def test_scratch_history_drops_database_on_failure(spark):
    with pytest.raises(EmptyHistoryError), scratch_history(spark) as history:
        history.require_snapshot(spark)
    assert not spark.catalog.databaseExists(history.database)


@pytest.mark.parametrize(
    "room", [0, 2, 5], ids=["no week sifted", "one week sifted", "both weeks sifted"]
)
def test_merge_deduplicates_with_and_without_broadcast_prefilter(
    spark, tmp_path, monkeypatch, room
):
    monkeypatch.setattr("bidroster.storage.bid_store._MOST_BROADCAST_HASHES", room)
    store = BidStore(str(tmp_path))
    existing_bids = [(T0, 1, 1), (T0 + WEEK, 1, 1), (T0 + WEEK, 2, 1)]
    store.merge(delivery(spark, [*existing_bids, (T0, 9, 1)]))
    inserted_df = store.merge(
        delivery(
            spark, [*existing_bids, (T0, 2, 1), (T0 + WEEK, 3, 1)], delivered=T0 + 5
        )
    )
    assert rows(inserted_df) == [
        (T0, trader(2), vehicle(1), T0 + 5),
        (T0 + WEEK, trader(3), vehicle(1), T0 + 5),
    ]
