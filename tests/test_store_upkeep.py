"""Compaction and erasure update a store atomically and never delete files written by another run."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from bidroster.functions.times import DAY, WEEK
from bidroster.jobs.compaction import DeliveryStore
from bidroster.jobs.erasure import STORES, TraderStores, find_departed_traders
from bidroster.sources.schemas import DELIVERED_BIDS_SCHEMA
from tests.support import (
    MICROS_PER_SECOND,
    T0,
    create_df,
    format_trader_list,
    create_raw_bids,
    create_raw_traders,
    rows,
    snapshots,
    trader,
    vehicle,
)


def list_data_files(directory):
    return {
        path for path in directory.rglob("*") if path.suffix in (".parquet", ".orc")
    }


def ids(spark, *trader_ids):
    return create_df(
        spark, [(trader_id,) for trader_id in trader_ids], "trader_id string"
    )


def stop(changes):
    raise InterruptedError


@pytest.fixture
def deliveries(spark, tmp_path):
    """Return a store with two compacted week partitions and two later deliveries for the second week only."""
    store = DeliveryStore(spark, str(tmp_path))
    store.add(
        create_raw_bids(
            spark,
            [(T0 + WEEK - 1, 1, 1), (T0 + WEEK, 1, 2), (T0 + WEEK, 1, 2)],
            T0 + 8 * DAY,
        )
    )
    store.compact()
    store.add(create_raw_bids(spark, [(T0 + WEEK, 1, 2)], T0 + 9 * DAY))
    store.add(create_raw_bids(spark, [(T0 + WEEK, 2, 2)], T0 + 10 * DAY))
    return store


STORED_BIDS = [
    (T0 + WEEK - 1, trader(1), vehicle(1), date(2025, 3, 3), T0 + 8 * DAY, 1),
    (T0 + WEEK, trader(1), vehicle(2), date(2025, 3, 10), T0 + 8 * DAY, 3),
    (T0 + WEEK, trader(2), vehicle(2), date(2025, 3, 10), T0 + 10 * DAY, 1),
]


def test_reads_are_consistent_at_every_compaction_step(spark, tmp_path, deliveries):
    for step in (
        deliveries.write_weeks,
        deliveries.compact,
        deliveries.remove_replaced,
        deliveries.compact,
    ):
        step()
        assert rows(DeliveryStore(spark, str(tmp_path)).read()) == STORED_BIDS


def test_compaction_leaves_one_file_per_small_partition_and_skips_unchanged_partition(
    tmp_path, deliveries
):
    unchanged_files = {
        path
        for path in list_data_files(tmp_path)
        if path.parent.name == "week=2025-03-03"
    }
    deliveries.write_weeks()
    deliveries.compact()
    assert deliveries.remove_replaced() == []
    assert sorted(path.parent.name for path in list_data_files(tmp_path)) == [
        "week=2025-03-03",
        "week=2025-03-10",
    ]
    assert unchanged_files and unchanged_files < list_data_files(tmp_path)


def test_redelivery_after_compaction_is_idempotent(spark, deliveries):
    deliveries.add(create_raw_bids(spark, [(T0 + WEEK - 1, 1, 1)], T0 + 8 * DAY))
    assert rows(deliveries.read()) == STORED_BIDS


def test_partitions_from_previous_run_are_reported_but_not_deleted(
    spark, tmp_path, deliveries
):
    deliveries.remove_replaced()
    previous_files = list_data_files(tmp_path)
    next_run_store = DeliveryStore(spark, str(tmp_path))
    next_run_store.compact()
    reported_partitions = {
        path.rpartition("/")[2] for path in next_run_store.remove_replaced()
    }
    assert reported_partitions == {
        "week=2025-03-10",
        f"delivery={T0 + 9 * DAY}",
        f"delivery={T0 + 10 * DAY}",
    }
    assert previous_files < list_data_files(tmp_path)


def test_compaction_handles_empty_store(spark, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    store.add(create_raw_bids(spark, []))
    store.compact()
    assert store.remove_replaced() == rows(store.read()) == []


def test_compaction_drops_nulls_and_deduplicates_bids_with_unusual_ids_and_timestamps(
    spark, tmp_path
):
    # All of these records, including the invalid ones, are synthetic.
    edge_case_bids = [
        ("-999999999", trader(1), "é" * 36),
        ("9999999999", "X" * 36, vehicle(1)),
    ]
    invalid_bids = [
        (None, trader(1), vehicle(1)),
        (str(T0), None, vehicle(1)),
        (str(T0), trader(1), None),
        ("", "", ""),
    ]
    store = DeliveryStore(spark, str(tmp_path))
    for delivery_time in (T0 + DAY, T0):
        store.add(
            create_df(
                spark,
                [
                    (*bid, delivery_time * MICROS_PER_SECOND)
                    for bid in edge_case_bids * 2 + invalid_bids
                ],
                DELIVERED_BIDS_SCHEMA,
            )
        )
        store.compact()
    assert rows(store.read()) == [
        (-999_999_999, trader(1), "é" * 36, date(1938, 4, 18), T0, 4),
        (9_999_999_999, "X" * 36, vehicle(1), date(2286, 11, 15), T0, 4),
    ]


@pytest.mark.parametrize("varying", range(3), ids=["time", "trader", "vehicle"])
def test_large_partition_is_split_evenly_when_only_one_column_varies(
    spark, tmp_path, monkeypatch, varying
):
    monkeypatch.setattr("bidroster.jobs.compaction._MOST_ROWS_PER_TASK", 300)
    bids = [
        tuple(T0 + offset * (column_index == varying) for column_index in range(3))
        for offset in range(2990)
    ]
    store = DeliveryStore(spark, str(tmp_path))
    for delivery_time, batch in enumerate([bids, bids[:10]], T0):
        store.add(create_raw_bids(spark, batch, delivery_time))
        store.compact()
    store.remove_replaced()
    row_counts = [pq.read_metadata(path).num_rows for path in list_data_files(tmp_path)]
    assert len(row_counts) == 10 and max(row_counts) < 360
    assert rows(store.read(), "n_copies") == [(1,)] * 2980 + [(2,)] * 10


@pytest.fixture
def stores(spark, tmp_path):
    trader_stores = TraderStores(spark, str(tmp_path))
    rankings = [
        ("Van", format_trader_list(3, 1, 2, 1), T0),
        ("Quad", format_trader_list(1), T0),
        ("Quad", format_trader_list(1), T0),
        ("Bus", "x", T0),
    ]
    bids_df = create_raw_bids(spark, [(T0, 1, 1), (T0, 1, 1), (T0, 2, 1)])
    trader_stores.fill(
        bids_df, create_raw_traders(spark, {2: "Van"}), snapshots(spark, rankings)
    )
    return trader_stores


def test_erasure_deletes_rows_ranking_entries_and_replaced_files(
    spark, tmp_path, stores
):
    old_files = list_data_files(tmp_path)
    audit_df = stores.erase(ids(spark, trader(1), trader(1), "X", None))
    assert stores.remove_replaced() == []
    assert rows(audit_df) == [
        ("bids", trader(1), 2, 0),
        ("bids", trader(2), 1, 1),
        ("ranked_traders", trader(1), 4, 0),
        ("ranked_traders", trader(2), 1, 1),
        ("ranked_traders", trader(3), 1, 1),
        ("ranked_traders", "x", 1, 1),
        ("traders", trader(2), 1, 1),
    ]
    rankings = rows(stores.read("ranked_traders"), "category", "category_top_traders")
    assert rankings == [
        ("Bus", "x"),
        ("Quad", "[]"),
        ("Quad", "[]"),
        ("Van", format_trader_list(3, 2)),
    ]
    assert {path.parent.name for path in old_files & list_data_files(tmp_path)} == {
        "traders"
    }

    new_files = list_data_files(tmp_path)
    stores.erase(ids(spark, trader(1)))
    assert list_data_files(tmp_path) == new_files


def test_erasure_interrupted_before_commit_leaves_stores_unchanged(
    spark, stores, monkeypatch
):
    rows_before = [rows(stores.read(store)) for store in STORES]
    monkeypatch.setattr(stores, "commit", stop)
    with pytest.raises(InterruptedError):
        stores.erase(ids(spark, trader(2)))
    assert [rows(stores.read(store)) for store in STORES] == rows_before


def test_departed_traders_are_valid_ids_missing_from_next_file(spark):
    known_ids_df = ids(spark, trader(1), trader(1), trader(2), "a" * 36, "short", None)
    assert rows(
        find_departed_traders(known_ids_df, ids(spark, trader(2), "A" * 36, None))
    ) == [(trader(1),), ("a" * 36,)]
