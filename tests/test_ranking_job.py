"""End-to-end tests of the ranking job, from input files to the history table. The malformed lines are synthetic."""

import os
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from bidroster.functions.times import HOUR
from bidroster.jobs.backfill import backfill
from bidroster.jobs.ranking import (
    ExcessiveTurnoverError,
    RankingSettings,
    prepare_bids,
    prepare_traders,
    rank_files,
    run_ranking,
    stage_ranking,
)
from bidroster.operators.ranking import full_ranking, top_traders
from bidroster.operators.snapshots import run_epoch_seconds
from bidroster.storage.history import EmptyHistoryError, SnapshotHistory
from tests.support import (
    T0,
    make_bid_line,
    format_trader_list,
    create_raw_bids,
    create_raw_traders,
    rows,
    write_text_file,
    trader,
    make_trader_line,
)

BID_LINES = [
    make_bid_line(T0, 1, 10),
    make_bid_line(T0 + 5, 1, 11),
    make_bid_line(T0 + 9, 2, 10),
    make_bid_line(T0 + 9, 3, 12),
]
TRADER_LINES = [
    make_trader_line(1, "Van"),
    make_trader_line(2, "Van/Estate"),
    make_trader_line(3, "Estate"),
    make_trader_line(4, "Quad"),
]
EXPECTED_RANKING = [
    (trader(1), "Van", 2, 1),
    (trader(2), "Estate", 1, 2),
    (trader(2), "Van", 1, 2),
    (trader(3), "Estate", 1, 1),
]
EXPECTED_LISTS = [
    ("Estate", format_trader_list(3, 2)),
    ("Van", format_trader_list(1, 2)),
]

MALFORMED_BID_LINES = [
    BID_LINES[0].replace("bidding_timestamp", "bidding_time"),
    BID_LINES[0].replace(f'"{T0}"', "null"),
    BID_LINES[0].replace("trader_id", "dealer_id"),
    BID_LINES[0].replace("vehicle_id", "lot"),
    BID_LINES[0][:-1],
    "-- end of export --",
]
MALFORMED_TRADER_LINES = [
    TRADER_LINES[0].replace(f'"{trader(1)}"', ""),
    TRADER_LINES[0].replace("specialised_categories", "categories"),
    TRADER_LINES[0].replace("trader_id", "dealer_id"),
    "-- end of export --",
]


@pytest.fixture
def settings_for(tmp_path_factory, history):
    def build_settings(bids=BID_LINES, traders=TRADER_LINES, **overrides):
        input_dir = tmp_path_factory.mktemp("files")
        paths = write_text_file(input_dir / "bids.json", bids), write_text_file(
            input_dir / "traders.json", traders
        )
        return RankingSettings(*paths, history=history, **overrides)

    return build_settings


def stored(spark, history):
    return rows(
        history.read(spark), run_epoch_seconds(), "category", "category_top_traders"
    )


def with_run_time(run_time, lists):
    return [(run_time, *row) for row in lists]


@pytest.mark.parametrize(
    ("bids", "traders"),
    [
        (BID_LINES, TRADER_LINES),
        (BID_LINES * 3, TRADER_LINES * 2),
        (
            MALFORMED_BID_LINES + BID_LINES[::-1],
            MALFORMED_TRADER_LINES + TRADER_LINES[::-1],
        ),
    ],
    ids=["sound", "repeated", "among broken lines"],
)
def test_files_are_prepared_and_ranked(spark, settings_for, bids, traders):
    settings = settings_for(bids, traders)
    assert rows(prepare_bids(spark, settings.bids_path)) == [
        (trader(trader_num), 1) for trader_num in (1, 1, 2, 3)
    ]
    assert prepare_traders(spark, settings.traders_path).count() == 5
    assert rows(rank_files(spark, settings)) == EXPECTED_RANKING


def test_malformed_files_produce_no_rows(spark, settings_for):
    bad_bids_settings = settings_for(bids=MALFORMED_BID_LINES)
    bad_traders_settings = settings_for(traders=MALFORMED_TRADER_LINES)
    assert (
        rows(prepare_bids(spark, bad_bids_settings.bids_path))
        == rows(rank_files(spark, bad_bids_settings))
        == []
    )
    assert (
        rows(prepare_traders(spark, bad_traders_settings.traders_path))
        == rows(rank_files(spark, bad_traders_settings))
        == []
    )


@pytest.mark.parametrize(
    ("list_size", "listed"),
    [(-1, []), (0, []), (3, [0, 5, 4]), (5000, [0, 5, 4, 3, 2, 1])],
)
def test_ties_at_cutoff_are_broken_by_descending_trader_id(spark, list_size, listed):
    bids_df = create_raw_bids(
        spark,
        [(T0, 0, 2), (T0, 99, 1), *((T0, trader_num, 1) for trader_num in range(6))],
    )
    ranked_df = top_traders(
        bids_df, create_raw_traders(spark, dict.fromkeys(range(9), "Van")), list_size
    )
    assert rows(ranked_df, "trader_rank", "trader_id") == list(
        enumerate(map(trader, listed), 1)
    )


def test_full_ranking_has_no_gaps_across_partitions(spark, like_a_cluster):
    bids_df = create_raw_bids(
        spark,
        [
            (T0, trader_num, vehicle_num)
            for trader_num in range(90)
            for vehicle_num in range(1 + trader_num % 2)
        ],
    )
    ranked_df = full_ranking(
        bids_df, create_raw_traders(spark, dict.fromkeys(range(90), "Van"))
    )
    expected_order = [*range(89, 0, -2), *range(88, -1, -2)]
    assert rows(ranked_df, "trader_rank", "trader_id") == list(
        enumerate(map(trader, expected_order), 1)
    )


def test_first_run_creates_orc_tables_and_uses_current_timestamp(
    spark, settings_for, history
):
    start_time = int(time.time())
    run_time = run_ranking(spark, settings_for())

    assert start_time <= run_time <= time.time()
    assert stored(spark, history) == with_run_time(run_time, EXPECTED_LISTS)
    orc_tables = {path.parent.name for path in Path(history.location).rglob("*.orc")}
    assert orc_tables == {"ranked_traders", "ranked_traders_tmp"}


def test_relative_location_resolves_against_working_directory(
    spark, settings_for, history
):
    relative_history = replace(history, location=os.path.relpath(history.location))
    run_ranking(spark, replace(settings_for(), history=relative_history), T0)
    assert list(Path(history.location, history.table).glob("*.orc"))


def test_later_run_overwrites_staging_and_appends_to_history(
    spark, settings_for, history
):
    run_ranking(spark, settings_for(), T0)
    run_ranking(spark, settings_for(traders=[make_trader_line(2, "Van")]), T0 + 1)

    latest_lists = [("Van", format_trader_list(2))]
    assert (
        rows(history.staged(spark))
        == rows(history.in_force(spark), "category", "category_top_traders")
        == latest_lists
    )
    assert stored(spark, history) == with_run_time(T0, EXPECTED_LISTS) + with_run_time(
        T0 + 1, latest_lists
    )


def test_interrupted_run_resumes_from_staging_and_publishes_once(
    spark, settings_for, history
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SnapshotHistory, "append", raise_interrupt)
        run_ranking(spark, settings_for(), T0)
    with pytest.raises(EmptyHistoryError):
        history.in_force(spark)

    bad_input_settings = settings_for([make_bid_line("2025-03-03", 1, 1)], strict=True)
    run_ranking(spark, bad_input_settings, T0)
    run_ranking(spark, bad_input_settings, T0)
    assert stored(spark, history) == with_run_time(T0, EXPECTED_LISTS)


def test_resumed_run_does_not_publish_lists_staged_by_another_run(
    spark, settings_for, history
):
    stage_ranking(rank_files(spark, settings_for()), history, T0)
    stage_ranking(rank_files(spark, settings_for(list_size=1)), history, T0 + 1)
    run_ranking(spark, settings_for(), T0)
    assert stored(spark, history) == with_run_time(T0, EXPECTED_LISTS)


def test_strict_run_fails_on_invalid_timestamp_and_publishes_nothing(
    spark, settings_for, history
):
    with pytest.raises(PySparkException, match="is not an integer"):
        run_ranking(
            spark,
            settings_for([*BID_LINES, make_bid_line("2025-03-03", 1, 1)], strict=True),
            T0,
        )
    assert stored(spark, history) == []


def test_run_exceeding_max_turnover_is_not_published(spark, settings_for, history):
    run_ranking(spark, settings_for(max_turnover=0), T0)
    truncated_settings = settings_for(traders=TRADER_LINES[:1], max_turnover=0.5)
    with pytest.raises(ExcessiveTurnoverError, match="3 of 4 places"):
        run_ranking(spark, truncated_settings, T0 + 1)
    assert stored(spark, history) == with_run_time(T0, EXPECTED_LISTS)

    run_ranking(spark, replace(truncated_settings, max_turnover=0.75), T0 + 1)
    assert stored(spark, history) == with_run_time(T0, EXPECTED_LISTS) + [
        (T0 + 1, "Van", format_trader_list(1))
    ]


def test_backfill_adds_only_missing_runs_using_bids_delivered_by_run_time(
    spark, history
):
    runs = [T0 + step * 12 * HOUR for step in range(4)]
    late_bids_df = create_raw_bids(
        spark, [(T0, 2, 1), (T0, 2, 2)], delivered=runs[1] + 1
    )
    bids_df = create_raw_bids(spark, [(T0, 1, 1)]).union(late_bids_df)
    traders_df = create_raw_traders(spark, {1: "Van", 2: "Van"})

    assert backfill(bids_df, traders_df, history, runs[1], runs[2]) == 2
    assert backfill(bids_df, traders_df, history, runs[0], runs[3]) == 2
    assert backfill(bids_df, traders_df, history, runs[0], runs[3]) == 0
    expected_lists = [
        format_trader_list(1),
        format_trader_list(1),
        format_trader_list(2, 1),
        format_trader_list(2, 1),
    ]
    assert stored(spark, history) == [
        (run, "Van", trader_list)
        for run, trader_list in zip(runs, expected_lists, strict=True)
    ]


@pytest.mark.parametrize(
    ("wrong", "complaint"),
    [
        ({"bids_path": None, "traders_path": " "}, "bids_path, traders_path"),
        ({"list_size": "20"}, "list_size"),
        ({"list_size": True}, "list_size"),
        ({"max_turnover": 30}, "max_turnover"),
    ],
)
def test_invalid_settings_raise_error_naming_the_field(wrong, complaint):
    with pytest.raises(ValueError, match=complaint):
        RankingSettings(
            **{"bids_path": "bids.json", "traders_path": "traders.json"} | wrong
        )


def test_table_name_validation_rejects_sql_injection():
    with pytest.raises(ValueError, match="only letters"):
        SnapshotHistory(table="lists; SELECT 1")
