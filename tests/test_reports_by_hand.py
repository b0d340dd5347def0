"""Check each exact report against hand-computed results on small inputs, covering both sides of every boundary."""

from datetime import date

import pytest

from bidroster.analytics import (
    audit,
    behaviour,
    evaluation,
    invitations,
    market,
    quality,
    rankings,
    reviews,
)
from bidroster.functions.times import DAY, WEEK
from bidroster.operators.bids import deduplicate_bids
from bidroster.operators.snapshots import compute_list_turnover
from bidroster.operators.traders import explode_specialisations
from bidroster.operators.vehicles import auctions
from bidroster.sources import schemas
from tests.support import (
    MICROS_PER_SECOND,
    T0,
    create_df,
    format_trader_list,
    messages,
    create_raw_bids,
    create_raw_traders,
    rows,
    snapshots,
    trader,
    vehicle,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
NEXT_MONDAY = date(2025, 3, 10)


def bids(spark, bid_rows):
    return deduplicate_bids(create_raw_bids(spark, bid_rows))


def create_auctions(spark, openings):
    """Create auctions from a mapping of vehicle number to (opening time in epoch seconds, category)."""
    return auctions(
        messages(
            spark,
            [
                (vehicle_num, time, vehicle_num, category)
                for vehicle_num, (time, category) in openings.items()
            ],
        )
    )


def specialised(spark, categories):
    return explode_specialisations(create_raw_traders(spark, categories))


def test_turnover_counts_retained_added_and_removed_traders(spark):
    current_df = snapshots(
        spark,
        [
            ("Van", format_trader_list(1, 2, 3, 4), T0),
            ("Gone", format_trader_list(1), T0),
        ],
    )
    proposed_df = snapshots(
        spark,
        [
            ("Van", format_trader_list(4, 3, 2, 5, 6), T0),
            ("New", format_trader_list(1), T0),
        ],
    )
    expected = [("Gone", 0, 0, 1, 1.0), ("New", 0, 1, 0, None), ("Van", 3, 2, 1, 0.25)]
    assert rows(compute_list_turnover(current_df, proposed_df)) == expected


def test_list_entry_is_stale_after_more_than_one_week_of_inactivity(spark):
    lists_df = snapshots(spark, [("Van", format_trader_list(1, 2, 3, 4, 5), T0)])
    traders_df = create_raw_traders(spark, {1: "Van", 2: "Van", 3: "Quad", 5: "Van"})
    bids_df = bids(
        spark, [(T0 - 604_800, 1, 1), (T0 - 604_801, 2, 1), (T0, 3, 1), (T0 + 1, 5, 1)]
    )
    assert rows(
        audit.find_stale_list_entries(lists_df, traders_df, bids_df, T0),
        "list_rank",
        "last_bid_time",
        "reason",
    ) == [
        (2, T0 - 604_801, "silent"),
        (3, T0, "left_category"),
        (4, None, "not_on_file"),
        (5, None, "silent"),
    ]


def test_daily_invitation_counts_start_at_first_run_and_reset_at_midnight(spark):
    lists_df = snapshots(
        spark,
        [("Van", format_trader_list(1, 2), T0), ("Quad", format_trader_list(1), T0)],
    )
    openings = {
        1: (T0 - 1, "Van"),
        2: (T0, "Van"),
        3: (T0, "Van"),
        4: (T0 + 86_399, "Quad"),
        5: (T0 + 86_400, "Quad"),
    }
    expected = [
        (trader(1), MONDAY, 3, 2),
        (trader(1), TUESDAY, 1, 1),
        (trader(2), MONDAY, 2, 1),
    ]
    assert (
        rows(
            invitations.count_daily_invitations(
                create_auctions(spark, openings), lists_df
            )
        )
        == expected
    )


def test_invitation_corrections_use_snapshot_as_of_correction_time(spark):
    lists_df = snapshots(
        spark,
        [
            ("Van", format_trader_list(1, 2), T0),
            ("Quad", format_trader_list(9), T0),
            ("Quad", format_trader_list(2, 3), T0 + 5),
        ],
    )
    corrected_rows = [(1, T0, 1, "Van"), (2, T0 + 5, 1, "Quad"), (3, T0 + 6, 1, None)]
    reverted_rows = [(4, T0, 2, "Van"), (5, T0 + 1, 2, "Quad"), (6, T0 + 2, 2, "Van")]
    assert rows(
        invitations.compute_invitation_corrections(
            messages(spark, corrected_rows + reverted_rows), lists_df
        )
    ) == [
        (vehicle(1), "Van", "Quad", trader(1), "withdraw"),
        (vehicle(1), "Van", "Quad", trader(3), "invite"),
    ]


def test_concentration_reports_effective_number_of_bidders(spark):
    entries_df = create_df(
        spark,
        [("Van", 3), ("Van", 1), ("Quad", 2), ("Quad", 2)],
        "category string, n_auctions bigint",
    )
    assert rows(market.compute_bidder_concentration(entries_df)) == [
        ("Quad", 2, 4, 0.5, 2.0),
        ("Van", 2, 4, 0.75, 1.6),
    ]


def test_retention_groups_by_auction_opening_week(spark):
    openings = {
        1: (T0, "Van"),
        2: (T0 + WEEK - 1, "Van"),
        3: (T0 + WEEK, "Van"),
        4: (T0 + 2 * WEEK, "Van"),
    }
    bids_df = bids(
        spark, [(0, 1, 1), (T0, 1, 2), (T0, 1, 4), (T0, 2, 2), (T0, 3, 3), (T0, 4, 99)]
    )
    expected = [(MONDAY, 0, 2, 1.0), (MONDAY, 2, 1, 0.5), (NEXT_MONDAY, 0, 1, 1.0)]
    assert rows(market.retention(create_auctions(spark, openings), bids_df)) == expected


def test_burst_requires_ten_bids_within_59_seconds(spark):
    start = T0 - 30
    first_nine_bids = [
        (start, trader_num, vehicle_num)
        for trader_num in (1, 2)
        for vehicle_num in range(9)
    ]
    result_df = behaviour.detect_bursts(
        bids(spark, [*first_nine_bids, (start + 59, 1, 9), (start + 60, 2, 9)])
    )
    assert rows(result_df) == [(trader(1), 10, 10, start + 59, 1)]


def test_session_splits_when_gap_exceeds_1800_seconds(spark):
    bids_df = bids(
        spark, [(T0 + 7, 1, 1), (T0 + 7, 1, 2), (T0 + 1807, 1, 1), (T0 + 3608, 1, 1)]
    )
    expected = [
        (trader(1), T0 + 7, T0 + 1807, 3, 2),
        (trader(1), T0 + 3608, T0 + 3608, 1, 1),
    ]
    assert rows(behaviour.sessionize_bids(bids_df)) == expected


def test_conversion_counts_bids_up_to_259200_seconds_after_opening(spark):
    lists_df = snapshots(spark, [("Van", format_trader_list(1, 2, 3), T0)])
    bid_rows = [
        (T0, 1, 1),
        (T0 + 50, 1, 1),
        (T0 + 10, 1, 2),
        (T0 + 259_200, 2, 1),
        (T0 + 259_201, 3, 1),
        (T0 - 1, 3, 2),
    ]
    result_df = invitations.compute_conversion(
        create_auctions(spark, {1: (T0, "Van"), 2: (T0, "Van")}),
        lists_df,
        bids(spark, bid_rows),
    )
    assert rows(result_df) == [
        ("Van", 1, 2, 2, 1.0, 5.0),
        ("Van", 2, 2, 1, 0.5, 259_200.0),
        ("Van", 3, 2, 0, 0.0, None),
    ]


def test_bidders_missing_from_active_list_are_reported_as_overlooked(spark):
    lists_df = snapshots(spark, [("Van", format_trader_list(1, 3), T0)])
    bids_df = bids(
        spark,
        [(T0, 1, 1), (T0, 1, 2), (T0, 2, 1), (T0, 2, 2), (T0 + 1, 2, 2), (T0, 3, 2)],
    )
    result_df = invitations.find_overlooked_traders(
        create_auctions(spark, {1: (T0 - 1, "Van"), 2: (T0, "Van")}), lists_df, bids_df
    )
    assert rows(result_df) == [("Van", trader(1), 2, 1, 2), ("Van", trader(2), 2, 2, 1)]


def test_delivery_quality_classifies_all_rows_and_flags_late_after_43200_seconds(spark):
    first_df = create_raw_bids(
        spark, [(T0 - 43_200, 1, 1), (T0 - 43_200, 1, 1), (T0 - 43_201, 1, 1)], T0
    )
    second_df = create_raw_bids(spark, [(T0 - 43_201, 1, 1), (T0, 2, 1)], T0 + 5)
    invalid_df = create_df(
        spark,
        [(None, None, None, T0 * MICROS_PER_SECOND)] * 2,
        schemas.DELIVERED_BIDS_SCHEMA,
    )
    expected = [(T0, 5, 2, 1, 0, 2, 1), (T0 + 5, 2, 0, 0, 1, 1, 0)]
    assert (
        rows(
            quality.compute_delivery_quality(
                first_df.union(second_df).union(invalid_df)
            )
        )
        == expected
    )


def test_reconciliation_reports_why_trader_is_unranked(spark):
    bids_df = create_raw_bids(spark, [(T0, 1, 1), (T0, 1, 1), (T0, 2, 1), (T0, 4, 1)])
    result_df = quality.reconcile_traders(
        bids_df, create_raw_traders(spark, {1: "Van/Quad", 2: "/", 3: "Van"})
    )
    expected = [
        (1, 2, "ranked"),
        (1, 0, "no_category"),
        (0, 1, "idle"),
        (1, 0, "unknown"),
    ]
    assert rows(result_df) == [
        (trader(trader_num), *row) for trader_num, row in enumerate(expected, 1)
    ]


def test_misspelt_category_maps_to_canonical_name(spark):
    categories_df = create_df(spark, [("Van",), ("Quad",)], schemas.CATEGORIES_SCHEMA)
    messages_df = messages(
        spark, [(1, T0, 1, "Van"), (2, T0, 1, "Van"), (3, T0, 2, "Boat")]
    )
    assert rows(
        quality.match_category_spellings(
            create_raw_traders(spark, {1: "Van/ van"}), messages_df, categories_df
        )
    ) == [
        (" van", 1, 0, False, "Van"),
        ("Boat", 0, 1, False, None),
        ("Quad", 0, 0, True, "Quad"),
        ("Van", 1, 2, True, "Van"),
    ]


def test_run_audit_reports_gaps_duplicates_and_unmatched_messages(spark):
    lists_df = snapshots(
        spark, [("Van", "[a]", T0), ("Van", "[a]", T0), ("Quad", "[a]", T0 + 9)]
    )
    message_rows = [
        (1, T0 - 1, 1, "Van"),
        (2, T0 + 8, 2, "Van"),
        (3, T0 + 8, 3, "Quad"),
        (4, T0 + 9, 4, "Quad"),
    ]
    expected = [(T0, 1, True, None, 2, 1), (T0 + 9, 1, False, 9, 1, 0)]
    assert rows(audit.audit_runs(lists_df, messages(spark, message_rows))) == expected


def test_rank_changes_exclude_unchanged_ranks(spark):
    lists_df = snapshots(
        spark, [("Van", "[a, b, c, d]", T0), ("Van", "[a, c, b, e]", T0 + 1)]
    )
    expected = [
        ("b", 2, 3, "down"),
        ("c", 3, 2, "up"),
        ("d", 4, None, "left"),
        ("e", None, 4, "entered"),
    ]
    assert rows(audit.compute_rank_changes(lists_df)) == [
        (T0 + 1, "Van", *row) for row in expected
    ]


class TestOneSmallMarket:
    """Trader 1 declares Van and has the most bids, mainly on a quad. Trader 2 declares both but bids only on vans."""

    @pytest.fixture(autouse=True)
    def tables(self, spark):
        first_week_bids = [
            (T0, 1, 1),
            (T0 + 1, 2, 1),
            (T0 + 2, 2, 1),
            (T0, 1, 2),
            (T0 + 1, 1, 2),
            (T0 + 2, 1, 2),
        ]
        self.raw = create_raw_bids(
            spark, [*first_week_bids, (T0 + WEEK, 2, 3), (T0 + WEEK, 3, 3)]
        )
        self.traders = create_raw_traders(spark, {1: "Van", 2: "Van/Quad"})
        self.auctions = create_auctions(
            spark,
            {
                1: (T0, "Van"),
                2: (T0, "Quad"),
                3: (T0 + WEEK, "Van"),
                4: (T0 + WEEK, "Van"),
            },
        )
        self.bids, self.specialised = deduplicate_bids(
            self.raw
        ), explode_specialisations(self.traders)

    def test_auction_summary(self):
        assert rows(market.summarise_auctions(self.auctions, self.bids)) == [
            (vehicle(1), "Van", T0, 3, 2, T0, T0 + 2, trader(2)),
            (vehicle(2), "Quad", T0, 3, 1, T0, T0 + 2, trader(1)),
            (vehicle(3), "Van", T0 + WEEK, 2, 2, T0 + WEEK, T0 + WEEK, trader(3)),
            (vehicle(4), "Van", T0 + WEEK, 0, 0, None, None, None),
        ]

    def test_supply_and_demand(self):
        assert rows(market.compute_supply_and_demand(self.auctions, self.bids)) == [
            ("category", "Quad", None, 1, 0, 3, 1),
            ("category", "Van", None, 3, 1, 5, 3),
            ("category_week", "Quad", MONDAY, 1, 0, 3, 1),
            ("category_week", "Van", MONDAY, 1, 0, 3, 2),
            ("category_week", "Van", NEXT_MONDAY, 2, 1, 2, 2),
            ("total", None, None, 4, 1, 8, 3),
            ("week", None, MONDAY, 2, 0, 6, 2),
            ("week", None, NEXT_MONDAY, 2, 1, 2, 2),
        ]

    def test_coverage(self):
        assert rows(
            evaluation.compute_list_coverage(
                self.raw, self.traders, self.auctions, [1, 2]
            )
        ) == [
            ("Quad", 1, 1, 0, 0.0),
            ("Quad", 2, 1, 0, 0.0),
            ("Van", 1, 4, 1, 0.25),
            ("Van", 2, 4, 3, 0.75),
        ]

    def test_backtest(self):
        result_df = evaluation.backtest(
            self.raw, self.traders, self.auctions, cut=T0 + WEEK, list_size=1
        )
        assert rows(result_df) == [
            ("all_bids", "Van", 2, 2, 2, 0, 0.0, 0.0),
            ("own_category", "Van", 2, 2, 2, 1, 0.5, 0.5),
        ]

    def test_specialisation_fit(self):
        assert rows(
            evaluation.compute_specialisation_fit(self.raw, self.traders, self.auctions)
        ) == [
            (trader(1), "Quad", False, 1, 0.5),
            (trader(1), "Van", True, 1, 0.5),
            (trader(2), "Quad", True, 0, 0.0),
            (trader(2), "Van", True, 2, 1.0),
            (trader(3), "Van", False, 1, 1.0),
        ]

    def test_ranking_by_own_category(self):
        result_df = rankings.rank_by_own_category(
            self.bids, self.specialised, self.auctions
        )
        assert rows(result_df) == [(trader(1), "Van", 1, 2), (trader(2), "Van", 3, 1)]

    def test_ranking_by_closing_bids(self):
        result_df = rankings.rank_by_closing_bids(self.bids, self.specialised)
        assert rows(result_df) == [
            (trader(1), "Van", 1, 2, 2),
            (trader(2), "Quad", 1, 2, 1),
            (trader(2), "Van", 1, 2, 1),
        ]


def test_recency_weight_halves_every_full_week(spark):
    bid_ages = {1: 0, 2: WEEK - 1, 3: WEEK, 4: 20 * WEEK, 5: -1}
    bids_df = bids(
        spark, [(T0 - age, trader_num, 1) for trader_num, age in bid_ages.items()]
    )
    result_df = rankings.rank_by_recency(
        bids_df, specialised(spark, dict.fromkeys(bid_ages, "Van")), as_of=T0
    )
    assert [row[2:] for row in rows(result_df)] == [
        (256, 2),
        (256, 1),
        (128, 3),
        (1, 4),
    ]


def test_rolling_ranking_excludes_bids_outside_seven_day_window(spark):
    bids_df = bids(
        spark, [(T0 - 6 * DAY - 1, 1, 1), (T0 - 6 * DAY, 1, 1), (T0, 1, 1), (T0, 2, 1)]
    )
    assert rows(
        rankings.rolling(
            bids_df, specialised(spark, {1: "Van", 2: "Van"}), T0, T0 + DAY
        )
    ) == [
        (MONDAY, trader(1), "Van", 2, 1, None),
        (MONDAY, trader(2), "Van", 1, 2, None),
        (TUESDAY, trader(1), "Van", 1, 2, 1),
        (TUESDAY, trader(2), "Van", 1, 1, 2),
    ]


def test_rank_with_ties_flags_traders_excluded_only_by_tie_break(spark):
    scores = [
        (trader_id, "Van", score)
        for trader_id, score in zip("abcd", (9, 5, 5, 4), strict=True)
    ]
    result_df = rankings.rank_with_ties(
        create_df(
            spark, scores, "trader_id string, category string, category_value bigint"
        ),
        2,
    )
    assert [row[2:] for row in rows(result_df)] == [
        (9, 1, 1, 1, True),
        (5, 3, 2, 2, False),
        (5, 2, 2, 2, True),
    ]


def test_latest_conclusive_verdict_excludes_offender_and_queues_ring_members(spark):
    review_rows = [
        (1, "a", 5, "Sham"),
        (2, "a", 4, "cleared"),
        (3, "a", 6, "undecided"),
        (4, "b", 5, "scripted"),
    ]
    review_rows += [(5, "b", 5, "cleared"), (6, "c", 5, None)]
    verdicts_df = reviews.get_latest_verdicts(
        create_df(spark, review_rows, schemas.REVIEWS_SCHEMA)
    )
    scores = [
        (trader_id, "Van", score)
        for trader_id, score in zip("abcd", (9, 8, 7, 6), strict=True)
    ]
    scores = create_df(
        spark, scores, "trader_id string, category string, category_value bigint"
    )
    rings = [
        *((trader_id, "a", 3) for trader_id in "abc"),
        *((trader_id, "d", 2) for trader_id in "de"),
    ]
    rings = create_df(
        spark, rings, "trader_id string, ring_id string, ring_size bigint"
    )

    assert rows(reviews.rank_without_offenders(scores, verdicts_df, 2)) == [
        ("b", "Van", 8, True, 1),
        ("c", "Van", 7, False, 2),
    ]
    assert rows(reviews.build_review_queue(rings, verdicts_df)) == [
        ("c", "a", 3, 1, 0.5)
    ]
