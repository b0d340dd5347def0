"""Check operators that split large groups across tasks against plain Python reference implementations."""

import random
from collections import Counter
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from bidroster.analytics.networks import build_outbid_edges
from bidroster.functions.ids import pack_ids, unpack_ids
from bidroster.functions.times import DAY
from bidroster.operators import graph, overlap
from bidroster.operators.ordering import add_row_number, add_lag_column
from bidroster.operators.snapshots import run_epoch_seconds, join_run_as_of
from tests.support import T0, create_df, messages, rows, snapshots, trader, vehicle

pytestmark = pytest.mark.usefixtures("like_a_cluster")

# One hot key spans several of the eight partitions, while many small groups share a partition.
GROUPED_ROWS = sorted(
    [("hot", value) for value in range(300)]
    + [(f"{n % 40:x}", n) for n in range(100)]
    + [("z", 0)]
)


def create_shuffled_groups(spark):
    return create_df(
        spark,
        random.Random(0).sample(GROUPED_ROWS, len(GROUPED_ROWS)),
        "name string, value int",
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    groups = groupby(GROUPED_ROWS, key=lambda row: row[0])
    expected = [
        (*row, row_number)
        for _, group in groups
        for row_number, row in enumerate(group, 1)
    ]
    assert (
        rows(
            add_row_number(create_shuffled_groups(spark), ["name"], ["value"], "number")
        )
        == expected
    )


def test_lag_crosses_partitions_but_not_groups(spark):
    adjacent_rows = pairwise([(None, None), *GROUPED_ROWS])
    expected = [
        (*row, prev[1] if prev[0] == row[0] else None) for prev, row in adjacent_rows
    ]
    assert (
        rows(
            add_lag_column(
                create_shuffled_groups(spark), ["name"], ["value"], "value", "previous"
            )
        )
        == expected
    )


def test_as_of_join_matches_latest_run_at_or_before_message(spark):
    runs = [T0 - 800 * DAY, T0, T0 + 60, T0 + DAY, T0 + 5 * DAY + 7]
    times = sorted(
        {run + offset for run in runs for offset in (-1, 0, 1, DAY // 2, 3 * DAY)}
    )
    history_df = snapshots(spark, [("Van", "[]", run) for run in runs + runs[:2]])
    events_df = messages(spark, [(time, time, 0, "Van") for time in times])
    expected = [
        (time, max((run for run in runs if run <= time), default=None))
        for time in times
    ]
    assert (
        rows(
            join_run_as_of(events_df, history_df, "left"),
            "message_id",
            run_epoch_seconds(),
        )
        == expected
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [*pairwise(chain), *((150, leaf) for leaf in range(100, 150)), (200, 200)]
    components_df = graph.connected_components(create_df(spark, edges, "a int, b int"))
    expected = [
        (node, node // 100 * 100) for node in [*range(40), *range(100, 151), 200]
    ]
    assert rows(components_df, "node", "component") == expected


def test_page_rank_handles_salted_hub_and_dangling_nodes(spark, monkeypatch):
    monkeypatch.setattr(graph, "_EDGES_PER_LANE", 4)
    n_nodes, iterations = 20, 3
    weights = np.random.default_rng(2).integers(-12, 4, (n_nodes, n_nodes)).clip(0)
    weights[0], weights[15:], weights[:, 19] = 2, 0, 0
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    expected = np.full(n_nodes, 1 / n_nodes)
    for _ in range(iterations):
        expected = 0.15 / n_nodes + 0.85 * expected @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )

    edges = [
        (source, target, int(weight))
        for (source, target), weight in np.ndenumerate(weights)
        if weight
    ]
    edges = create_df(spark, edges, "source bigint, target bigint, weight bigint")
    scores = rows(graph.page_rank(spark.range(n_nodes).toDF("node"), edges, iterations))
    assert [score for _, score in scores] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(2, 0.0), (3, 0.0), (5, 0.25), (2, 0.5), (2, 0.1)]
)
def test_overlapping_pairs_match_brute_force(
    spark, monkeypatch, min_shared, min_jaccard
):
    monkeypatch.setattr(overlap, "_TILE_WIDTH", 16)
    rng = random.Random(3)
    popularity = [1 / (1 + vehicle_num) for vehicle_num in range(60)]
    sets = {
        f"{trader_num:02}": set(
            rng.choices(range(60), popularity, k=rng.randrange(1, 40))
        )
        for trader_num in range(80)
    }
    sets["twin"] = sets["07"]
    all_pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    expected = [
        pair for pair in all_pairs if pair[2] >= min_shared and pair[3] >= min_jaccard
    ]

    entries = [
        (trader_id, str(vehicle_num))
        for trader_id, vehicles in sets.items()
        for vehicle_num in vehicles
    ]
    entries = create_df(spark, entries, "trader_id string, vehicle_id string")
    assert (
        expected
        and rows(overlap.find_overlapping_pairs(entries, min_shared, min_jaccard))
        == expected
    )


@pytest.mark.parametrize(
    ("n_own", "min_shared", "min_jaccard"), [(40, 5, 0.25), (10, 5, 0.25), (15, 2, 0.5)]
)
def test_vehicles_shared_by_all_traders_generate_no_candidate_pairs(
    spark, monkeypatch, n_own, min_shared, min_jaccard
):
    captured, original = [], overlap._candidates
    monkeypatch.setattr(
        overlap,
        "_candidates",
        lambda *args: captured.append(original(*args)) or captured[-1],
    )
    # Each trader shares its remaining vehicles with one partner, so 600 traders yield 300 of 179,700 possible pairs.
    vehicle_expr = f"if(id % {5 + n_own} < 5, id % {5 + n_own}, id % {5 + n_own} + 100 * (id div {2 * (5 + n_own)}))"
    entries_df = spark.range(600 * (5 + n_own)).selectExpr(
        f"id div {5 + n_own} AS trader_id", f"{vehicle_expr} AS vehicle_id"
    )
    pairs_df = overlap.find_overlapping_pairs(entries_df, min_shared, min_jaccard)
    assert rows(pairs_df) == [
        (trader_id, trader_id + 1, 5 + n_own, 1.0) for trader_id in range(0, 600, 2)
    ]
    assert captured[0].count() == 300


def test_id_packing_round_trips_without_collisions(spark):
    # Synthetic ids: one valid UUID and deliberately malformed variants.
    valid_id = "0a1b2c3d-00ff-4e5f-8a9b-c0d1e2f3a4b5"
    malformed_ids = [
        valid_id.upper(),
        f"{valid_id}\n",
        valid_id.replace("-", ""),
        valid_id.replace("-", "‐"),
        valid_id[:16],
    ]
    raw_ids = [valid_id, *malformed_ids, "", "\0" * 16, "\0" * 17, None]
    ids_df = create_df(spark, list(enumerate(raw_ids)), "number int, trader_id string")
    packed_ids = [value for _, value in rows(pack_ids(pack_ids(ids_df)))]
    assert len(packed_ids[0]) == 16 and len(set(packed_ids)) == len(raw_ids)
    assert rows(unpack_ids(pack_ids(ids_df))) == list(enumerate(raw_ids))


def test_outbid_counts_are_correct_for_skewed_and_regular_vehicles(spark, monkeypatch):
    monkeypatch.setattr("bidroster.operators.ordering._MOST_ROWS_PER_BUCKET", 50)
    # Synthetic ids. The last one would sort before the others once packed.
    rng = random.Random(4)
    bidders = [trader(1), trader(2), trader(3), "Z" * 36]
    bids = [
        (vehicle(max(i % 40, 20)), rng.randrange(9), rng.choice(bidders))
        for i in range(400)
    ]
    expected = Counter(
        (a[2], b[2])
        for a, b in pairwise(sorted(set(bids)))
        if a[0] == b[0] and a[2] != b[2]
    )
    edges_df = build_outbid_edges(
        create_df(spark, bids, "vehicle_id string, bid_time bigint, trader_id string")
    )
    assert rows(edges_df) == sorted(
        (*edge, weight) for edge, weight in expected.items()
    )
