"""Check that approximate plans match exact results within their documented error bounds."""

import math
import random
from itertools import combinations

from bidroster.analytics.estimates import estimate_top_traders, find_heavy_hitters
from bidroster.operators.overlap import find_similar_pairs
from bidroster.plans import estimates
from bidroster.plans.shared_sql import utc_date_sql, build_query
from tests.support import connect_duckdb, create_df, rows


def exact(data_dir, query):
    return connect_duckdb(data_dir).sql(build_query(query)).fetchall()


def assert_close_counts(count_pairs):
    relative_errors = [
        (abs(estimate - exact_count) - 2) / exact_count
        for estimate, exact_count in count_pairs
    ]
    assert max(relative_errors) <= 0.15
    assert sum(error <= 0.05 for error in relative_errors) >= 0.95 * len(
        relative_errors
    )


def test_approx_top_traders_are_complete_and_within_tolerance(spark, market_dir):
    values = exact(
        market_dir, "SELECT category, trader_id, category_value FROM full_ranking"
    )
    exact_values = {
        (category, trader_id): value for category, trader_id, value in values
    }
    estimated_df = estimates.approx_top_traders(spark, market_dir)
    result = rows(
        estimated_df, "category", "trader_rank", "estimated_value", "trader_id"
    )

    assert_close_counts(
        (value, exact_values[category, trader_id])
        for category, _, value, trader_id in result
    )
    for category in {category for category, _ in exact_values}:
        top_rows = [row[1:] for row in result if row[0] == category]
        values = {
            trader_id: value
            for (row_category, trader_id), value in exact_values.items()
            if row_category == category
        }
        assert [rank for rank, _, _ in top_rows] == list(
            range(1, min(20, len(values)) + 1)
        )
        assert [row[1:] for row in top_rows] == sorted(
            (row[1:] for row in top_rows), reverse=True
        )
        min_top_value = min(values.pop(trader_id) for _, _, trader_id in top_rows)
        assert max(values.values(), default=0) <= 1.15 * min_top_value + 2


def test_estimates_ignore_duplicates_and_row_order(spark):
    bids_df = spark.range(60_000).selectExpr(
        "id AS bid_time", "string(id % 3) AS trader_id", "'v' AS vehicle_id"
    )
    specialisations_df = create_df(
        spark,
        [(str(trader_num), "Van") for trader_num in range(3)],
        "trader_id string, category string",
    )
    baseline = rows(estimate_top_traders(bids_df.coalesce(1), specialisations_df))

    assert_close_counts((value, 20_000) for _, _, value, _ in baseline)
    assert (
        rows(
            estimate_top_traders(
                bids_df.union(bids_df).repartition(7), specialisations_df
            )
        )
        == baseline
    )


def test_daily_and_weekly_reach_estimates_are_within_tolerance(spark, market_dir):
    query = f"""
        WITH seen AS (
            SELECT DISTINCT category, {utc_date_sql("bid_time")} AS bid_day, trader_id
            FROM clean_bids JOIN auctions USING (vehicle_id)
        )
        SELECT d.category, d.bid_day, count(*) FILTER (s.bid_day = d.bid_day), count(DISTINCT trader_id)
        FROM (SELECT DISTINCT category, bid_day FROM seen) d
        JOIN seen s ON s.category = d.category AND s.bid_day BETWEEN d.bid_day - 6 AND d.bid_day GROUP BY ALL"""
    expected = sorted(exact(market_dir, query))
    result = rows(estimates.approx_category_reach(spark, market_dir))

    assert [row[:2] for row in result] == [row[:2] for row in expected]
    for col_index in (2, 3):
        assert_close_counts(
            (estimated_row[col_index], exact_row[col_index])
            for estimated_row, exact_row in zip(result, expected, strict=True)
        )


def assert_heavy_bidders(result, exact_counts):
    total = sum(exact_counts.values())
    estimated_counts = {trader_id: estimate for trader_id, estimate, _ in result}
    assert len(estimated_counts) == len(result)
    assert {row[2] for row in result} == {total}
    assert estimated_counts.keys() >= {
        trader_id for trader_id, count in exact_counts.items() if count >= 0.002 * total
    }
    for trader_id, estimate in estimated_counts.items():
        assert exact_counts[trader_id] >= 0.001 * total
        assert abs(estimate - exact_counts[trader_id]) <= 0.0005 * total + 1


def test_finds_heavy_bidders(spark, market_dir):
    exact_counts = dict(
        exact(market_dir, "SELECT trader_id, count(*) FROM valid_rows GROUP BY 1")
    )
    assert_heavy_bidders(
        rows(estimates.approx_heavy_bidders(spark, market_dir)), exact_counts
    )


def test_finds_heavy_bidders_when_traders_outnumber_counters(spark):
    trader_id_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 = 1 THEN id % 310 WHEN id % 10 = 2 THEN id % 730 ELSE -id END"
    bids_df = spark.range(300_000, numPartitions=5).selectExpr(
        f"string({trader_id_expr}) AS trader_id"
    )
    exact_counts = dict(
        zip(
            *bids_df.groupBy("trader_id").count().toArrow().to_pydict().values(),
            strict=True,
        )
    )
    assert_heavy_bidders(rows(find_heavy_hitters(bids_df)), exact_counts)


def test_delay_quantiles_are_within_rank_error_bound(spark, market_dir):
    query = """
        SELECT category, list_sort(list(bid_time - opened_second)) FROM clean_bids JOIN auctions USING (vehicle_id)
        WHERE category IS NOT NULL AND bid_time >= opened_second GROUP BY 1"""
    delays_by_category = dict(exact(market_dir, query))
    result = rows(estimates.approx_bid_delay_quantiles(spark, market_dir))

    assert {row[:2] for row in result} == {
        (category, len(delays)) for category, delays in delays_by_category.items()
    }
    for category, n_bids, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, delay in enumerate(delays_by_category[category], 1)
                if delay == quantile
            ]
            assert (
                min(abs(rank - probability * n_bids) for rank in ranks)
                <= 0.002 * n_bids + 1
            )


def assert_similar_pairs(result, exact_pairs):
    assert exact_pairs
    assert set(result) <= set(exact_pairs)
    assert (
        len(set(result))
        == len(result)
        >= len(exact_pairs) - math.ceil(len(exact_pairs) / 10)
    )


def test_finds_similar_traders(spark, market_dir):
    exact_pairs = exact(
        market_dir,
        "SELECT trader_a, trader_b, jaccard FROM pairs WHERE smaller_size >= 5 AND jaccard >= 0.5",
    )
    assert_similar_pairs(
        rows(estimates.approx_similar_traders(spark, market_dir)), exact_pairs
    )


def test_finds_small_sets_at_jaccard_threshold_despite_vehicle_shared_by_all_traders(
    spark,
):
    rng = random.Random(1)
    vehicles_by_trader = {}
    for pair_num in range(200):
        vehicle_pool = rng.sample(range(1, 10**6), 7)
        vehicles_by_trader[f"{pair_num}a"], vehicles_by_trader[f"{pair_num}b"] = {
            0,
            *vehicle_pool[:5],
        }, {0, *vehicle_pool[2:]}
    exact_pairs = [
        (a, b, 0.5)
        for a, b in combinations(sorted(vehicles_by_trader), 2)
        if len(vehicles_by_trader[a] & vehicles_by_trader[b]) == 4
    ]
    entries = [
        (trader_id, str(vehicle_num))
        for trader_id, vehicles in vehicles_by_trader.items()
        for vehicle_num in vehicles
    ]
    assert_similar_pairs(
        rows(
            find_similar_pairs(
                create_df(spark, entries, "trader_id string, vehicle_id string")
            )
        ),
        exact_pairs,
    )
