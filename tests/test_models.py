"""Check that models beat their baselines on the holdout weeks, score every row and don't leak data from after the cutoff."""

import random
import shutil
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bidroster.functions.times import DAY, HOUR, instant
from bidroster.models.communities import find_communities
from bidroster.models.invitation_lists import learn_invitation_lists
from bidroster.models.response import predict_responses
from bidroster.models.suspicion import compute_suspicion_scores
from bidroster.operators.bids import deduplicate_bids, filter_valid_bids
from bidroster.operators.traders import explode_specialisations
from bidroster.operators.vehicles import auctions, get_detailed_auctions
from bidroster.plans import models
from bidroster.plans.catalog import PLANS
from bidroster.plans.dates import HOLD_OUT_FROM as CUT
from bidroster.plans.shared_sql import build_query, top_20_sql
from bidroster.sources.tables import Tables
from bidroster.storage.scratch import materialize
from tests.support import (
    T0,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    messages,
    create_raw_bids,
    create_raw_traders,
    rows,
    started_ahead,
    trader,
)

# Later auctions were still running when the last bids were delivered.
SETTLED_AUCTION_FILTER = f"opened_second < {instant('2025-04-25')}"
# Models trained on bids before the cutoff, mapped to the label columns that hold the outcomes observed after it.
LABEL_COLUMNS_BY_MODEL = {
    models.learned_invitation_lists: [],
    models.invitation_response_model: ["accepted"],
    models.auction_demand_model: ["bidder_count"],
    models.trader_churn_model: ["went_quiet"],
}


@pytest.fixture(scope="module")
def fitted(spark, awkward_dir, sample_dir, early_dir):
    """Yield a function that returns a model plan's materialized output for a dataset. Each pair is fitted only once."""

    def fit(case):
        plan, data_dir = case
        return materialize(plan(spark, data_dir))

    model_plans = [
        plan for plan in PLANS.values() if plan.__module__ == models.__name__
    ]
    with started_ahead(
        fit,
        [
            *product(model_plans, (awkward_dir, sample_dir)),
            *product(LABEL_COLUMNS_BY_MODEL, [early_dir]),
        ],
    ) as futures:
        yield lambda plan, data_dir: futures[plan, data_dir].result()


@pytest.fixture(scope="module")
def early_dir(awkward_dir, tmp_path_factory):
    """Copy the edge-case dataset, excluding bids placed at or after the cutoff."""
    data_dir = shutil.copytree(
        awkward_dir, tmp_path_factory.mktemp("early"), dirs_exist_ok=True
    )
    pre_cutoff_bids = connect_duckdb(awkward_dir).sql(
        f"FROM bids WHERE (try_cast(bidding_timestamp AS BIGINT) >= {CUT}) IS NOT TRUE"
    )
    pq.write_table(pa.table(pre_cutoff_bids), data_dir / "bids.parquet")
    return str(data_dir)


def query_result(data_dir, result_df, query):
    """Run a DuckDB query with `result_df` registered as the `result` table and return a pandas DataFrame."""
    conn = connect_duckdb(data_dir)
    conn.register("result", result_df.toArrow())
    return conn.sql(build_query(query)).df()


def compute_roc_auc(labels, scores):
    n_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2)
        / n_positives
        / (~labels).sum()
    )


def assert_valid_probabilities(predictions_df):
    assert all(
        0 <= probability <= 1 for (probability,) in rows(predictions_df, "probability")
    )


def test_every_holdout_auction_gets_full_list_of_pre_cutoff_bidders(fitted, market_dir):
    lists_df = fitted(models.learned_invitation_lists, market_dir)
    slots_sql = f"SELECT vehicle_id, unnest(range(1, 21))::INTEGER AS list_rank FROM auctions WHERE opened_second >= {CUT}"
    pre_cutoff_bids_sql = f"(FROM clean_bids WHERE bid_time < {CUT})"
    valid_invitations_sql = f"SELECT DISTINCT vehicle_id, trader_id FROM result SEMI JOIN {pre_cutoff_bids_sql} USING (trader_id)"
    n_slots = assert_matches_sql(
        lists_df.drop("trader_id"), build_query(slots_sql), market_dir
    )
    assert len(query_result(market_dir, lists_df, valid_invitations_sql)) == n_slots


def test_learned_lists_include_more_actual_bidders_than_bid_count_baseline(
    fitted, sample_dir
):
    baseline_sql = top_20_sql(
        f"(FROM clean_bids WHERE bid_time < {CUT})", "specialised"
    )
    query = f"""
        SELECT (SELECT count(*) FROM result JOIN entries USING (vehicle_id, trader_id)) AS learned, count(*) AS baseline
        FROM auctions JOIN ({baseline_sql}) USING (category) JOIN entries USING (vehicle_id, trader_id)
        WHERE opened_second >= {CUT}"""
    hits = query_result(
        sample_dir, fitted(models.learned_invitation_lists, sample_dir), query
    ).iloc[0]
    assert hits.learned >= 1.15 * hits.baseline


def test_cold_start_category_ranks_specialised_trader_first(spark):
    auctions_df = get_detailed_auctions(
        messages(spark, [(1, T0, 1, "Van"), (2, T0, 2, "Van"), (3, CUT, 3, "Quad")])
    )
    bids_df = filter_valid_bids(
        create_raw_bids(spark, [(T0, 1, 1), (T0, 1, 2), (T0, 2, 1)])
    )
    specialisations_df = explode_specialisations(
        create_raw_traders(spark, {1: "Van", 2: "Van/Quad", 3: "Quad"})
    )
    lists_df = learn_invitation_lists(auctions_df, bids_df, specialisations_df, CUT)
    assert rows(lists_df, "list_rank", "trader_id") == [(1, trader(2)), (2, trader(1))]


def test_every_holdout_invitation_has_label_and_probability(fitted, market_dir):
    predictions_df = fitted(models.invitation_response_model, market_dir)
    labels_sql = f"""
        SELECT vehicle_id, trader_id, list_rank,
               count(*) FILTER (bid_time - opened_second BETWEEN 0 AND 259200) > 0 AS accepted
        FROM invitations LEFT JOIN clean_bids USING (vehicle_id, trader_id) WHERE opened_second >= {CUT} GROUP BY ALL"""
    assert assert_matches_sql(
        predictions_df.drop("probability"), build_query(labels_sql), market_dir
    )
    assert_valid_probabilities(predictions_df)


def test_response_probabilities_beat_baseline_auc_and_are_calibrated(
    fitted, sample_dir
):
    predictions_df = fitted(models.invitation_response_model, sample_dir)
    eval_pdf = query_result(
        sample_dir,
        predictions_df,
        f"SELECT result.* FROM result JOIN auctions USING (vehicle_id) WHERE {SETTLED_AUCTION_FILTER}",
    )
    list_rank_auc = compute_roc_auc(eval_pdf.accepted, -eval_pdf.list_rank)
    assert compute_roc_auc(eval_pdf.accepted, eval_pdf.probability) > max(
        0.7, list_rank_auc
    )
    assert 1 / 1.5 <= eval_pdf.probability.mean() / eval_pdf.accepted.mean() <= 1.5


def test_response_model_trains_on_older_weeks_when_last_two_have_no_auctions(
    spark, sample_dir
):
    tables = Tables(spark, sample_dir)
    auctions_with_gap_df = get_detailed_auctions(tables.messages).where(
        ~F.col("opened_second").between(CUT - 17 * DAY, CUT - 1)
    )
    predictions_df = predict_responses(
        auctions_with_gap_df, tables.snapshots, filter_valid_bids(tables.bids), CUT
    )
    eval_pdf = query_result(
        sample_dir,
        predictions_df,
        f"SELECT result.* FROM result JOIN auctions USING (vehicle_id) WHERE {SETTLED_AUCTION_FILTER}",
    )
    assert compute_roc_auc(eval_pdf.accepted, eval_pdf.probability) > 0.7


def test_every_holdout_auction_has_bidder_count_and_prediction(fitted, market_dir):
    predictions_df = fitted(models.auction_demand_model, market_dir)
    counts_sql = f"""
        SELECT vehicle_id, count(trader_id) AS bidder_count FROM auctions LEFT JOIN entries USING (vehicle_id)
        WHERE opened_second >= {CUT} GROUP BY ALL"""
    assert assert_matches_sql(
        predictions_df.drop("predicted_bidders"), build_query(counts_sql), market_dir
    )
    assert all(
        0 <= predicted_bidders < np.inf
        for (predicted_bidders,) in rows(predictions_df, "predicted_bidders")
    )


def test_demand_predictions_beat_training_mean_baseline(fitted, sample_dir):
    query = f"""
        SELECT ln(1 + bidder_count) AS actual, ln(1 + predicted_bidders) AS predicted, (
            SELECT avg(y) FROM (SELECT ln(1 + count(trader_id)) AS y FROM auctions LEFT JOIN entries USING (vehicle_id)
                                WHERE opened_second < {CUT - 3 * DAY} GROUP BY vehicle_id)) AS baseline
        FROM result JOIN auctions USING (vehicle_id) WHERE {SETTLED_AUCTION_FILTER}"""
    eval_pdf = query_result(
        sample_dir, fitted(models.auction_demand_model, sample_dir), query
    )
    assert np.linalg.norm(
        eval_pdf.predicted - eval_pdf.actual
    ) <= 0.93 * np.linalg.norm(eval_pdf.baseline - eval_pdf.actual)


def test_every_pre_cutoff_bidder_has_label_and_churn_probability(fitted, market_dir):
    predictions_df = fitted(models.trader_churn_model, market_dir)
    labels_sql = f"""
        SELECT trader_id, NOT bool_or(bid_time >= {CUT} AND bid_time < {CUT + 14 * DAY}) AS went_quiet
        FROM clean_bids GROUP BY trader_id HAVING min(bid_time) < {CUT}"""
    assert assert_matches_sql(
        predictions_df.drop("probability"), build_query(labels_sql), market_dir
    )
    assert_valid_probabilities(predictions_df)


def test_churn_probabilities_beat_best_constant_baseline(fitted, sample_dir):
    eval_pdf = fitted(models.trader_churn_model, sample_dir).toPandas()
    assert compute_roc_auc(eval_pdf.went_quiet, eval_pdf.probability) >= 0.75
    assert (
        (eval_pdf.probability - eval_pdf.went_quiet) ** 2
    ).mean() <= 0.9 * eval_pdf.went_quiet.var(ddof=0)


@pytest.mark.parametrize("plan", LABEL_COLUMNS_BY_MODEL)
def test_holdout_bids_do_not_leak_into_predictions(
    fitted, awkward_dir, early_dir, plan
):
    with_holdout_df, without_holdout_df = (
        fitted(plan, data_dir).drop(*LABEL_COLUMNS_BY_MODEL[plan])
        for data_dir in (awkward_dir, early_dir)
    )
    assert_same_rows(rows(with_holdout_df), rows(without_holdout_df), rel=1e-6)


def test_predicted_categories_are_official_and_depend_only_on_vehicle_features(
    fitted, market_dir
):
    predictions_df = fitted(models.vehicle_category_model, market_dir)
    messages_to_score_sql = f"""
        SELECT message_id, category FROM parsed
        WHERE is_object AND (sent_second >= {CUT} OR (category IN (FROM vehicle_categories)) IS NOT TRUE)"""
    consistency_sql = """
        SELECT count(DISTINCT predicted_category) = 1
               AND bool_and(predicted_category IN (FROM vehicle_categories)) AS sound
        FROM result JOIN parsed USING (message_id) GROUP BY brand, model, model_year, mileage"""
    assert assert_matches_sql(
        predictions_df.drop("predicted_category"),
        build_query(messages_to_score_sql),
        market_dir,
    )
    assert query_result(market_dir, predictions_df, consistency_sql).sound.all()


def test_category_model_meets_holdout_accuracy_threshold(fitted, sample_dir):
    predictions_df = fitted(models.vehicle_category_model, sample_dir)
    eval_pdf = query_result(
        sample_dir,
        predictions_df,
        "FROM result SEMI JOIN vehicle_categories USING (category)",
    )
    assert (eval_pdf.category == eval_pdf.predicted_category).mean() >= 0.8


def test_segments_are_compact_and_converged(fitted, market_dir):
    segments_df = fitted(models.trader_segments, market_dir)
    official_entries_sql = "entries JOIN auctions USING (vehicle_id) JOIN vehicle_categories USING (category)"
    totals_sql = f"SELECT trader_id, count(*) AS n_auctions FROM {official_entries_sql} GROUP BY ALL"
    assert assert_matches_sql(
        segments_df.drop("segment"), build_query(totals_sql), market_dir
    )

    query = f"""
        SELECT trader_id, segment, category, count(*) / n_auctions AS part
        FROM {official_entries_sql} JOIN result USING (trader_id) GROUP BY trader_id, segment, category, n_auctions"""
    shares_pdf = query_result(market_dir, segments_df, query)
    profiles = shares_pdf.pivot(
        index=["segment", "trader_id"], columns="category", values="part"
    ).fillna(0)
    centroids = profiles.groupby("segment").mean()
    sq_dist_to_assigned = (
        (profiles - profiles.groupby("segment").transform("mean")) ** 2
    ).sum(axis=1)
    sq_dist_to_nearest = (
        ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert set(centroids.index) <= set(range(8))
    assert (
        sq_dist_to_assigned.sum()
        <= 0.55 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    assert (sq_dist_to_assigned <= sq_dist_to_nearest + 1e-12).mean() >= 0.9
    assert len(profiles.drop_duplicates()) == len(
        profiles.reset_index("segment").drop_duplicates()
    )


def test_recovers_planted_communities_and_disconnected_components(spark):
    rng = random.Random(3)
    bids = [
        (T0, trader_num, trader_num // 40 * 100 + rng.randrange(60))
        for trader_num in range(160)
        for _ in range(12)
    ]
    bids += [(T0, trader_num, rng.randrange(400)) for trader_num in range(160)] + [
        (T0, trader_num, 999) for trader_num in range(160)
    ]
    bids += [
        (T0, 500, 5000),
        (T0, 501, 5000),
        (T0, 501, 5001),
        (T0, 502, 5001),
        (T0, 600, 6000),
    ]
    communities_df = find_communities(filter_valid_bids(create_raw_bids(spark, bids)))

    expected_planted = [
        (trader(trader_num), trader(trader_num // 40 * 40), 40)
        for trader_num in range(160)
    ]
    expected_disconnected = [
        (trader(trader_num), trader(500), 3) for trader_num in (500, 501, 502)
    ] + [(trader(600), trader(600), 1)]
    assert (
        rows(communities_df, "trader_id", "community_id", "community_size")
        == expected_planted + expected_disconnected
    )


def test_every_bidder_is_assigned_to_one_community(fitted, market_dir):
    assigned_df = fitted(models.trader_communities, market_dir).where(
        F.isnotnull("community_id")
    )
    counts_sql = "SELECT trader_id, count(*) AS n_vehicles FROM entries GROUP BY ALL"
    assert assert_matches_sql(
        assigned_df.select("trader_id", "n_vehicles"),
        build_query(counts_sql),
        market_dir,
    )


def test_communities_have_high_modularity(fitted, sample_dir):
    traders_pdf = fitted(models.trader_communities, sample_dir).toPandas()
    weights = traders_pdf.n_vehicles / traders_pdf.n_vehicles.sum()
    assert (weights * traders_pdf.loyalty).sum() - (
        weights.groupby(traders_pdf.community_id).sum() ** 2
    ).sum() >= 0.3


def test_low_activity_communities_are_not_merged_with_large_active_community(spark):
    rng = random.Random(4)
    bids = [
        (T0, trader_num, rng.randrange(1000))
        for trader_num in range(300)
        for _ in range(60)
    ]
    bids += [
        (T0, trader_num, (7 + trader_num // 100) * 100 + rng.randrange(100))
        for trader_num in range(300, 1300)
        for _ in range(10)
    ]
    bids += [(T0, trader_num, rng.randrange(2000)) for trader_num in range(0, 1300, 2)]
    communities_df = find_communities(filter_valid_bids(create_raw_bids(spark, bids)))
    expected = [
        (trader(trader_num), trader(0 if trader_num < 300 else trader_num // 100 * 100))
        for trader_num in range(1300)
    ]
    assert rows(communities_df, "trader_id", "community_id") == expected


def test_ring_of_300_communities_is_not_merged(spark):
    rng = random.Random(4)
    bids = [
        (T0, trader_num, trader_num // 15 * 16 + vehicle_num)
        for trader_num in range(4500)
        for vehicle_num in rng.sample(range(16), 14)
    ]
    bids += [
        (T0, 15 * community_num, (community_num + 1) % 300 * 16)
        for community_num in range(300)
    ]
    communities_df = find_communities(filter_valid_bids(create_raw_bids(spark, bids)))
    assert rows(communities_df, "trader_id", "community_id") == [
        (trader(trader_num), trader(trader_num // 15 * 15))
        for trader_num in range(4500)
    ]


def test_empty_input_returns_no_communities(spark):
    assert rows(find_communities(filter_valid_bids(create_raw_bids(spark, [])))) == []


def test_injected_fraudulent_bidders_score_highest_with_expected_signals(spark):
    rng = random.Random(5)
    open_times = {
        vehicle_num: T0 + vehicle_num * DAY // 10 for vehicle_num in range(300)
    }
    bids = [
        (open_times[vehicle_num] + rng.randrange(HOUR, DAY), trader_num, vehicle_num)
        for trader_num in range(10, 110)
        for vehicle_num in rng.sample(range(300), rng.randrange(1, 30))
    ]
    bids += [(open_times[5] + HOUR + second, 1, 5) for second in range(40)]
    bids += [
        (open_times[vehicle_num] + 2, 2, vehicle_num)
        for vehicle_num in range(5, 300, 10)
    ]
    bids += [
        (open_times[vehicle_num] + HOUR, trader_num, vehicle_num)
        for trader_num in (3, 4)
        for vehicle_num in range(4, 150, 10)
    ]
    # A new trader whose only bid has an incorrect timestamp must not be flagged as suspicious.
    bids += [(open_times[7] - DAY, 5, 7)]
    auctions_df = auctions(
        messages(
            spark,
            [
                (vehicle_num, opened_at, vehicle_num, "Van")
                for vehicle_num, opened_at in open_times.items()
            ],
        )
    )
    scores_df = compute_suspicion_scores(
        deduplicate_bids(create_raw_bids(spark, bids)), auctions_df
    )

    top_rows = rows(
        scores_df.orderBy(F.desc("suspicion_score")).limit(4),
        "trader_id",
        "main_signal",
    )
    assert top_rows == [
        (trader(1), "pace"),
        (trader(2), "timing"),
        (trader(3), "company"),
        (trader(4), "company"),
    ]
    assert rows(
        scores_df.where(F.col("trader_id") == trader(5)),
        "premature_entries",
        "suspicion_score",
    ) == [(1, 0.0)]


def test_every_bidder_has_suspicion_score(fitted, awkward_dir):
    scores_df = fitted(models.suspicious_bidder_scores, awkward_dir)
    counts_sql = "SELECT trader_id, count(*) AS bid_count FROM clean_bids GROUP BY ALL"
    assert assert_matches_sql(
        scores_df.select("trader_id", "bid_count"), build_query(counts_sql), awkward_dir
    )
    assert all(0 <= score < np.inf for (score,) in rows(scores_df, "suspicion_score"))


def test_high_degree_nodes_split_across_buckets_keep_all_votes(spark, monkeypatch):
    monkeypatch.setattr("bidroster.models.communities._ENTRIES_PER_LANE", 3)
    edges = [(0, vehicle_num) for vehicle_num in range(4)] + [
        (trader_num, vehicle_num)
        for trader_num in range(1, 5)
        for vehicle_num in (0, 1)
    ]
    bids = [
        (T0, offset + trader_num, offset + vehicle_num)
        for offset in (0, 10, 20)
        for trader_num, vehicle_num in edges
    ]
    communities_df = find_communities(filter_valid_bids(create_raw_bids(spark, bids)))
    expected = [
        (trader(offset + trader_num), trader(offset), 5, 2 if trader_num else 4, 1.0)
        for offset in (0, 10, 20)
        for trader_num in range(5)
    ]
    assert rows(communities_df) == expected
