"""Check physical plan properties that the jobs rely on at scale but that results on small inputs cannot reveal."""

import re

import pytest
from pyspark.sql import functions as F

from bidroster.jobs.ranking import RankingSettings, rank_files
from bidroster.operators.joins import skew_safe_join
from bidroster.plans.catalog import PLANS
from tests.support import get_final_plan, write_text_file

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_skew_safe_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(30_000, numPartitions=4).select(
        F.expr("if(id % 10 > 0, 0, id)").alias("key"), "id"
    )
    max_ids_df = skewed_df.groupBy("key").agg(F.max("id").alias("greatest"))

    def uses_skew_join(joined_df):
        return "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.sum(F.col("greatest") - F.col("id"))), capsys
        )

    assert not uses_skew_join(skewed_df.join(max_ids_df, "key"))
    assert uses_skew_join(skew_safe_join(skewed_df, max_ids_df, "key"))


def test_ranking_prunes_scans_and_applies_group_limit_before_shuffle(
    spark, awkward_dir, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(PLANS["top_traders"](spark, awkward_dir), capsys)

    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "bidding_timestamp:string,trader_id:string,vehicle_id:string",
        "trader_id:string,specialised_categories:string",
    }
    assert (
        "PushedFilters: [IsNotNull(bidding_timestamp), IsNotNull(trader_id), IsNotNull(vehicle_id)]"
        in plan
    )
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)
    assert "Broadcast" not in plan
    assert plan.count("Exchange") == 5


def test_ranking_job_scans_each_file_once(spark, tmp_path, capsys):
    paths = (
        write_text_file(tmp_path / name, ["{}"])
        for name in ("bids.json", "traders.json")
    )
    rank_files(spark, RankingSettings(*paths)).explain()
    assert re.findall(r"FileScan (\w+)", capsys.readouterr().out) == ["json", "json"]


def test_ranking_by_closing_bids_scans_bids_once(spark, awkward_dir, capsys):
    plan = get_final_plan(
        PLANS["top_traders_by_closing_bids"](spark, awkward_dir), capsys
    )
    assert plan.count("FileScan parquet [bidding_timestamp") == 1


@pytest.mark.parametrize(
    "name",
    [
        *(
            "top_traders",
            "top_traders_by_closing_bids",
            "approx_top_traders",
            "bid_delivery_quality",
        ),
        *(
            "invitation_conversion",
            "uninvited_bidders",
            "trader_retention",
            "trader_bid_sessions",
        ),
    ],
)
def test_duplicate_bids_are_partially_aggregated_before_first_shuffle(
    spark, awkward_dir, capsys, name
):
    PLANS[name](spark, awkward_dir).explain()
    *plans_above_scans, _ = re.split(
        r"FileScan parquet \[bidding_timestamp", capsys.readouterr().out
    )
    assert plans_above_scans and all(
        "Aggregate" in fragment.rpartition("Exchange")[2]
        for fragment in plans_above_scans
    )


def test_payload_is_reparsed_only_for_ambiguous_numbers(spark, awkward_dir, capsys):
    plan = get_final_plan(PLANS["vehicle_advice"](spark, awkward_dir), capsys)
    (parse_node,) = (line for line in plan.splitlines() if "from_json" in line)
    unconditional_part, _ = parse_node.split("CASE WHEN ((RLIKE")
    assert unconditional_part.count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    [
        "advice_as_of_replay",
        "snapshot_run_audit",
        "top_traders_rolling",
        "top_n_coverage",
        "ranking_backtest",
    ],
)
def test_temporal_reports_avoid_cross_joins_global_windows_and_python_udfs(
    spark, awkward_dir, capsys, name
):
    plan = get_final_plan(PLANS[name](spark, awkward_dir), capsys)
    assert not re.search(r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )
