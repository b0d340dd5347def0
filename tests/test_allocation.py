"""Tests that every vehicle-trader pair in an allocation satisfies the eligibility, capacity and stability constraints."""

from bidroster.analytics import allocation
from bidroster.plans.invitations import invitation_allocation
from bidroster.plans.shared_sql import utc_date_sql, build_query
from tests.support import connect_duckdb


def assert_allocation_constraints(
    allocation_df, data_dir, auction_capacity=20, daily_limit=5
):
    connection = connect_duckdb(data_dir)
    connection.register("allocated", allocation_df.toArrow())
    candidates_sql = f"""
        SELECT vehicle_id, trader_id, category, {utc_date_sql("opened_second")} AS invite_day, trader_rank
        FROM auctions JOIN full_ranking USING (category)"""
    connection.execute(f"CREATE TABLE candidates AS {build_query(candidates_sql)}")
    violation_queries = {
        "not a candidate, or invited twice": "FROM allocated EXCEPT ALL FROM candidates",
        "auction overbooked": f"SELECT vehicle_id FROM allocated GROUP BY ALL HAVING count(*) > {auction_capacity}",
        "trader overbooked": f"""
            SELECT trader_id, invite_day FROM allocated GROUP BY ALL HAVING count(*) > {daily_limit}""",
        "passed over without a full day": f"""
            FROM candidates ANTI JOIN allocated USING (vehicle_id, trader_id)
            LEFT JOIN (SELECT vehicle_id, count(*) AS taken, max(trader_rank) AS worst FROM allocated GROUP BY ALL)
                USING (vehicle_id)
            LEFT JOIN (SELECT trader_id, invite_day, count(*) AS used FROM allocated GROUP BY ALL)
                USING (trader_id, invite_day)
            WHERE (coalesce(taken, 0) < {auction_capacity} OR worst > trader_rank) AND coalesce(used, 0) < {daily_limit}""",
    }
    assert (
        connection.table("candidates").types == connection.sql("FROM allocated").types
    )
    assert connection.sql("FROM allocated LIMIT 1").fetchall()
    for violation, query in violation_queries.items():
        assert connection.sql(query).limit(3).fetchall() == [], violation


def test_allocation_satisfies_constraints(spark, market_dir):
    assert_allocation_constraints(invitation_allocation(spark, market_dir), market_dir)


def test_allocation_satisfies_constraints_with_low_capacity_and_pools_spanning_blocks(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(allocation, "_RANKS_PER_BLOCK", 3)
    monkeypatch.setattr(allocation, "_LEAST_LOOKAHEAD", 1)
    assert_allocation_constraints(
        invitation_allocation(spark, awkward_dir, places=3, daily_limit=2),
        awkward_dir,
        3,
        2,
    )


def test_allocation_satisfies_constraints_when_trader_invitations_span_auction_chunks(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(allocation, "_LOTS_PER_STRIP", 2)
    assert_allocation_constraints(
        invitation_allocation(spark, awkward_dir), awkward_dir
    )
