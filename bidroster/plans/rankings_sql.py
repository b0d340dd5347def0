"""DuckDB reference queries for the expected output of the plans in `rankings`."""

from bidroster.plans.shared_sql import (
    utc_date_sql,
    ranked_lists_sql,
    build_query,
    top_20_sql,
)


def _top_20_by_vehicle_category_sql(bids_table: str) -> str:
    return f"""
        SELECT trader_id, category, count(*) AS category_value,
               row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, trader_id DESC)::INTEGER AS trader_rank
        FROM {bids_table} JOIN auctions USING (vehicle_id) JOIN specialised USING (trader_id, category)
        GROUP BY trader_id, category QUALIFY trader_rank <= 20"""


TOP_TRADERS = build_query(top_20_sql("clean_bids", "specialised"))

TRADER_RANK = build_query("FROM full_ranking")

BIDS_WITH_CATEGORY = build_query("""
    SELECT trader_id, category, bid_time, vehicle_id, 1 AS bid_value
    FROM clean_bids JOIN specialised USING (trader_id)""")

CATEGORY_VALUE = build_query(
    "SELECT trader_id, category, category_value FROM full_ranking"
)

CATEGORY_TOP_TRADERS = build_query(ranked_lists_sql("clean_bids", "specialised"))

TOP_TRADERS_INCREMENTAL = build_query(f"""
    SELECT *, category_value - (SELECT count(*) FROM clean_bids b WHERE b.trader_id = ranked.trader_id) AS added_bids
    FROM ({top_20_sql("merged_bids", "file_specialised")}) ranked""")

TOP_TRADERS_BY_VEHICLE_CATEGORY = build_query(
    _top_20_by_vehicle_category_sql("clean_bids")
)

TOP_TRADERS_BY_CLOSING_BIDS = build_query("""
    WITH scores AS (
        SELECT trader_id, count(*) FILTER (from_last = 1) AS closing_bids, count(DISTINCT vehicle_id) AS vehicles_bid
        FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY bid_time DESC, trader_id DESC) AS from_last
              FROM clean_bids)
        GROUP BY trader_id
    )
    SELECT trader_id, category, closing_bids, vehicles_bid, row_number() OVER (
        PARTITION BY category ORDER BY closing_bids DESC, vehicles_bid DESC, trader_id DESC)::INTEGER AS trader_rank
    FROM scores JOIN specialised USING (trader_id) QUALIFY trader_rank <= 20""")

TOP_TRADERS_RECENCY_WEIGHTED = build_query(
    """
    SELECT trader_id, category, sum(256 >> least(age // 604800, 8))::BIGINT AS category_value,
           row_number() OVER (
               PARTITION BY category ORDER BY category_value DESC, trader_id DESC)::INTEGER AS trader_rank
    FROM (SELECT *, epoch(TIMESTAMP '2025-04-28')::BIGINT - bid_time AS age FROM clean_bids WHERE age >= 0)
    JOIN specialised USING (trader_id) GROUP BY trader_id, category QUALIFY trader_rank <= 20"""
)

TOP_TRADERS_ROLLING = build_query(f"""
    WITH days AS (
        SELECT unnest(generate_series(DATE '2025-03-03', DATE '2025-04-27', INTERVAL 1 DAY))::DATE AS ranking_day
    ), daily AS (
        SELECT ranking_day, trader_id, category, count(*) AS category_value, row_number() OVER (
            PARTITION BY ranking_day, category ORDER BY count(*) DESC, trader_id DESC)::INTEGER AS trader_rank
        FROM days JOIN clean_bids ON {utc_date_sql("bid_time")} BETWEEN ranking_day - 6 AND ranking_day
        JOIN specialised USING (trader_id) GROUP BY ranking_day, trader_id, category QUALIFY trader_rank <= 20
    )
    SELECT * FROM daily LEFT JOIN (
        SELECT ranking_day + 1 AS ranking_day, trader_id, category, trader_rank AS previous_rank FROM daily
    ) USING (ranking_day, trader_id, category)""")

TOP_TRADERS_WITH_TIES = build_query("""
    SELECT *, rank() OVER (PARTITION BY category ORDER BY category_value DESC)::INTEGER AS shared_rank,
           count(*) OVER (PARTITION BY category, category_value) AS tie_size, trader_rank <= 20 AS is_invited
    FROM full_ranking QUALIFY shared_rank <= 20""")

TOP_N_COVERAGE = build_query("""
    SELECT category, list_size, count(*) AS n_participations, count(*) FILTER (trader_rank <= list_size) AS n_covered,
           n_covered / n_participations AS coverage
    FROM (SELECT *, unnest([1, 5, 10, 20, 50, 100, 500, 1000]) AS list_size
          FROM entries JOIN auctions USING (vehicle_id) LEFT JOIN full_ranking USING (trader_id, category))
    WHERE category IS NOT NULL GROUP BY category, list_size""")

RANKING_BACKTEST = build_query(f"""
    WITH earlier AS (FROM clean_bids WHERE bid_time < epoch(TIMESTAMP '2025-04-14')),
    listed AS (
        SELECT 'all_bids' AS ranking_method, * FROM ({top_20_sql("earlier", "specialised")})
        UNION ALL SELECT 'own_category', * FROM ({_top_20_by_vehicle_category_sql("earlier")})
    ), tested AS (
        SELECT *, unnest(['all_bids', 'own_category']) AS ranking_method FROM auctions
        WHERE opened_second >= epoch(TIMESTAMP '2025-04-14') AND category IS NOT NULL
    ), sent AS (
        SELECT ranking_method, category, count(DISTINCT vehicle_id) AS n_auctions, count(trader_id) AS n_invited
        FROM tested LEFT JOIN listed USING (ranking_method, category) GROUP BY ALL
    ), seen AS (
        SELECT ranking_method, category, count(trader_id) AS n_participations, count(trader_rank) AS n_hits
        FROM tested LEFT JOIN entries USING (vehicle_id) LEFT JOIN listed USING (ranking_method, category, trader_id)
        GROUP BY ALL
    )
    SELECT *, n_hits / nullif(n_invited, 0) AS hit_rate, n_hits / nullif(n_participations, 0) AS coverage
    FROM sent JOIN seen USING (ranking_method, category)""")

TRADER_SPECIALISATION_FIT = build_query(
    """
    WITH counted AS (
        SELECT trader_id, category, bool_or(vehicle_id IS NULL) AS is_declared, count(vehicle_id) AS n_auctions
        FROM (FROM specialised UNION ALL BY NAME FROM entries JOIN auctions USING (vehicle_id))
        WHERE category IS NOT NULL GROUP BY ALL
    )
    SELECT *, n_auctions / nullif(sum(n_auctions) OVER (PARTITION BY trader_id), 0) AS auction_share FROM counted"""
)

TOP_TRADERS_WITHOUT_OFFENDERS = build_query("""
    SELECT trader_id, category, category_value, is_reviewed, place AS trader_rank FROM (
        SELECT *, is_offender IS NOT NULL AS is_reviewed,
               row_number() OVER (PARTITION BY category ORDER BY trader_rank)::INTEGER AS place
        FROM full_ranking LEFT JOIN verdicts USING (trader_id) WHERE is_offender IS NOT TRUE)
    WHERE place <= 20""")
