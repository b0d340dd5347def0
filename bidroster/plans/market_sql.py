"""DuckDB reference queries for the expected output of the plans in `market`."""

from bidroster.plans.shared_sql import utc_date_sql, build_query

AUCTION_SUMMARY = build_query("""
    SELECT vehicle_id, category, opened_second, count(bid_time) AS bid_count, count(DISTINCT trader_id) AS bidder_count,
           min(bid_time) AS first_bid_time, max(bid_time) AS last_bid_time,
           last(trader_id ORDER BY bid_time, trader_id) AS last_bidder
    FROM auctions FULL JOIN clean_bids USING (vehicle_id) GROUP BY ALL""")

CATEGORY_SUPPLY_DEMAND = build_query(f"""
    SELECT grain, CASE WHEN grain LIKE 'category%' THEN category END AS category,
           CASE WHEN grain LIKE '%week' THEN date_trunc('week', {utc_date_sql("opened_second")})::DATE END AS week_start,
           count(DISTINCT vehicle_id) AS n_auctions, count(*) FILTER (bid_time IS NULL) AS n_without_bids,
           count(bid_time) AS n_bids, count(DISTINCT trader_id) AS n_bidders
    FROM (SELECT *, unnest(['category_week', 'category', 'week', 'total']) AS grain
          FROM auctions LEFT JOIN clean_bids USING (vehicle_id))
    GROUP BY 1, 2, 3""")

CATEGORY_CONCENTRATION = build_query("""
    WITH parts AS (
        SELECT category, count(*) AS n, n / sum(n) OVER (PARTITION BY category) AS part
        FROM entries JOIN auctions USING (vehicle_id) WHERE category IS NOT NULL GROUP BY category, trader_id
    )
    SELECT category, count(*) AS n_bidders, sum(n)::BIGINT AS n_participations, max(part) AS leader_share,
           1 / sum(part * part) AS effective_bidders
    FROM parts GROUP BY category""")

TRADER_RETENTION = build_query(f"""
    WITH active AS (
        SELECT DISTINCT trader_id, date_trunc('week', {utc_date_sql("opened_second")})::DATE AS monday
        FROM entries JOIN auctions USING (vehicle_id)
    ), newcomers AS (
        SELECT trader_id, min(monday) AS cohort_week, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
        FROM active GROUP BY trader_id
    )
    SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_later, count(*) AS n_active,
           count(*) / any_value(cohort_size) AS retention
    FROM active JOIN newcomers USING (trader_id) GROUP BY 1, 2""")

TRADER_BID_SESSIONS = build_query("""
    WITH paused AS (
        SELECT *, bid_time - lag(bid_time) OVER (PARTITION BY trader_id ORDER BY bid_time) AS pause FROM clean_bids
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY trader_id ORDER BY bid_time) AS sitting FROM paused
    )
    SELECT trader_id, min(bid_time) AS session_start, max(bid_time) AS session_end, count(*) AS n_bids,
           count(DISTINCT vehicle_id) AS n_vehicles
    FROM numbered GROUP BY trader_id, sitting""")

BID_BURST_DETECTION = build_query("""
    SELECT trader_id, count(*) AS bid_count, max(recent) AS peak_load,
           first(bid_time ORDER BY recent DESC, bid_time) AS peak_time, count(*) FILTER (recent >= 10) AS burst_bids
    FROM (SELECT *, count(*) OVER (PARTITION BY trader_id ORDER BY bid_time RANGE 59 PRECEDING) AS recent
          FROM clean_bids)
    GROUP BY trader_id HAVING peak_load >= 10""")

CO_BIDDING_PAIRS = build_query(
    """
    SELECT trader_a, trader_b, shared_vehicles, jaccard FROM pairs WHERE shared_vehicles >= 3"""
)

BIDDING_RINGS = build_query("""
    WITH RECURSIVE links AS (
        SELECT unnest([trader_a, trader_b]) AS trader_id, unnest([trader_b, trader_a]) AS partner
        FROM pairs WHERE shared_vehicles >= 5 AND jaccard >= 0.25
    ), reached AS (
        SELECT trader_id, trader_id AS member FROM links
        UNION SELECT reached.trader_id, partner FROM reached JOIN links ON links.trader_id = member
    )
    SELECT trader_id, min(member) AS ring_id, count(*) AS ring_size,
           (SELECT count(*) FROM links WHERE links.trader_id = reached.trader_id) AS link_count
    FROM reached GROUP BY trader_id""")

RING_REVIEW_QUEUE = build_query(
    f"""
    SELECT trader_id, ring_id, ring_size, count(*) FILTER (is_offender) OVER ring AS n_offenders,
           avg(is_offender::INTEGER) OVER ring AS offender_share
    FROM ({BIDDING_RINGS}) LEFT JOIN verdicts USING (trader_id)
    WINDOW ring AS (PARTITION BY ring_id) QUALIFY is_offender IS NULL AND n_offenders > 0"""
)

TRADER_INFLUENCE = build_query("""
    WITH RECURSIVE outbid AS (
        SELECT lag(trader_id) OVER (PARTITION BY vehicle_id ORDER BY bid_time, trader_id) AS loser, trader_id AS winner
        FROM clean_bids QUALIFY loser <> winner
    ), edges AS (
        SELECT loser, winner, count(*) / sum(count(*)) OVER (PARTITION BY loser) AS share
        FROM outbid GROUP BY loser, winner
    ), scores AS (
        SELECT 0 AS step, trader_id, count(*) OVER () AS n, 1 / n AS score FROM clean_bids GROUP BY trader_id
        UNION ALL
        SELECT step + 1, trader_id, n, 0.15 / n + 0.85 * (coalesce(inflow, 0) + coalesce(stranded, 0) / n)
        FROM (SELECT *, sum(score) FILTER (trader_id NOT IN (SELECT loser FROM edges)) OVER () AS stranded FROM scores)
        LEFT JOIN (SELECT winner, sum(score * share) AS inflow
                   FROM scores JOIN edges ON loser = trader_id GROUP BY winner)
            ON winner = trader_id
        WHERE step < 20
    )
    SELECT trader_id, score AS influence, (SELECT count(*) FROM outbid WHERE winner = trader_id) AS outbid_count
    FROM scores WHERE step = 20""")
