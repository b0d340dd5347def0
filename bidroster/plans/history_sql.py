"""DuckDB reference queries for the expected output of the plans in `history`."""

from bidroster.plans.shared_sql import ranked_lists_sql, second, build_query, top_20_sql

_HISTORY_QUERY = f"SELECT * REPLACE ({second('processed_timestamp')} AS processed_timestamp) FROM ranked_traders"

RANKING_BATCH_JOB = build_query(f"""
    SELECT *, epoch(TIMESTAMP '2025-05-05 12:00:00')::BIGINT AS processed_timestamp
    FROM ({ranked_lists_sql("file_bids", "file_specialised")})""")

RANKING_REPROCESS_JOB = build_query(
    f"""
    {_HISTORY_QUERY}
    UNION ALL SELECT *, epoch(TIMESTAMP '2025-05-05 12:00:00')::BIGINT FROM ({ranked_lists_sql("clean_bids", "specialised")})
    UNION ALL SELECT *, epoch(TIMESTAMP '2025-05-06')::BIGINT FROM ({ranked_lists_sql("merged_bids", "file_specialised")})"""
)

RANKING_SCHEDULED_RUNS = build_query("""
    WITH runs AS (
        SELECT unnest(generate_series(TIMESTAMP '2025-03-03 12:00:00', TIMESTAMP '2025-04-28', INTERVAL 12 HOUR)) AS run
    ), arrived AS (
        SELECT trader_id, min(epoch_us(delivered_at)) AS since FROM valid_rows GROUP BY bid_time, trader_id, vehicle_id
    ), counts AS (SELECT run, trader_id, count(*) AS n FROM runs JOIN arrived ON since <= epoch_us(run) GROUP BY ALL),
    listed AS (
        FROM counts JOIN specialised USING (trader_id)
        QUALIFY row_number() OVER (PARTITION BY run, category ORDER BY n DESC, trader_id DESC) <= 20
    )
    SELECT category, '[' || string_agg(trader_id, ', ' ORDER BY n DESC, trader_id DESC) || ']' AS category_top_traders,
           epoch(run)::BIGINT AS processed_timestamp
    FROM listed GROUP BY category, run""")

LATEST_SNAPSHOT = build_query("SELECT category, category_top_traders FROM newest")

SNAPSHOT_RUN_AUDIT = build_query(f"""
    WITH kept AS ({_HISTORY_QUERY}), runs AS (
        SELECT processed_timestamp, count(DISTINCT category) AS n_categories, count(*) > n_categories AS is_doubled,
               processed_timestamp - lag(processed_timestamp) OVER (ORDER BY processed_timestamp) AS gap_seconds
        FROM kept GROUP BY processed_timestamp
    ), asked AS (
        SELECT r.processed_timestamp,
               EXISTS (FROM kept k WHERE k.processed_timestamp = r.processed_timestamp AND k.category = m.category)
                   AS served
        FROM parsed m ASOF JOIN runs r ON m.sent_second >= r.processed_timestamp WHERE m.category IS NOT NULL
    )
    SELECT runs.*, count(served) AS n_messages, count(*) FILTER (NOT served) AS n_unserved
    FROM runs LEFT JOIN asked USING (processed_timestamp) GROUP BY ALL""")

SNAPSHOT_RANK_CHANGES = build_query(
    f"""
    WITH ranks AS (
        SELECT {second("processed_timestamp")} AS run, category, trader_id, min(list_rank) AS list_rank
        FROM places GROUP BY ALL
    ), steps AS (
        SELECT processed_timestamp, lag(processed_timestamp) OVER (ORDER BY processed_timestamp) AS previous
        FROM ({_HISTORY_QUERY}) GROUP BY processed_timestamp QUALIFY previous IS NOT NULL
    )
    SELECT processed_timestamp, category, trader_id,
           min(list_rank) FILTER (run = previous) AS old_rank, min(list_rank) FILTER (run <> previous) AS new_rank,
           CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
                WHEN new_rank < old_rank THEN 'up' ELSE 'down' END AS change_type
    FROM steps JOIN ranks ON run BETWEEN previous AND processed_timestamp
    GROUP BY processed_timestamp, category, trader_id HAVING old_rank IS DISTINCT FROM new_rank"""
)

RANKING_TURNOVER_PREVIEW = build_query(
    f"""
    SELECT category, count(list_rank + trader_rank) AS n_staying, count(trader_rank) - n_staying AS n_entering,
           count(list_rank) - n_staying AS n_leaving, n_leaving / nullif(count(list_rank), 0) AS turnover
    FROM (FROM places SEMI JOIN newest USING (processed_timestamp))
    FULL JOIN ({top_20_sql("clean_bids", "specialised")}) USING (category, trader_id) GROUP BY category"""
)

STALE_LIST_PLACES = build_query("""
    WITH last_bids AS (
        SELECT trader_id, max(bid_time) AS last_bid_time FROM clean_bids
        WHERE bid_time <= epoch(TIMESTAMP '2025-04-28') GROUP BY trader_id
    )
    SELECT category, list_rank, trader_id, last_bid_time, CASE
        WHEN NOT is_on_file THEN 'not_on_file' WHEN NOT is_declared THEN 'left_category'
        WHEN coalesce(last_bid_time < epoch(TIMESTAMP '2025-04-21'), true) THEN 'silent' END AS reason
    FROM (SELECT *, EXISTS (FROM traders t WHERE t.trader_id = p.trader_id) AS is_on_file,
                 EXISTS (FROM specialised s WHERE s.trader_id = p.trader_id AND s.category = p.category) AS is_declared
          FROM places p SEMI JOIN newest USING (processed_timestamp))
    LEFT JOIN last_bids USING (trader_id) WHERE reason IS NOT NULL""")
