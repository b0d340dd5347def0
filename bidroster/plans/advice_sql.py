"""DuckDB reference queries for the plans in `advice`."""

from bidroster.plans.shared_sql import ranked_lists_sql, second, build_query

_ADVICE_COLUMNS = "message_id, vehicle_id, category_top_traders"
_RUN_EPOCH_SECONDS = f"{second('processed_timestamp')} AS processed_timestamp"
_CHANGEOVER = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"
_MESSAGE_JSON = """
    CASE WHEN vehicle_id IS NULL THEN json_object('category_top_traders', category_top_traders)
         ELSE json_object('vehicle_id', vehicle_id, 'category_top_traders', category_top_traders)
    END::VARCHAR AS value"""

VEHICLE_ADVICE = build_query(
    f"SELECT {_ADVICE_COLUMNS}, {_MESSAGE_JSON} FROM parsed JOIN newest USING (category)"
)

ADVICE_AS_OF_REPLAY = build_query(f"""
    SELECT message_id, vehicle_id, category, category_top_traders, {_RUN_EPOCH_SECONDS}
    FROM parsed ASOF JOIN run_times ON sent_at >= processed_timestamp
    JOIN ranked_traders USING (processed_timestamp, category)""")

ADVICE_STREAM_JOB = build_query(
    f"SELECT {_MESSAGE_JSON} FROM parsed JOIN newest USING (category)"
)

ADVICE_STREAM_RESTART = build_query(
    f"SELECT {_ADVICE_COLUMNS} FROM parsed JOIN newest USING (category)"
)

ADVICE_STREAM_FROM_LATEST = build_query(
    f"""
    SELECT {_ADVICE_COLUMNS} FROM parsed JOIN newest USING (category) WHERE sent_at >= TIMESTAMPTZ '2025-03-10 00:00:00+00'"""
)

ADVICE_STREAM_LIVE_REFRESH = build_query(f"""
    SELECT {_ADVICE_COLUMNS}, {_RUN_EPOCH_SECONDS} FROM parsed JOIN ranked_traders r USING (category)
    WHERE r.processed_timestamp = (
        SELECT max(t.processed_timestamp) FROM run_times t
        WHERE t.processed_timestamp < {_CHANGEOVER} OR sent_at >= {_CHANGEOVER})""")

ADVICE_END_TO_END = build_query(
    f"""
    SELECT {_MESSAGE_JSON} FROM parsed JOIN ({ranked_lists_sql("file_bids", "file_specialised")}) USING (category)"""
)

ADVICE_AFTER_TRADER_REMOVAL = build_query(
    f"""
    SELECT message_id, vehicle_id, 1 AS run_number, category_top_traders
    FROM parsed JOIN ({ranked_lists_sql("clean_bids", "specialised")}) USING (category) WHERE sent_at < {_CHANGEOVER}
    UNION ALL
    SELECT message_id, vehicle_id, 2, category_top_traders
    FROM parsed JOIN ({ranked_lists_sql("clean_bids", "file_specialised")}) USING (category) WHERE sent_at >= {_CHANGEOVER}"""
)

VEHICLE_DEAD_LETTERS_STREAM = build_query("""
    SELECT message_id, vehicle_id, category,
           CASE WHEN NOT is_object THEN 'not_object' WHEN category IS NULL THEN 'no_category'
                WHEN category IN (SELECT category FROM ranked_traders) THEN 'not_in_latest'
                ELSE 'never_ranked' END AS reason
    FROM parsed ANTI JOIN newest USING (category)""")

ADVICE_ONCE_PER_VEHICLE_STREAM = build_query(
    """
    SELECT vehicle_id, category, max(category_top_traders) AS category_top_traders
    FROM parsed JOIN newest USING (category) WHERE vehicle_id IS NOT NULL GROUP BY ALL"""
)

ADVICE_SERVICE_DEFAULT_CHECKPOINT = ADVICE_STREAM_JOB

ADVICE_RETRY_STREAM = build_query("""
    WITH lists AS (
        SELECT category, epoch_us(processed_timestamp) AS run, max(category_top_traders) AS category_top_traders
        FROM ranked_traders GROUP BY ALL),
    timed AS (
        SELECT message_id, vehicle_id, category, sent, sent + 259200000000 AS deadline,
               (SELECT max(run) FROM lists WHERE run <= sent) AS own_run
        FROM parsed JOIN (SELECT message_id, epoch_us(sent_at) AS sent FROM vehicle_messages) USING (message_id)
        WHERE category IS NOT NULL),
    answered AS (
        SELECT *, (SELECT min(run) FROM lists WHERE lists.category = timed.category
                   AND run BETWEEN coalesce(own_run, sent) AND deadline) AS run
        FROM timed)
    SELECT message_id, vehicle_id, category,
           CASE WHEN run <= sent THEN 'answered' WHEN run > sent THEN 'retried'
                WHEN deadline < (SELECT max(run) FROM lists) THEN 'expired' ELSE 'waiting' END AS status,
           floor(run / 1000000)::BIGINT AS processed_timestamp, category_top_traders
    FROM answered LEFT JOIN lists USING (category, run)""")
