"""DuckDB reference queries for the expected output of the plans in `inputs`."""

from bidroster.plans.shared_sql import build_query

BID_FILE_SCAN = build_query(
    "SELECT bidding_timestamp, trader_id, vehicle_id FROM bid_records"
)

TRADER_FILE_SCAN = build_query(
    "SELECT trader_id, specialised_categories FROM trader_records"
)

BIDS_VALID = build_query("SELECT bid_time, trader_id, vehicle_id FROM valid_rows")

BIDS_DISTINCT = build_query("SELECT *, 1 AS bid_value FROM clean_bids")

BID_VALUES = build_query("SELECT trader_id, 1 AS bid_value FROM file_bids")

TRADERS_BY_CATEGORY = build_query("FROM specialised")

TRADER_IDS = build_query("SELECT trader_id FROM specialised")

VEHICLE_MESSAGE_PARSE = build_query("SELECT * EXCLUDE (sent_at) FROM parsed")

BID_QUARANTINE = build_query("""
    SELECT line, CASE
        WHEN is_malformed THEN 'malformed'
        WHEN bidding_timestamp IS NULL OR trader_id IS NULL OR vehicle_id IS NULL THEN 'missing_field'
        WHEN length(bidding_timestamp) <> 10 THEN 'timestamp_length'
        WHEN length(trader_id) <> 36 THEN 'trader_id_length'
        WHEN length(vehicle_id) <> 36 THEN 'vehicle_id_length'
        WHEN NOT regexp_full_match(bidding_timestamp, '[+-]?[0-9]+') THEN 'timestamp_not_integer' END AS reason
    FROM bid_records WHERE reason IS NOT NULL""")

TRADER_QUARANTINE = build_query("""
    SELECT trader_id, name, specialised_categories, CASE
        WHEN trader_id IS NULL THEN 'missing_id'
        WHEN length(trader_id) <> 36 THEN 'id_length'
        WHEN specialised_categories IS NULL OR specialised_categories = '' THEN 'missing_categories'
        WHEN replace(specialised_categories, '/', '') = '' THEN 'only_separators' END AS reason
    FROM traders WHERE reason IS NOT NULL""")

BID_DELIVERY_QUALITY = build_query(
    """
    WITH held AS (
        SELECT delivered_second, bid_time, count(*) AS copies,
               delivered_second = min(delivered_second) OVER (PARTITION BY bid_time, trader_id, vehicle_id) AS is_new
        FROM valid_rows GROUP BY delivered_second, bid_time, trader_id, vehicle_id
    ), sizes AS (SELECT floor(epoch(delivered_at))::BIGINT AS delivered_second, count(*) AS n_rows FROM bids GROUP BY 1)
    SELECT delivered_second, n_rows, (n_rows - coalesce(sum(copies), 0))::BIGINT AS n_invalid,
           coalesce(sum(copies - 1), 0)::BIGINT AS n_repeated,
           count(*) FILTER (NOT is_new) AS n_redelivered, count(*) FILTER (is_new) AS n_new,
           count(*) FILTER (is_new AND bid_time < delivered_second - 43200) AS n_late
    FROM sizes LEFT JOIN held USING (delivered_second) GROUP BY delivered_second, n_rows"""
)

TRADER_BID_RECONCILIATION = build_query(
    """
    SELECT trader_id,
           (SELECT count(*) FROM clean_bids b WHERE b.trader_id = ids.trader_id) AS bid_count,
           (SELECT count(*) FROM specialised s WHERE s.trader_id = ids.trader_id) AS category_count,
           CASE WHEN NOT EXISTS (FROM traders t WHERE t.trader_id = ids.trader_id) THEN 'unknown'
                WHEN trader_id NOT IN (SELECT trader_id FROM specialised) THEN 'no_category'
                WHEN trader_id NOT IN (SELECT trader_id FROM clean_bids) THEN 'idle' ELSE 'ranked' END AS status
    FROM (SELECT trader_id FROM clean_bids UNION SELECT trader_id FROM traders WHERE length(trader_id) = 36) ids"""
)

CATEGORY_SPELLING_AUDIT = build_query("""
    WITH spellings AS (
        SELECT category, category IN (FROM vehicle_categories) AS is_official,
               translate(trim(category, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose
        FROM (SELECT category FROM specialised UNION SELECT category FROM parsed UNION FROM vehicle_categories)
        WHERE category IS NOT NULL
    )
    SELECT category, (SELECT count(*) FROM specialised t WHERE t.category = s.category) AS trader_count,
           (SELECT count(*) FROM parsed m WHERE m.category = s.category) AS message_count, is_official,
           (SELECT min(o.category) FROM spellings o WHERE o.is_official AND o.loose = s.loose) AS suggestion
    FROM spellings s""")

BID_HISTORY_MERGE = build_query(
    """
    SELECT bid_time, trader_id, vehicle_id,
           coalesce(min(delivered_second), epoch(TIMESTAMP '2025-05-05')::BIGINT) AS first_delivered
    FROM merged_bids LEFT JOIN valid_rows USING (bid_time, trader_id, vehicle_id) GROUP BY ALL"""
)

TRADER_DIMENSION_UPSERT = build_query("""
    WITH old_sets AS (SELECT trader_id, list(category ORDER BY category) AS old_set FROM specialised GROUP BY 1),
         new_sets AS (SELECT trader_id, list(category ORDER BY category) AS new_set FROM file_specialised GROUP BY 1)
    SELECT trader_id, coalesce(new_set, old_set) AS categories, new_set IS NOT NULL AS is_active,
           CASE WHEN old_set IS NULL THEN 'inserted' WHEN new_set IS NULL THEN 'removed'
                WHEN old_set = new_set THEN 'unchanged' ELSE 'updated' END AS change_type
    FROM old_sets FULL JOIN new_sets USING (trader_id)""")

BID_STORE_COMPACTION = build_query("""
    SELECT bid_time, trader_id, vehicle_id, date_trunc('week', make_timestamp(bid_time * 1000000))::DATE AS week_start,
           min(delivered_second) AS first_delivered, count(*) AS n_copies
    FROM valid_rows GROUP BY ALL""")

TRADER_ERASURE_JOB = build_query(r"""
    WITH listed AS (
        SELECT unnest(string_split(regexp_replace(category_top_traders, '^\[|\]$', '', 'g'), ', ')) AS trader_id
        FROM ranked_traders
    ), mentions AS (
        SELECT 'bids' AS store_name, trader_id FROM bids
        UNION ALL SELECT 'traders', trader_id FROM traders
        UNION ALL SELECT 'ranked_traders', trader_id FROM listed WHERE trader_id <> ''
    ), departed AS (
        SELECT DISTINCT trader_id, true AS is_erased
        FROM traders ANTI JOIN trader_records USING (trader_id) WHERE length(trader_id) = 36
    )
    SELECT store_name, trader_id, count(*) AS n_before, count(*) - count(is_erased) AS n_after
    FROM mentions LEFT JOIN departed USING (trader_id) GROUP BY ALL""")
