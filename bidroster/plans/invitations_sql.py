"""DuckDB reference queries for the plans in `invitations`, except the allocation, which has many valid results."""

from bidroster.plans.shared_sql import utc_date_sql, build_query

TRADER_INVITATIONS = build_query("FROM invitations")

INVITATION_CONVERSION = build_query("""
    WITH outcomes AS (
        SELECT i.*, min(bid_time - opened_second) FILTER (bid_time - opened_second BETWEEN 0 AND 259200) AS delay
        FROM invitations i LEFT JOIN clean_bids USING (vehicle_id, trader_id) GROUP BY ALL
    )
    SELECT category, list_rank, count(*) AS n_invited, count(delay) AS n_accepted,
           count(delay) / count(*) AS acceptance_rate, avg(delay) AS mean_delay_seconds
    FROM outcomes GROUP BY ALL""")

UNINVITED_BIDDERS = build_query(
    """
    SELECT a.category, trader_id, count(*) AS n_auctions, count(*) - count(list_rank) AS n_uninvited,
           row_number() OVER (PARTITION BY a.category ORDER BY n_uninvited DESC, trader_id DESC)::INTEGER AS trader_rank
    FROM entries JOIN auctions a USING (vehicle_id) LEFT JOIN invitations USING (vehicle_id, trader_id)
    WHERE a.category IS NOT NULL GROUP BY a.category, trader_id HAVING n_uninvited > 0 QUALIFY trader_rank <= 20"""
)

TRADER_INVITATION_LOAD = build_query(f"""
    SELECT trader_id, {utc_date_sql("opened_second")} AS invite_day, count(*) AS n_invitations,
           count(DISTINCT category) AS n_categories
    FROM invitations GROUP BY ALL""")

INVITATION_CORRECTIONS = build_query("""
    WITH last_named AS (
        FROM parsed WHERE vehicle_id IS NOT NULL AND category IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY sent_at DESC, message_id DESC) = 1
    ), deserved AS (
        SELECT vehicle_id, trader_id FROM last_named ASOF JOIN run_times ON sent_at >= processed_timestamp
        JOIN places USING (processed_timestamp, category)
    ), actions AS (
        SELECT *, 'invite' AS action FROM deserved ANTI JOIN invitations USING (vehicle_id, trader_id)
        UNION ALL
        SELECT vehicle_id, trader_id, 'withdraw' FROM invitations ANTI JOIN deserved USING (vehicle_id, trader_id)
    )
    SELECT vehicle_id, a.category AS announced_category, l.category AS corrected_category, trader_id, action
    FROM actions JOIN auctions a USING (vehicle_id) JOIN last_named l USING (vehicle_id)
    WHERE a.category IS DISTINCT FROM l.category""")
