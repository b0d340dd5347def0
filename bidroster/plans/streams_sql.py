"""DuckDB reference queries for the plans in `streams`."""

from bidroster.plans.rankings_sql import TOP_TRADERS
from bidroster.plans.shared_sql import utc_date_sql, build_query

VEHICLE_REGISTRY_UPSERT_STREAM = build_query(
    """
    SELECT vehicle_id, message_id AS last_message_id, category, brand, model, model_year, mileage,
           min(sent_second) OVER (PARTITION BY vehicle_id) AS first_sent_second,
           count(*) OVER (PARTITION BY vehicle_id) AS message_count
    FROM parsed WHERE vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY sent_at DESC, message_id DESC) = 1"""
)

VEHICLE_ARRIVALS_STREAM = build_query("""
    SELECT window_start, category, count(*) AS n_messages, count(DISTINCT vehicle_id) AS n_vehicles
    FROM (SELECT *, (floor(sent_second / 900)::BIGINT - unnest([0, 1, 2, 3])) * 900 AS window_start FROM parsed)
    GROUP BY ALL""")

INVITATION_DAILY_CAP_STREAM = build_query(
    f"""
    WITH offered AS (
        SELECT *, {utc_date_sql("sent_second")} AS invite_day FROM parsed WHERE vehicle_id IS NOT NULL
        QUALIFY message_id = min(message_id) OVER (PARTITION BY vehicle_id)
    )
    SELECT trader_id, invite_day,
           row_number() OVER (PARTITION BY trader_id, invite_day ORDER BY message_id)::INTEGER AS slot,
           message_id, vehicle_id
    FROM offered JOIN places USING (category) SEMI JOIN newest USING (processed_timestamp) QUALIFY slot <= 5"""
)

BIDS_INGEST_STREAM = build_query(
    """
    SELECT bid_time, trader_id, vehicle_id, min(delivered_second) AS first_delivered
    FROM valid_rows WHERE bid_time BETWEEN delivered_second - 172800 AND delivered_second GROUP BY ALL"""
)

TOP_TRADERS_STREAM = TOP_TRADERS

EARLY_BIDS_STREAM_JOIN = build_query(
    """
    SELECT message_id, vehicle_id, category, trader_id, bid_time, bid_time - sent_second AS delay_seconds
    FROM parsed JOIN clean_bids USING (vehicle_id) WHERE delay_seconds BETWEEN 0 AND 3600"""
)

QUIET_AUCTION_ALERTS_STREAM = build_query("""
    SELECT vehicle_id, category, opened_second FROM auctions a
    WHERE (opened_second + 21600) * 1000000 < (SELECT max(epoch_us(delivered_at)) FROM bids)
      AND NOT EXISTS (
          FROM clean_bids b
          WHERE b.vehicle_id = a.vehicle_id AND bid_time BETWEEN opened_second AND opened_second + 21600
      )""")
