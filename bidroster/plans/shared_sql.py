"""Shared CTEs and SQL helpers for the plans' DuckDB reference queries over the marketplace tables.

The queries favour simplicity over scalability, so that they verify the Spark code independently rather than mirror
its implementation.
"""

import re


def second(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to whole epoch seconds."""
    return f"floor(epoch_us({timestamp_expr}) / 1e6)::BIGINT"


def utc_date_sql(seconds_expr: str) -> str:
    """Return SQL that converts epoch seconds to a UTC date."""
    return f"(DATE '1970-01-01' + floor(({seconds_expr}) / 86400)::INTEGER)"


def top_20_sql(bids_table: str, specialisations_table: str) -> str:
    """Return SQL for the top 20 traders per category, ranked by row count in `bids_table`."""
    return f"""
        SELECT trader_id, category, count(*) AS category_value,
               row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, trader_id DESC)::INTEGER AS trader_rank
        FROM {bids_table} JOIN {specialisations_table} USING (trader_id) GROUP BY trader_id, category QUALIFY trader_rank <= 20"""


def ranked_lists_sql(bids_table: str, specialisations_table: str) -> str:
    """Return SQL that aggregates the top 20 traders into one string per category, in rank order."""
    return f"""
        SELECT category, '[' || string_agg(trader_id, ', ' ORDER BY trader_rank) || ']' AS category_top_traders
        FROM ({top_20_sql(bids_table, specialisations_table)}) GROUP BY category"""


def _parse_records_sql(table: str, *fields: str) -> str:
    return f"""
        WITH documents AS (
            SELECT line, CASE WHEN json_valid(line) THEN line::JSON END AS document
            FROM {table} WHERE regexp_matches(line, '[^ \\t\\r]')
        ), elements AS (
            SELECT line, unnest(CASE
                WHEN json_type(document) = 'OBJECT' THEN [document]
                WHEN json_type(document) = 'ARRAY'
                     AND len(list_filter(json_type(document, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
                    THEN json_extract(document, '$[*]')
                ELSE [NULL::JSON] END) AS document
            FROM documents
        )
        SELECT line, document IS NULL AS is_malformed, {", ".join(f"{_json_field_sql(field)} AS {field}" for field in fields)}
        FROM elements"""


def _json_field_sql(field: str) -> str:
    """Return SQL that extracts a top-level field of `document` as a string. Duplicate keys resolve to the last value."""
    return f"json_extract_string(document, '$.*')[-list_position(list_reverse(json_keys(document)), '{field}')]"


def _json_integer_sql(field: str) -> str:
    return f"CASE WHEN regexp_full_match({_json_field_sql(field)}, '-?[0-9]{{1,18}}') THEN {_json_field_sql(field)}::BIGINT END"


def _valid_bids_sql(raw_table: str) -> str:
    return f"""
        SELECT try_cast(bidding_timestamp AS BIGINT) AS bid_time, * FROM {raw_table}
        WHERE regexp_full_match(bidding_timestamp, '[-+0-9][0-9]{{9}}')
          AND length(trader_id) = 36 AND length(vehicle_id) = 36"""


def _specialisations_sql(raw_table: str) -> str:
    return f"""
        SELECT DISTINCT trader_id, unnest(string_split(rtrim(specialised_categories, '/'), '/')) AS category
        FROM {raw_table} WHERE length(trader_id) = 36 AND rtrim(specialised_categories, '/') <> ''"""


_SHARED_CTES = {
    "bid_records": _parse_records_sql(
        "bid_lines", "bidding_timestamp", "trader_id", "vehicle_id"
    ),
    "trader_records": _parse_records_sql(
        "trader_lines", "trader_id", "specialised_categories"
    ),
    "valid_rows": f"SELECT *, {second('delivered_at')} AS delivered_second FROM ({_valid_bids_sql('bids')})",
    "clean_bids": "SELECT DISTINCT bid_time, trader_id, vehicle_id FROM valid_rows",
    "file_bids": f"SELECT DISTINCT bid_time, trader_id, vehicle_id FROM ({_valid_bids_sql('bid_records')})",
    "merged_bids": "FROM clean_bids UNION FROM file_bids",
    "entries": "SELECT DISTINCT trader_id, vehicle_id FROM clean_bids",
    "specialised": _specialisations_sql("traders"),
    "file_specialised": _specialisations_sql("trader_records"),
    "full_ranking": """
        SELECT trader_id, category, count(*) AS category_value,
               row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, trader_id DESC)::INTEGER AS trader_rank
        FROM clean_bids JOIN specialised USING (trader_id) GROUP BY trader_id, category""",
    "parsed": f"""
        WITH texts AS (SELECT *, try(decode(value)) AS text FROM vehicle_messages),
        documents AS (
            SELECT *, CASE WHEN NOT json_valid(text) THEN NULL WHEN json_type(text) = 'OBJECT' THEN text END AS document
            FROM texts
        )
        SELECT message_id, sent_at, {second("sent_at")} AS sent_second, document IS NOT NULL AS is_object,
               {_json_field_sql("vehicle_id")} AS vehicle_id, {_json_field_sql("category")} AS category,
               {_json_field_sql("brand")} AS brand, {_json_field_sql("model")} AS model,
               {_json_integer_sql("year")} AS model_year, {_json_integer_sql("mileage")} AS mileage
        FROM documents""",
    "auctions": """
        SELECT vehicle_id, category, sent_at, sent_second AS opened_second FROM parsed WHERE vehicle_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY sent_at, message_id) = 1""",
    "newest": "FROM ranked_traders WHERE processed_timestamp = (SELECT max(processed_timestamp) FROM ranked_traders)",
    "run_times": "SELECT DISTINCT processed_timestamp FROM ranked_traders",
    "places": r"""
        SELECT processed_timestamp, category, trader_id, min(place)::INTEGER AS list_rank
        FROM (SELECT *, unnest(pieces) AS trader_id, generate_subscripts(pieces, 1) AS place
              FROM (SELECT *, string_split(regexp_replace(category_top_traders, '^\[|\]$', '', 'g'), ', ') AS pieces
                    FROM ranked_traders))
        WHERE trader_id <> '' GROUP BY ALL""",
    "invitations": """
        SELECT vehicle_id, trader_id, category, list_rank, opened_second
        FROM auctions ASOF JOIN run_times ON sent_at >= processed_timestamp
        JOIN places USING (processed_timestamp, category)""",
    "verdicts": """
        SELECT trader_id, lower(trim(verdict, ' ')) <> 'cleared' AS is_offender FROM account_reviews
        WHERE lower(trim(verdict, ' ')) IN ('cleared', 'sham', 'scripted')
        QUALIFY row_number() OVER (PARTITION BY trader_id ORDER BY reviewed_at DESC, review_id DESC) = 1""",
    "pairs": """
        WITH sized AS (SELECT *, count(*) OVER (PARTITION BY trader_id) AS size FROM entries)
        SELECT a.trader_id AS trader_a, b.trader_id AS trader_b, count(*) AS shared_vehicles,
               count(*) / (a.size + b.size - count(*)) AS jaccard, least(a.size, b.size) AS smaller_size
        FROM sized a JOIN sized b ON a.vehicle_id = b.vehicle_id AND a.trader_id < b.trader_id
        GROUP BY a.trader_id, b.trader_id, a.size, b.size""",
}


def build_query(query: str) -> str:
    """Prepend the shared CTEs that the query references, directly or transitively."""
    ctes: list[str] = []
    for name, definition in reversed(_SHARED_CTES.items()):
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *ctes)):
            ctes.insert(0, f"{name} AS MATERIALIZED ({definition})")
    return f"WITH {',\n'.join(ctes)}\nFROM ({query})" if ctes else query
