"""Explicit schemas for all inputs. Nothing is inferred, and raw fields remain strings until they are validated."""

BID_FIELDS = ("bidding_timestamp", "trader_id", "vehicle_id")
TRADER_FIELDS = ("trader_id", "specialised_categories")

DELIVERED_BIDS_SCHEMA = "bidding_timestamp string, trader_id string, vehicle_id string, delivered_at timestamp"
TRADERS_SCHEMA = "trader_id string, name string, specialised_categories string"
LINES_SCHEMA = "line string"
MESSAGES_SCHEMA = "message_id bigint, sent_at timestamp, value binary"
RANKED_LISTS_SCHEMA = "category string, category_top_traders string"
SNAPSHOTS_SCHEMA = f"{RANKED_LISTS_SCHEMA}, processed_timestamp timestamp"
CATEGORIES_SCHEMA = "category string"
REVIEWS_SCHEMA = (
    "review_id bigint, trader_id string, reviewed_at timestamp, verdict string"
)


def build_string_schema(*fields: str) -> str:
    """Build a DDL schema in which every field is a string."""
    return ", ".join(f"{field} string" for field in fields)
