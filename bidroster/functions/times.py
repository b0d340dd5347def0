"""Date and time helpers for epoch seconds. All use UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def instant(text: str) -> int:
    """Parse an ISO date or timestamp into epoch seconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return int(parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp())


def period(epoch_seconds: Column | str, length: int) -> Column:
    """Return the index of the `length`-second period containing the timestamp. Period 0 starts at the epoch."""
    return F.floor(
        (F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds)
        / length
    )


def utc_date(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(period(epoch_seconds, DAY).cast("int"))


def utc_monday(epoch_seconds: Column | str) -> Column:
    """Return the Monday of the UTC week containing the timestamp."""
    return F.trunc(utc_date(epoch_seconds), "week")
