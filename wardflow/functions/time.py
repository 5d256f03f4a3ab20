"""UTC calendar helpers that do not depend on the session time zone.

Each works on the epoch value of the instant, so ``utc_date`` and ``utc_hour`` give the
same answer on any cluster, whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of the instant in UTC."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def hour_floor(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def day_index(ts: Column) -> Column:
    """Whole UTC days since the epoch; a coarse time bucket."""
    return F.floor(F.unix_seconds(ts) / 86400)


def to_instant(value: str | datetime) -> datetime:
    """An ISO-8601 UTC text such as ``2024-06-01T00:00:00Z`` as an aware datetime."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    parsed = datetime.fromisoformat(value.replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def parse_instant(value: str | datetime) -> Column:
    """A UTC instant literal as a timestamp column."""
    return F.lit(to_instant(value))
