"""Strict parsers for the time texts found in the feeds.

Each parser checks the exact text shape with a regular expression and then
reads the value with a ``try_`` function, so an impossible calendar value
(30 February) is also caught.  The ``try_`` forms return null instead of
raising, whatever the session's ANSI setting; callers decide whether a null
means "reject the row" or "fail the job" (see :func:`require`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes of the feeds.
ISO_Z = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:[0-5]\dZ\z"          # 2025-01-28T00:00:00Z
ISO_UTC_OFFSET = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:[0-5]\d\+00:00\z"  # 2025-01-28T00:00:00+00:00
ISO_DATE = r"\A\d{4}-\d{2}-\d{2}\z"                               # 2025-01-28


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _timestamp_from_prefix(text: Column) -> Column:
    """Read a naive timestamp from the first 19 characters, yyyy-MM-ddTHH:mm:ss; null if there is no such time."""
    return F.substring(text, 1, 19).try_cast("timestamp_ntz")


def try_parse_iso_z(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` text to a naive UTC timestamp; null when malformed."""
    text = _col(c)
    return F.when(text.rlike(ISO_Z), _timestamp_from_prefix(text))


def try_parse_weather_time(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+00:00`` text to a naive UTC timestamp; null otherwise.

    Any other offset (``+01:00``) is treated as malformed, not converted.
    """
    text = _col(c)
    return F.when(text.rlike(ISO_UTC_OFFSET), _timestamp_from_prefix(text))


def try_parse_date(c) -> Column:
    """``yyyy-MM-dd`` text to a date; null when malformed."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def require(parsed: Column, source, what: str) -> Column:
    """Fail the query on a non-null source whose parse is null.

    A null source stays null.  Used where a malformed value must stop the job
    rather than be quarantined.
    """
    text = _col(source)
    return (F.when(text.isNull() | parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"malformed {what}: "), text.cast("string")))))


def parse_settlement_date(c="settlementDate") -> Column:
    """Settlement date text to a date, failing the job on malformed text."""
    return require(try_parse_date(c), c, "settlementDate")


def parse_start_time(c="startTime") -> Column:
    """Reading start time text (trailing ``Z``) to a naive UTC timestamp, failing on malformed text."""
    return require(try_parse_iso_z(c), c, "timestamp")


def utc_literal(value) -> Column:
    """A naive-UTC timestamp literal from a ``datetime`` or ISO text.

    Times with an offset are converted to UTC first; naive ones are taken as UTC.
    Passing text avoids PySpark's conversion of naive datetimes through the
    local zone.
    """
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def date_literal(value) -> Column:
    """A date literal from a ``date`` or ``yyyy-MM-dd`` text."""
    return F.lit(str(value)).cast("date")


def ingest_time(value=None) -> Column:
    """The ingest timestamp stamped on loaded rows: one value per query.

    ``None`` means the current UTC time, read once on the driver.
    """
    if value is None:
        value = _dt.datetime.now(_dt.timezone.utc)
    return utc_literal(value)


def floor_hour(c) -> Column:
    """Truncate a naive timestamp to the start of its hour, independent of the session zone."""
    ts = _col(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
