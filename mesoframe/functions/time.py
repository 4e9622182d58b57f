"""Instants, UTC dates and report windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 instant: date, 'T', time with optional seconds and fraction, and an
# offset ('Z', +hh, +hhmm or +hh:mm).  Text without an offset is read as UTC.
ISO_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


def iso_instant(text: Column) -> Column:
    """Parse ISO 8601 text to a timestamp; anything else (or an impossible
    calendar value) gives null.  Text without an offset is taken as UTC."""
    # A bare date ends like an offset, so the offset is sought behind the time.
    with_offset = F.when(text.rlike(r"T.*" + ISO_OFFSET_PATTERN), text).otherwise(
        F.concat(text, F.lit("Z"))
    )
    # The parser wants seconds.
    whole = F.regexp_replace(with_offset, r"(T[0-9]{2}:[0-9]{2})(?=[Z+-])", "$1:00")
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(whole))


def as_of_instant(as_of: str | dt.datetime) -> dt.datetime:
    """Normalise a run instant to an aware UTC datetime."""
    if isinstance(as_of, str):
        text = as_of.strip().replace(" ", "T")
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        value = dt.datetime.fromisoformat(text)
    else:
        value = as_of
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant_literal(as_of: str | dt.datetime) -> Column:
    """The run instant as a timestamp literal (folded by the optimizer); the
    text carries its offset, so the session time zone does not matter."""
    value = as_of_instant(as_of)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f+00:00")).cast("timestamp")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day (0-23) of an instant, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")


def previous_week(as_of: str | dt.datetime) -> tuple[dt.date, dt.date]:
    """Monday and Sunday of the ISO week before the one holding as_of's UTC date."""
    day = as_of_instant(as_of).date()
    monday = day - dt.timedelta(days=day.weekday())
    return monday - dt.timedelta(days=7), monday - dt.timedelta(days=1)


def utc_text(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC (shifted from
    the session zone, in which ``date_format`` renders)."""
    shifted = F.to_utc_timestamp(ts, F.current_timezone())
    return F.date_format(shifted, "yyyy-MM-dd'T'HH:mm:ss'Z'")
