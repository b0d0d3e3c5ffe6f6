"""Time conversions, all in UTC and floored, never rounded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant that names its zone: Z or a numeric offset.
ISO_INSTANT_WITH_ZONE = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)$")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_date_of_millis(ms: Column | str) -> Column:
    """The UTC calendar date of epoch milliseconds."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(c / F.lit(86_400_000)).cast("int"))


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, floored."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def from_millis(ms: Column | str) -> Column:
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Decimal epoch seconds (up to nine places) to a timestamp, floored to microseconds."""
    return F.timestamp_micros(F.floor(seconds * F.lit(1_000_000)).cast("long"))


def iso_instant(text: Column) -> Column:
    """An ISO-8601 string with an explicit zone as a timestamp; NULL otherwise."""
    return F.when(text.rlike(ISO_INSTANT_WITH_ZONE), text.try_cast("timestamp"))


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def to_millis(value: dt.datetime) -> int:
    """Epoch milliseconds of a Python datetime (naive values are read as UTC)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return (value - EPOCH) // dt.timedelta(milliseconds=1)


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp literal that does not depend on the session zone."""
    return F.timestamp_micros(F.lit(to_millis(value) * 1000))


def utc(value: dt.datetime) -> dt.datetime:
    """The same instant in UTC (naive values are read as UTC)."""
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)
