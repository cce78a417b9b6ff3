"""Column functions for instants: offsets, wire text and query bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkpulse.schemas import BOUND_TIME_FORMAT, WIRE_TIME_READ_FORMAT, WIRE_TIME_WRITE_FORMAT


def as_utc(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text (naive = UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def parse_bound(text: str) -> dt.datetime:
    """Parse a day-first ``dd/mm/yyyy HH:MM:SS`` query bound as UTC.

    Unpadded fields are accepted; anything else raises ``ValueError`` before a
    query is built.
    """
    if not isinstance(text, str):
        raise ValueError(f"time bound must be text, got {text!r}")
    return dt.datetime.strptime(text.strip(), BOUND_TIME_FORMAT).replace(
        tzinfo=dt.timezone.utc
    )


def ts_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal Catalyst can fold and push to the Parquet scan."""
    iso = as_utc(value).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.expr(f"TIMESTAMP'{iso}+00:00'")


def date_literal(value: dt.datetime | str) -> Column:
    """The UTC calendar date of an instant, as a date literal."""
    return F.expr(f"DATE'{as_utc(value).date().isoformat()}'")


def offset_to_time(offset_seconds: Column, start: dt.datetime | str) -> Column:
    """``start`` plus the whole seconds of an offset (fractions dropped)."""
    epoch = int(as_utc(start).timestamp())
    return F.timestamp_seconds(F.lit(epoch) + F.floor(offset_seconds))


def format_wire_time(c: Column) -> Column:
    """Format an instant as zero-padded day-first wire text."""
    return F.date_format(c, WIRE_TIME_WRITE_FORMAT)


def parse_wire_time(c: Column) -> Column:
    """Parse day-first wire text, padded or not; invalid or impossible dates give null."""
    return F.try_to_timestamp(c, F.lit(WIRE_TIME_READ_FORMAT))


def utc_date(c: Column) -> Column:
    """The UTC calendar date of an instant (the session zone is UTC)."""
    return F.to_date(c)


def epoch_micros(c: Column) -> Column:
    """Microseconds since the epoch, for exact arithmetic on instants."""
    return F.unix_micros(c)
