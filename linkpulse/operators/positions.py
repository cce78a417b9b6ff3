"""From trajectory exports to observations, and selecting observations.

The replay publishes the simulator's rows tick by tick: only offsets on the
5-second grid inside the one-hour horizon are sent (off-grid rows and rows at
the horizon are dropped, not rounded), vehicles still queued at their origin
are left out, and the offset becomes an instant after a chosen start.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.timefmt import date_literal, offset_to_time, ts_literal, utc_date
from linkpulse.schemas import (
    HORIZON_SECONDS,
    POSITION_COLUMNS,
    SENTINEL_LINKS,
    TICK_SECONDS,
    TRIP_END_LINK,
    WAITING_LINK,
)

# Trajectory export column -> wire field.
WIRE_NAMES = {
    "name": "name",
    "orig": "origin",
    "dest": "destination",
    "link": "link",
    "x": "position",
    "s": "spacing",
    "v": "speed",
}


def tick_offset(t: Column) -> Column:
    """Whole-second offset of a logged instant (fractions dropped)."""
    return F.floor(t).cast("bigint")


def on_tick_grid(t: Column, step: int = TICK_SECONDS, horizon: int = HORIZON_SECONDS) -> Column:
    """True for offsets 0, step, ..., below the horizon."""
    o = tick_offset(t)
    return (o >= 0) & (o < horizon) & (F.pmod(o, F.lit(step)) == 0)


def not_waiting(link: Column) -> Column:
    """Drops queued vehicles; a null link is kept (null-safe comparison)."""
    return ~link.eqNullSafe(WAITING_LINK)


def is_road(link: Column) -> Column:
    """A link value that is neither null nor a sentinel."""
    return link.isNotNull() & ~link.isin(*SENTINEL_LINKS)


def is_trip_end(link: Column) -> Column:
    """The finished-trip sentinel link (null-safe)."""
    return link.eqNullSafe(TRIP_END_LINK)


def sample_ticks(trajectories: DataFrame, step: int = TICK_SECONDS, horizon: int = HORIZON_SECONDS) -> DataFrame:
    """Rows the replay sends: on the tick grid and not waiting at the origin."""
    return trajectories.where(on_tick_grid(F.col("t"), step, horizon) & not_waiting(F.col("link")))


def drop_bookkeeping(trajectories: DataFrame) -> DataFrame:
    """Drop the export's row index and platoon size, which are not sent on the wire."""
    return trajectories.drop("idx", "dn")


def rename_to_wire(trajectories: DataFrame) -> DataFrame:
    """Rename export columns to wire field names (``orig`` to ``origin``, ``x`` to ``position``, ...)."""
    return trajectories.withColumnsRenamed({k: v for k, v in WIRE_NAMES.items() if k != v})


def to_positions(trajectories: DataFrame, start: dt.datetime | str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Replayed observations of a trajectory export, in wire names and types.

    ``time`` is ``start`` plus the whole-second offset; position, spacing and
    speed are narrowed to float32 as on the wire; ``idx`` and ``dn`` are
    dropped. ``keep`` carries further export columns along.
    """
    rows = sample_ticks(trajectories).withColumn("time", offset_to_time(F.col("t"), start))
    kept = rows.select(*[F.col(c).alias(f"_keep_{c}") for c in keep], *rows.columns)
    wire = rename_to_wire(drop_bookkeeping(kept))
    measures = {c: F.col(c).cast("float") for c in ("position", "spacing", "speed")}
    return wire.withColumns(measures).select(*POSITION_COLUMNS, *[F.col(f"_keep_{c}").alias(c) for c in keep])


def with_event_date(df: DataFrame) -> DataFrame:
    """Add the UTC date of ``time`` as ``event_date`` (the store's partition)."""
    return df.withColumn("event_date", utc_date(F.col("time")))


def time_range(df: DataFrame, start: dt.datetime, end: dt.datetime, use_event_date: bool = True) -> DataFrame:
    """Rows with ``start <= time <= end``; null times never match.

    With ``use_event_date`` the matching dates are also stated on
    ``event_date`` so a date-partitioned store skips every other folder; the
    null-date folder is still read, so a row whose date was never set is not
    lost. Use it only where ``event_date`` is the UTC date of ``time``.
    """
    cond = F.col("time").between(ts_literal(start), ts_literal(end))
    if use_event_date:
        dates = F.col("event_date").isNull() | F.col("event_date").between(date_literal(start), date_literal(end))
        cond = dates & cond
    return df.where(cond)


def snapshot_at(df: DataFrame, at: dt.datetime, use_event_date: bool = True) -> DataFrame:
    """All observations taken at one instant."""
    cond = F.col("time") == ts_literal(at)
    if use_event_date:
        cond = (F.col("event_date").isNull() | (F.col("event_date") == date_literal(at))) & cond
    return df.where(cond)
