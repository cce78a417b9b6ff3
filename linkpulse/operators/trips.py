"""Vehicle trips from the trajectory export: dwell, routes, turns, travel times.

"Road rows" are rows whose link is neither null nor a sentinel. Per-vehicle
sequences are built with window functions partitioned by vehicle name; a
vehicle's rows are bounded by the length of one simulation hour, so no window
partition grows with the size of the export.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.timefmt import offset_to_time
from linkpulse.operators.positions import is_road, is_trip_end, sample_ticks, tick_offset, to_positions


def road_rows(trajectories: DataFrame) -> DataFrame:
    """Rows on a road: link neither null nor a sentinel."""
    return trajectories.where(is_road(F.col("link")))


def link_dwell(trajectories: DataFrame) -> DataFrame:
    """First and last offset and distinct logged offsets per vehicle and road link."""
    return road_rows(trajectories).groupBy("name", "link").agg(
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
        F.countDistinct("t").alias("samples"),
    )


def mean_link_travel_time(trajectories: DataFrame) -> DataFrame:
    """Vehicles per road link and their mean and longest time between first and last sighting."""
    per_vehicle = road_rows(trajectories).groupBy("name", "link").agg((F.max("t") - F.min("t")).alias("dwell"))
    return per_vehicle.groupBy("link").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.avg("dwell").alias("mean_dwell"),
        F.max("dwell").alias("max_dwell"),
    )


def link_changes(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each vehicle's rows in (t, idx) order with copies and repeats of the previous link dropped.

    Exported copies share ``idx`` and sit next to each other in that order, so
    they are dropped with ``lag`` in the same window pass as the repeats, and
    no separate shuffle for ``distinct`` is needed. Adds ``seq``, the
    position of the row in the vehicle's remaining sequence.
    """
    w = Window.partitionBy("name").orderBy("t", "idx")
    firsts = rows.select("name", "t", "idx", "link", *extra).withColumn("_prev_idx", F.lag("idx").over(w))
    firsts = firsts.where(F.col("_prev_idx").isNull() | (F.col("_prev_idx") != F.col("idx")))
    changes = firsts.withColumn("_prev_link", F.lag("link").over(w)).where(
        F.col("_prev_link").isNull() | (F.col("_prev_link") != F.col("link"))
    )
    return changes.drop("_prev_idx", "_prev_link").withColumn("seq", F.row_number().over(w))


def moves(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Consecutive pairs of a vehicle's link sequence: ``from_*`` and ``to_*`` columns."""
    w = Window.partitionBy("name").orderBy("seq")
    seq = link_changes(rows, extra)
    nxt = [F.lead(c).over(w).alias(f"to_{c}") for c in ("link", *extra)]
    pairs = seq.select("name", *[F.col(c).alias(f"from_{c}") for c in ("link", *extra)], *nxt)
    return pairs.where(F.col("to_link").isNotNull())


def vehicle_routes(trajectories: DataFrame) -> DataFrame:
    """Each vehicle's ordered list of road links, a revisited link appearing again."""
    seq = link_changes(road_rows(trajectories))
    ordered = F.array_sort(F.collect_list(F.struct("seq", "link")))
    return (
        seq.groupBy("name")
        .agg(ordered.alias("_r"))
        .select("name", F.transform("_r", lambda s: s["link"]).alias("route"))
        .withColumn("hops", F.size("route").cast("bigint"))
    )


def turning_movements(trajectories: DataFrame) -> DataFrame:
    """Link-to-link moves over all vehicles, and how many vehicles made each."""
    return (
        moves(road_rows(trajectories))
        .groupBy("from_link", "to_link")
        .agg(F.count(F.lit(1)).alias("moves"), F.countDistinct("name").alias("vehicles"))
    )


def route_continuity(trajectories: DataFrame, road_links: DataFrame) -> DataFrame:
    """Per vehicle, link-to-link moves and those not joined at a network node.

    Only rows on links of the network count. A move from a to b is broken when
    a ends at a different node than the one b starts from.
    """
    on_network = trajectories.join(road_links.select("link", "from_node", "to_node"), "link", "inner")
    pairs = moves(on_network, extra=("from_node", "to_node"))
    per_name = pairs.groupBy("name").agg(
        F.count(F.lit(1)).alias("moves"),
        F.count(F.when(F.col("from_to_node") != F.col("to_from_node"), 1)).alias("broken_moves"),
    )
    names = on_network.select("name").distinct()
    return names.join(per_name, "name", "left").select(
        "name",
        F.coalesce("moves", F.lit(0)).cast("bigint").alias("moves"),
        F.coalesce("broken_moves", F.lit(0)).cast("bigint").alias("broken_moves"),
    )


def trip_summary(trajectories: DataFrame) -> DataFrame:
    """One row per (name, orig, dest): departure, arrival, completion and distance.

    Aggregated first per link (map-side reduced), then per trip.
    """
    road = is_road(F.col("link"))
    per_link = trajectories.groupBy("name", "orig", "dest", "link").agg(
        F.min("t").alias("_min_t"), F.max("x").alias("_max_x")
    )
    return (
        per_link.groupBy("name", "orig", "dest")
        .agg(
            F.min(F.when(road, F.col("_min_t"))).alias("depart_t"),
            F.min(F.when(is_trip_end(F.col("link")), F.col("_min_t"))).alias("arrive_t"),
            F.coalesce(F.sum(F.when(road, F.col("_max_x"))), F.lit(0.0)).alias("distance"),
        )
        .select("name", "orig", "dest", "depart_t", "arrive_t", F.col("arrive_t").isNotNull().alias("completed"), "distance")
    )


def od_travel_time_matrix(trajectories: DataFrame) -> DataFrame:
    """Completed trips per origin-destination pair, with mean and longest travel time."""
    trips = trip_summary(trajectories).where(F.col("depart_t").isNotNull() & F.col("arrive_t").isNotNull())
    travel = F.col("arrive_t") - F.col("depart_t")
    return trips.groupBy("orig", "dest").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(travel).alias("mean_travel"), F.max(travel).alias("max_travel")
    )


def link_flow_rate(trajectories: DataFrame, start: dt.datetime | str, interval: str = "5 minutes") -> DataFrame:
    """Vehicles entering each road link per interval, at their first sighting on it."""
    entries = road_rows(trajectories).groupBy("name", "link").agg(F.min("t").alias("_t"))
    entries = entries.withColumn("entry", offset_to_time(F.col("_t"), start))
    return (
        entries.groupBy(F.window("entry", interval).alias("w"), "link")
        .agg(F.count(F.lit(1)).alias("vehicles"))
        .select(F.col("w.start").alias("window_start"), "link", "vehicles")
    )


def link_travel_time_reliability(trajectories: DataFrame, start: dt.datetime | str, interval: str = "1 hour") -> DataFrame:
    """Spread of vehicles' time on each road link, per interval of entering it.

    Per (name, link) the time on the link is the last minus the first offset
    seen there, and the entry is ``start`` plus the first offset. Per link and
    epoch-aligned interval of entry: vehicles, the median and 95th percentile
    time on the link (exact, linearly interpolated), and the buffer index
    ``(p95 - median) / median``, null when the median is 0. Each group holds
    the vehicles entering one link within one interval.
    """
    per_vehicle = road_rows(trajectories).groupBy("name", "link").agg(
        F.min("t").alias("_first"), (F.max("t") - F.min("t")).alias("dwell")
    )
    entries = per_vehicle.withColumn("entry", offset_to_time(F.col("_first"), start))
    grouped = entries.groupBy(F.window("entry", interval).alias("w"), "link").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.percentile("dwell", 0.5).alias("median_time"),
        F.percentile("dwell", 0.95).alias("p95_time"),
    )
    buffer = F.when(F.col("median_time") > 0, (F.col("p95_time") - F.col("median_time")) / F.col("median_time"))
    return grouped.select(
        F.col("w.start").alias("window_start"), "link", "vehicles", "median_time", "p95_time", buffer.alias("buffer_index")
    )


def first_seen_demand(first_seen: DataFrame, interval: str = "30 seconds") -> DataFrame:
    """Vehicles first seen per origin-destination pair and epoch-aligned interval."""
    return (
        first_seen.groupBy(F.window("first_seen", interval).alias("w"), "origin", "destination")
        .agg(F.count(F.lit(1)).alias("vehicles"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "origin",
            "destination",
            "vehicles",
        )
    )


def od_demand_measured(trajectories: DataFrame, start: dt.datetime | str, interval: str = "30 seconds") -> DataFrame:
    """Measured demand: each vehicle counted where it first appears in the replayed positions."""
    positions = to_positions(trajectories, start)
    first = positions.groupBy("name", "origin", "destination").agg(F.min("time").alias("first_seen"))
    return first_seen_demand(first, interval)


def planned_vs_measured_demand(schedule: DataFrame, trajectories: DataFrame, interval: int = 30) -> DataFrame:
    """Planned and measured vehicles per origin-destination pair and interval of the run, and their difference.

    A trip counts once, with the size of its platoon, where it first appears in
    the replayed positions. Entries exported twice count once, and a side that
    is missing is 0.
    """
    start = lambda seconds: (F.floor(seconds / interval) * interval).cast("int").alias("interval_start")
    planned = schedule.dropDuplicates(["entry_id"]).select(
        "origin", "destination", start(F.col("interval_start")), F.coalesce("planned_vehicles", F.lit(0.0)).alias("planned"), F.lit(0).cast("bigint").alias("measured")
    )
    trips = sample_ticks(trajectories).groupBy("name", "orig", "dest").agg(F.min(tick_offset(F.col("t"))).alias("first"), F.max("dn").alias("dn"))
    measured = trips.select(
        F.col("orig").alias("origin"), F.col("dest").alias("destination"), start(F.col("first")), F.lit(0.0).alias("planned"), F.col("dn").cast("bigint").alias("measured")
    )
    total = planned.unionByName(measured).groupBy("origin", "destination", "interval_start").agg(
        F.sum("planned").alias("planned_vehicles"), F.sum("measured").alias("measured_vehicles")
    )
    return total.select(
        "origin", "destination", "interval_start", (F.col("interval_start") + interval).alias("interval_end"), "planned_vehicles",
        "measured_vehicles", F.round(F.col("measured_vehicles") - F.col("planned_vehicles"), 3).alias("difference"),
    )


def time_space_diagram(trajectories: DataFrame, road_links: DataFrame) -> DataFrame:
    """Distance each vehicle has covered since entering the network, at every observation on a road.

    It is the length of the stretches driven before plus the position on the
    link. A link driven again after another one is a new stretch.
    """
    rows = trajectories.dropDuplicates(["idx"]).join(road_links.select("link", "length"), "link")
    trip = Window.partitionBy("name").orderBy("t", "idx")
    # On the first row of a stretch, the one before it is complete.
    done = F.when(F.lag("link").over(trip) != F.col("link"), F.lag("length").over(trip)).otherwise(0.0)
    before = F.sum("done").over(trip.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("done", done).select("idx", "name", "t", "link", (before + F.col("x")).alias("distance"))


# Reference SQL (DuckDB). Replay start 2026-03-31 23:30:00 UTC.

_ROAD = "link IS NOT NULL AND link NOT IN ('trip_end', 'waiting_at_origin_node')"

VEHICLE_LINK_DWELL_SQL = f"""
SELECT name, link, min(t) AS first_t, max(t) AS last_t, count(DISTINCT t) AS samples
FROM trajectories WHERE {_ROAD} GROUP BY name, link
"""

MEAN_LINK_TRAVEL_TIME_SQL = f"""
SELECT link, count(*) AS vehicles, avg(d) AS mean_dwell, max(d) AS max_dwell
FROM (SELECT name, link, max(t) - min(t) AS d FROM trajectories WHERE {_ROAD} GROUP BY name, link)
GROUP BY link
"""

_SEQ = f"""
d AS (SELECT DISTINCT * FROM trajectories WHERE {_ROAD}),
o AS (SELECT *, lag(link) OVER (PARTITION BY name ORDER BY t, idx) AS prev FROM d),
s AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY t, idx) AS seq
      FROM o WHERE prev IS NULL OR prev <> link)"""

VEHICLE_ROUTES_SQL = f"""
WITH {_SEQ}
SELECT name, list(link ORDER BY seq) AS route, count(*) AS hops FROM s GROUP BY name
"""

TURNING_MOVEMENTS_SQL = f"""
WITH {_SEQ},
m AS (SELECT name, link AS from_link, lead(link) OVER (PARTITION BY name ORDER BY seq) AS to_link FROM s)
SELECT from_link, to_link, count(*) AS moves, count(DISTINCT name) AS vehicles
FROM m WHERE to_link IS NOT NULL GROUP BY from_link, to_link
"""

ROUTE_CONTINUITY_CHECK_SQL = """
WITH d AS (SELECT DISTINCT t.* FROM trajectories t JOIN road_links r ON t.link = r.link),
o AS (SELECT *, lag(link) OVER (PARTITION BY name ORDER BY t, idx) AS prev FROM d),
s AS (SELECT o.name, o.t, o.idx, o.link, r.from_node, r.to_node FROM o JOIN road_links r ON o.link = r.link
      WHERE prev IS NULL OR prev <> o.link),
m AS (SELECT name, to_node AS a_to,
             lead(from_node) OVER (PARTITION BY name ORDER BY t, idx) AS b_from,
             lead(link) OVER (PARTITION BY name ORDER BY t, idx) AS b_link FROM s)
SELECT name, count(b_link) AS moves, count(*) FILTER (WHERE b_link IS NOT NULL AND a_to <> b_from) AS broken_moves
FROM m GROUP BY name
"""

TRIP_SUMMARY_SQL = f"""
WITH l AS (SELECT name, orig, dest, link, min(t) AS mt, max(x) AS mx FROM trajectories GROUP BY ALL)
SELECT name, orig, dest,
       min(mt) FILTER (WHERE {_ROAD}) AS depart_t,
       min(mt) FILTER (WHERE link = 'trip_end') AS arrive_t,
       min(mt) FILTER (WHERE link = 'trip_end') IS NOT NULL AS completed,
       coalesce(sum(mx) FILTER (WHERE {_ROAD}), 0.0) AS distance
FROM l GROUP BY name, orig, dest
"""

OD_TRAVEL_TIME_MATRIX_SQL = f"""
WITH p AS (SELECT name, orig, dest,
                  min(t) FILTER (WHERE {_ROAD}) AS dep,
                  min(t) FILTER (WHERE link = 'trip_end') AS arr
           FROM trajectories GROUP BY name, orig, dest)
SELECT orig, dest, count(*) AS trips, avg(arr - dep) AS mean_travel, max(arr - dep) AS max_travel
FROM p WHERE dep IS NOT NULL AND arr IS NOT NULL GROUP BY orig, dest
"""

LINK_FLOW_RATE_SQL = f"""
WITH e AS (SELECT name, link,
                  TIMESTAMPTZ '2026-03-31 23:30:00+00' + to_seconds(CAST(floor(min(t)) AS BIGINT)) AS entry
           FROM trajectories WHERE {_ROAD} GROUP BY name, link)
SELECT time_bucket(INTERVAL 5 MINUTE, entry) AS window_start, link, count(*) AS vehicles
FROM e GROUP BY 1, 2
"""

LINK_TRAVEL_TIME_RELIABILITY_SQL = f"""
WITH v AS (SELECT name, link, min(t) AS f, max(t) - min(t) AS d FROM trajectories WHERE {_ROAD} GROUP BY name, link),
e AS (SELECT link, d, TIMESTAMPTZ '2026-03-31 23:30:00+00' + to_seconds(CAST(floor(f) AS BIGINT)) AS entry FROM v),
g AS (SELECT time_bucket(INTERVAL 1 HOUR, entry) AS window_start, link, count(*) AS vehicles,
             quantile_cont(d, 0.5) AS median_time, quantile_cont(d, 0.95) AS p95_time FROM e GROUP BY 1, 2)
SELECT window_start, link, vehicles, median_time, p95_time,
       CASE WHEN median_time > 0 THEN (p95_time - median_time) / median_time END AS buffer_index
FROM g
"""

OD_DEMAND_MEASURED_SQL = """
WITH p AS (SELECT name, orig, dest,
                  TIMESTAMPTZ '2026-03-31 23:30:00+00' + to_seconds(CAST(floor(t) AS BIGINT)) AS time
           FROM trajectories
           WHERE floor(t) >= 0 AND floor(t) < 3600 AND CAST(floor(t) AS BIGINT) % 5 = 0
             AND link IS DISTINCT FROM 'waiting_at_origin_node'),
f AS (SELECT name, orig, dest, min(time) AS fs FROM p GROUP BY name, orig, dest),
b AS (SELECT to_timestamp(floor(epoch(fs) / 30) * 30) AS ws, orig, dest FROM f)
SELECT ws AS window_start, ws + INTERVAL 30 SECOND AS window_end, orig AS origin, dest AS destination,
       count(*) AS vehicles
FROM b GROUP BY ws, orig, dest
"""

PLANNED_VS_MEASURED_DEMAND_SQL = """
WITH p AS (SELECT origin, destination, interval_start // 30 * 30 AS s, sum(coalesce(planned_vehicles, 0)) AS planned
           FROM (SELECT DISTINCT ON (entry_id) * FROM demand_schedule) GROUP BY ALL),
t AS (SELECT name, orig, dest, min(CAST(floor(t) AS INT)) AS o, max(dn) AS dn FROM trajectories
      WHERE floor(t) >= 0 AND floor(t) < 3600 AND CAST(floor(t) AS INT) % 5 = 0 AND link IS DISTINCT FROM 'waiting_at_origin_node'
      GROUP BY name, orig, dest),
m AS (SELECT orig AS origin, dest AS destination, o // 30 * 30 AS s, sum(dn) AS measured FROM t GROUP BY ALL)
SELECT coalesce(p.origin, m.origin) AS origin, coalesce(p.destination, m.destination) AS destination, coalesce(p.s, m.s) AS interval_start,
       coalesce(p.s, m.s) + 30 AS interval_end, coalesce(planned, 0) AS planned_vehicles, CAST(coalesce(measured, 0) AS BIGINT) AS measured_vehicles,
       round(coalesce(measured, 0) - coalesce(planned, 0), 3) AS difference
FROM p FULL JOIN m ON p.origin IS NOT DISTINCT FROM m.origin AND p.destination IS NOT DISTINCT FROM m.destination AND p.s = m.s
"""

TIME_SPACE_DIAGRAM_SQL = """
WITH r AS (SELECT i.*, length FROM (SELECT DISTINCT ON (idx) * FROM trajectories) i JOIN road_links USING (link)),
s AS (SELECT *, CASE WHEN lag(link) OVER w <> link THEN lag(length) OVER w ELSE 0 END AS done FROM r WINDOW w AS (PARTITION BY name ORDER BY t, idx))
SELECT idx, name, t, link, x + sum(done) OVER (PARTITION BY name ORDER BY t, idx ROWS UNBOUNDED PRECEDING) AS distance FROM s
"""
