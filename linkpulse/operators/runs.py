"""Simulation runs: stretches of instants separated by gaps.

Vehicle names restart in every run, so per-vehicle answers over several runs
must keep runs apart. A run starts at an instant with no other instant in the
``gap`` seconds before it and ends at one with none in the ``gap`` seconds
after it.

Both tests are equi-joins on ``floor(epoch / gap)`` buckets (a neighbour can
only be in the same or the adjacent bucket), so they run distributed. Only
the run boundaries, two rows per run, are numbered in order; rows are then
assigned to runs by an equi-join on the day, followed by a range check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.config import checkpoint_root
from linkpulse.operators.distance import vehicle_distance
from linkpulse.operators.positions import is_road

_DAY_SECONDS = 86_400


def _instants(df: DataFrame, gap: int) -> DataFrame:
    micros = F.unix_micros(F.col("time"))
    return (
        df.where(F.col("time").isNotNull())
        .select("time")
        .distinct()
        .select("time", micros.alias("us"), F.expr(f"floor(unix_seconds(time) / {gap})").alias("b"))
    )


def _isolated(instants: DataFrame, gap: int, before: bool) -> DataFrame:
    """Instants with no other instant within ``gap`` seconds before (or after) them."""
    shift = -1 if before else 1
    neighbours = instants.select(
        F.col("us").alias("near_us"), F.explode(F.array(F.col("b"), F.col("b") - shift)).alias("nb")
    )
    if before:
        near = (F.col("near_us") < F.col("us")) & (F.col("near_us") >= F.col("us") - gap * 1_000_000)
    else:
        near = (F.col("near_us") > F.col("us")) & (F.col("near_us") <= F.col("us") + gap * 1_000_000)
    return instants.join(neighbours, (F.col("b") == F.col("nb")) & near, "left_anti").select("time")


def identify_runs(df: DataFrame, gap: int = 300) -> DataFrame:
    """One row per run: ``run_id`` (from 1 in time order), ``run_start``, ``run_end``.

    The distinct instants and the runs are checkpointed, so the store is
    scanned once for them and later joins reuse the small results.
    """
    checkpoint_root(df.sparkSession)
    inst = _instants(df, gap).checkpoint()
    order = Window.orderBy("time")
    starts = _isolated(inst, gap, before=True).select(F.col("time").alias("run_start"), F.row_number().over(order).alias("run_id"))
    ends = _isolated(inst, gap, before=False).select(F.col("time").alias("run_end"), F.row_number().over(order).alias("run_id"))
    return starts.join(ends, "run_id").select(F.col("run_id").cast("bigint"), "run_start", "run_end").checkpoint()


def _day(c):
    return F.floor(F.unix_seconds(c) / _DAY_SECONDS)


def assign_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach ``run_id`` and ``run_start`` to each row with a time.

    Each run is listed under every UTC day it touches, and rows meet it by
    an equi-join on their day, so no row is compared with unrelated runs.
    """
    spans = runs.select(
        "run_id",
        "run_start",
        "run_end",
        F.explode(F.sequence(_day(F.col("run_start")), _day(F.col("run_end")))).alias("_day"),
    )
    rows = df.where(F.col("time").isNotNull()).withColumn("_day", _day(F.col("time")))
    joined = rows.join(spans, "_day")
    return joined.where(F.col("time").between(F.col("run_start"), F.col("run_end"))).drop("_day", "run_end")


def run_summary(raw: DataFrame, gap: int = 300) -> DataFrame:
    """Per run: its first and last instant, stored rows and distinct named vehicles."""
    runs = identify_runs(raw, gap)
    stats = assign_runs(raw, runs).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("name").alias("vehicles")
    )
    return runs.join(stats, "run_id").select("run_id", "run_start", "run_end", "rows", "vehicles")


def run_farthest_vehicle(raw: DataFrame, gap: int = 300) -> DataFrame:
    """Per run, the vehicle with the largest distance (+1.0 offset), ties to the smallest name."""
    rows = assign_runs(raw.where(F.col("name").isNotNull()), identify_runs(raw, gap))
    totals = vehicle_distance(rows, trip_end="offset", by=("run_start", "name"))
    best = F.min_by(F.struct("name", "total_distance"), F.struct(-F.col("total_distance"), F.col("name")))
    return totals.groupBy("run_start").agg(best.alias("b")).select("run_start", "b.name", "b.total_distance")


def od_flow_per_run(raw: DataFrame, gap: int = 300) -> DataFrame:
    """Distinct vehicles per run and origin-destination pair (null origins are values)."""
    rows = assign_runs(raw.where(F.col("name").isNotNull()), identify_runs(raw, gap))
    return rows.groupBy("run_start", "origin", "destination").agg(F.countDistinct("name").alias("vehicles"))


def link_traffic_per_run(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct vehicles and mean speed of each road link per run; rows that a restart stored again count once."""
    rows = raw.where(is_road(F.col("link"))).drop("batch_id").distinct()
    return assign_runs(rows, runs).groupBy("run_id", "link").agg(F.countDistinct("name").alias("vehicles"), F.avg("speed").alias("mean_speed"))


def run_to_run_variation(raw: DataFrame, gap: int = 300) -> DataFrame:
    """Mean vehicles and speed of each road link over all runs, with the standard errors of these means.

    A run without a row on the link counts as one with no vehicles and has no
    speed. An error needs two runs.
    """
    runs = identify_runs(raw, gap)
    n = runs.select(F.count("*")).scalar()
    sums = link_traffic_per_run(raw, runs).groupBy("link").agg(
        F.sum("vehicles").alias("total"), F.sum(F.col("vehicles") * F.col("vehicles")).alias("squares"), F.count("mean_speed").alias("speed_runs"),
        F.avg("mean_speed").alias("mean_speed"), F.stddev_samp("mean_speed").alias("deviation"),
    ).withColumn("runs", n)
    spread = F.sqrt(F.greatest(F.col("squares") - F.col("total") * F.col("total") / F.col("runs"), F.lit(0.0)) / (F.col("runs") - 1))
    return sums.select(
        "link", "runs", (F.col("total") / F.col("runs")).alias("mean_vehicles"),
        F.when(F.col("runs") > 1, F.round(spread / F.sqrt("runs"), 3)).alias("vehicles_error"), "speed_runs", "mean_speed",
        F.when(F.col("speed_runs") > 1, F.round(F.col("deviation") / F.sqrt("speed_runs"), 3)).alias("speed_error"),
    )


def compare_runs(raw: DataFrame, gap: int = 300) -> DataFrame:
    """Vehicles and mean speed of each road link per run, beside those of the run before.

    Rows that a restart stored again count once. A link seen in only one of two
    runs has no vehicles and no speed in the other; the first run has none before.
    """
    runs = identify_runs(raw, gap)
    per_run = link_traffic_per_run(raw, runs)
    # Each figure is its own run's and the next one's "previous".
    now = F.struct(F.col("run_id").alias("run_id"), F.col("vehicles").alias("vehicles"), F.col("mean_speed").alias("mean_speed"), F.lit(0).cast("bigint").alias("pv"), F.lit(None).cast("double").alias("ps"))
    later = F.struct((F.col("run_id") + 1).alias("run_id"), F.lit(0).cast("bigint").alias("vehicles"), F.lit(None).cast("double").alias("mean_speed"), F.col("vehicles").alias("pv"), F.col("mean_speed").alias("ps"))
    both = per_run.select("link", F.inline(F.array(now, later))).groupBy("run_id", "link").agg(
        F.max("vehicles").alias("vehicles"), F.max("mean_speed").alias("mean_speed"),
        F.max("pv").alias("previous_vehicles"), F.max("ps").alias("previous_mean_speed"),
    )
    return both.join(runs.where("run_id > 1").select("run_id", "run_start"), "run_id").select(
        "run_start", "link", "vehicles", "mean_speed", "previous_vehicles", "previous_mean_speed",
        (F.col("mean_speed") - F.col("previous_mean_speed")).alias("speed_change"),
    )


# Reference SQL (DuckDB), gap 300 seconds.

_RUNS = """
t AS (SELECT DISTINCT time FROM raw_positions WHERE time IS NOT NULL),
g AS (SELECT time, CASE WHEN lag(time) OVER (ORDER BY time) IS NULL
                         OR time - lag(time) OVER (ORDER BY time) > INTERVAL 300 SECOND THEN 1 ELSE 0 END AS nw FROM t),
r AS (SELECT time, sum(nw) OVER (ORDER BY time) AS run_id FROM g),
runs AS (SELECT run_id, min(time) AS run_start, max(time) AS run_end FROM r GROUP BY run_id),
rr AS (SELECT p.*, runs.run_id, runs.run_start FROM raw_positions p JOIN r ON p.time = r.time JOIN runs ON r.run_id = runs.run_id)"""

RUN_IDENTIFICATION_SQL = f"""
WITH {_RUNS}
SELECT runs.run_id, run_start, run_end, count(*) AS rows, count(DISTINCT name) AS vehicles
FROM rr JOIN runs USING (run_id, run_start) GROUP BY runs.run_id, run_start, run_end
"""

RUN_LONGEST_DISTANCE_VEHICLE_SQL = f"""
WITH {_RUNS},
l AS (SELECT run_start, name, link, max(position) AS mp FROM rr WHERE name IS NOT NULL GROUP BY ALL),
v AS (SELECT run_start, name, coalesce(sum(CAST(mp AS DOUBLE)), 0) + 1.0 AS total_distance FROM l GROUP BY ALL)
SELECT run_start, name, total_distance FROM (
    SELECT *, row_number() OVER (PARTITION BY run_start ORDER BY total_distance DESC, name) AS rn FROM v)
WHERE rn = 1
"""

OD_FLOW_BETWEEN_BOUNDARIES_SQL = f"""
WITH {_RUNS}
SELECT run_start, origin, destination, count(DISTINCT name) AS vehicles
FROM rr WHERE name IS NOT NULL GROUP BY ALL
"""

COMPARE_RUNS_SQL = f"""
WITH {_RUNS},
d AS (SELECT DISTINCT * EXCLUDE (batch_id) FROM rr WHERE link NOT IN ('trip_end', 'waiting_at_origin_node')),
s AS (SELECT run_id, link, count(DISTINCT name) AS vehicles, avg(speed) AS mean_speed FROM d GROUP BY ALL),
k AS (SELECT run_id, link FROM s UNION SELECT run_id + 1, link FROM s)
SELECT r.run_start, k.link, coalesce(a.vehicles, 0) AS vehicles, a.mean_speed, coalesce(b.vehicles, 0) AS previous_vehicles,
       b.mean_speed AS previous_mean_speed, a.mean_speed - b.mean_speed AS speed_change
FROM k JOIN runs r ON r.run_id = k.run_id LEFT JOIN s a ON a.run_id = k.run_id AND a.link = k.link
LEFT JOIN s b ON b.run_id = k.run_id - 1 AND b.link = k.link
WHERE k.run_id > 1
"""

RUN_TO_RUN_VARIATION_SQL = f"""
WITH {_RUNS},
d AS (SELECT DISTINCT * EXCLUDE (batch_id) FROM rr WHERE link NOT IN ('trip_end', 'waiting_at_origin_node')),
s AS (SELECT run_id, link, count(DISTINCT name) AS vehicles, avg(speed) AS mean_speed FROM d GROUP BY ALL),
f AS (SELECT l.link, coalesce(s.vehicles, 0) AS vehicles, s.mean_speed
      FROM (SELECT DISTINCT link FROM s) l CROSS JOIN runs r LEFT JOIN s ON s.link = l.link AND s.run_id = r.run_id)
SELECT link, count(*) AS runs, avg(vehicles) AS mean_vehicles, round(stddev_samp(vehicles) / sqrt(count(*)), 3) AS vehicles_error,
       count(mean_speed) AS speed_runs, avg(mean_speed) AS mean_speed, round(stddev_samp(mean_speed) / sqrt(count(mean_speed)), 3) AS speed_error
FROM f GROUP BY link
"""
