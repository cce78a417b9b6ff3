"""Data-quality reports and audits over the export, the topic and the stores.

Each report is one or two aggregations with conditional counts, so it reads
its input once and shuffles only partial counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.operators.positions import tick_offset
from linkpulse.schemas import HORIZON_SECONDS, SENTINEL_LINKS, TICK_SECONDS, TRIP_END_LINK, WAITING_LINK


def _unpivot(row: DataFrame, names: list[str], key: str, value: str) -> DataFrame:
    """Turn a one-row DataFrame of counts into ``key, value`` rows."""
    return row.unpivot([], names, key, value)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type name, non-null count, and the table's row count.

    A NaN is a value, so it counts as non-null.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[
            F.struct(F.lit(f.dataType.simpleString()).alias("dtype"), F.count(F.col(f.name)).alias("non_null")).alias(f.name)
            for f in df.schema.fields
        ],
    )
    profile = counts.unpivot(["_rows"], df.columns, "column_name", "p")
    return profile.select("column_name", "p.dtype", "p.non_null", F.col("_rows").alias("total_rows"))


def trajectory_quality(trajectories: DataFrame) -> DataFrame:
    """Counts of the export's known defects, one row per issue (always eight rows)."""
    o = tick_offset(F.col("t"))
    link = F.col("link")

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    counts = trajectories.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.countDistinct("idx")).alias("repeated_idx"),
        n(F.pmod(o, F.lit(TICK_SECONDS)) != 0).alias("off_grid"),
        n((o < 0) | (o >= HORIZON_SECONDS)).alias("outside_horizon"),
        n(link == WAITING_LINK).alias("waiting"),
        n(link == TRIP_END_LINK).alias("trip_end"),
        n(link.isNull()).alias("null_link"),
        n(F.col("v").isNull()).alias("null_speed"),
    )
    issues = ["rows", "repeated_idx", "off_grid", "outside_horizon", "waiting", "trip_end", "null_link", "null_speed"]
    return _unpivot(counts, issues, "issue", "rows")


def unknown_links(tables: dict[str, DataFrame], road_links: DataFrame) -> DataFrame:
    """Link values that are neither a road of the network nor a sentinel, per source table."""
    known = road_links.select("link")
    parts = []
    for source, df in tables.items():
        counts = (
            df.where(F.col("link").isNotNull() & ~F.col("link").isin(*SENTINEL_LINKS))
            .groupBy("link")
            .agg(F.count(F.lit(1)).alias("rows"))
            .join(known, "link", "left_anti")
        )
        parts.append(counts.select(F.lit(source).alias("source"), "link", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def position_out_of_range(raw: DataFrame, road_links: DataFrame) -> DataFrame:
    """Stored rows on known roads with a position outside the link or a negative speed."""
    rows = raw.join(road_links.select("link", "length"), "link", "inner")
    bad = (F.col("position") < 0) | (F.col("position") > F.col("length")) | (F.col("speed") < 0)
    return rows.where(bad).select(*raw.columns, "length")


def store_consistency(raw: DataFrame, stats: DataFrame) -> DataFrame:
    """(time, link) keys whose raw row count differs from the stored statistics' count.

    Both sides are unioned and summed per key (reduced on the map side), so
    a null link groups with itself and no join on nullable keys is needed.
    """
    r = raw.where(F.col("time").isNotNull()).select("time", "link", F.lit(1).cast("bigint").alias("r"), F.lit(0).cast("bigint").alias("s"))
    s = stats.where(F.col("time").isNotNull()).select("time", "link", F.lit(0).cast("bigint").alias("r"), F.col("vcount").alias("s"))
    both = r.unionByName(s).groupBy("time", "link").agg(F.sum("r").alias("raw_rows"), F.sum("s").alias("stats_vcount"))
    return both.where(F.col("raw_rows") != F.col("stats_vcount"))


def split_ticks(stats: DataFrame) -> DataFrame:
    """(time, link) keys whose statistics are spread over several stored rows."""
    return (
        stats.where(F.col("time").isNotNull())
        .groupBy("time", "link")
        .agg(
            F.count(F.lit(1)).alias("partial_rows"),
            F.countDistinct("batch_id").alias("batches"),
            F.sum("vcount").alias("vcount"),
        )
        .where(F.col("partial_rows") > 1)
    )


def restart_dedupe(raw: DataFrame) -> DataFrame:
    """One row per group of rows equal outside ``batch_id``, keeping the earliest batch id."""
    shared = [c for c in raw.columns if c != "batch_id"]
    return raw.groupBy(*shared).agg(F.min("batch_id").alias("batch_id")).select(*raw.columns)


# Reference SQL (DuckDB).

TRAJECTORY_QUALITY_REPORT_SQL = """
WITH c AS (SELECT count(*) AS rows_, count(*) - count(DISTINCT idx) AS repeated_idx,
                  count(*) FILTER (WHERE CAST(floor(t) AS BIGINT) % 5 <> 0) AS off_grid,
                  count(*) FILTER (WHERE floor(t) < 0 OR floor(t) >= 3600) AS outside_horizon,
                  count(*) FILTER (WHERE link = 'waiting_at_origin_node') AS waiting,
                  count(*) FILTER (WHERE link = 'trip_end') AS trip_end,
                  count(*) FILTER (WHERE link IS NULL) AS null_link,
                  count(*) FILTER (WHERE v IS NULL) AS null_speed
           FROM trajectories)
SELECT 'rows', rows_ FROM c UNION ALL SELECT 'repeated_idx', repeated_idx FROM c
UNION ALL SELECT 'off_grid', off_grid FROM c UNION ALL SELECT 'outside_horizon', outside_horizon FROM c
UNION ALL SELECT 'waiting', waiting FROM c UNION ALL SELECT 'trip_end', trip_end FROM c
UNION ALL SELECT 'null_link', null_link FROM c UNION ALL SELECT 'null_speed', null_speed FROM c
"""

UNKNOWN_LINKS_SQL = """
SELECT source, link, count(*) AS rows FROM (
    SELECT 'trajectories' AS source, link FROM trajectories
    UNION ALL SELECT 'raw_positions', link FROM raw_positions
    UNION ALL SELECT 'link_batch_stats', link FROM link_batch_stats) u
WHERE link IS NOT NULL AND link NOT IN ('trip_end', 'waiting_at_origin_node')
  AND link NOT IN (SELECT link FROM road_links)
GROUP BY source, link
"""

POSITION_OUT_OF_RANGE_SQL = """
SELECT p.name, p.origin, p.destination, p.time, p.link, p.position, p.spacing, p.speed,
       p.batch_id, p.event_date, r.length
FROM raw_positions p JOIN road_links r ON p.link = r.link
WHERE p.position < 0 OR p.position > r.length OR p.speed < 0
"""

STORE_CONSISTENCY_CHECK_SQL = """
WITH r AS (SELECT time, link, count(*) AS n FROM raw_positions WHERE time IS NOT NULL GROUP BY ALL),
s AS (SELECT time, link, sum(vcount) AS n FROM link_batch_stats WHERE time IS NOT NULL GROUP BY ALL)
SELECT coalesce(r.time, s.time) AS time, coalesce(r.link, s.link) AS link,
       coalesce(r.n, 0) AS raw_rows, CAST(coalesce(s.n, 0) AS BIGINT) AS stats_vcount
FROM r FULL OUTER JOIN s ON r.time = s.time AND r.link IS NOT DISTINCT FROM s.link
WHERE coalesce(r.n, 0) <> coalesce(s.n, 0)
"""

SPLIT_TICK_AUDIT_SQL = """
SELECT time, link, count(*) AS partial_rows, count(DISTINCT batch_id) AS batches,
       CAST(sum(vcount) AS BIGINT) AS vcount
FROM link_batch_stats WHERE time IS NOT NULL GROUP BY time, link HAVING count(*) > 1
"""

RAW_RESTART_DEDUPE_SQL = """
SELECT name, origin, destination, time, link, position, spacing, speed, min(batch_id) AS batch_id, event_date
FROM raw_positions
GROUP BY name, origin, destination, time, link, position, spacing, speed, event_date
"""
