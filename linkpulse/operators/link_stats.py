"""Per-instant link statistics: count of observations and mean speed.

A micro-batch only sees part of the stream, so the statistics store keeps one
*partial* row per (time, link) and batch, with ``speed_sum`` and
``speed_count`` beside the batch's mean. Readers merge the partials; weighting
batch means by ``vcount`` would be wrong whenever a speed is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.schemas import ROAD_ATTRIBUTE_COLUMNS


def link_stats(positions: DataFrame) -> DataFrame:
    """Rows and mean non-null speed per (time, link); a null link is its own group."""
    return positions.groupBy("time", "link").agg(
        F.count(F.lit(1)).alias("vcount"),
        F.avg("speed").alias("vspeed"),
    )


def partial_link_stats(positions: DataFrame, by: tuple[str, ...] = ("time", "link")) -> DataFrame:
    """Statistics of one batch of rows, with the sums needed to merge them later."""
    return positions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("vcount"),
        F.avg("speed").alias("vspeed"),
        F.sum(F.col("speed").cast("double")).alias("speed_sum"),
        F.count("speed").alias("speed_count"),
    )


def merged_speed(speed_sum: str = "speed_sum", speed_count: str = "speed_count"):
    """Mean speed of merged partial rows: null when no speed was counted."""
    total = F.sum(speed_count)
    return F.when(total > 0, F.coalesce(F.sum(speed_sum), F.lit(0.0)) / total)


def merge_link_stats(stats: DataFrame, by: tuple[str, ...] = ("time", "link")) -> DataFrame:
    """One row per (time, link) from the stored partial rows.

    Rows without a time (undecodable messages) are left out. Every stored
    row counts, including rows a restart wrote again under a new batch id.
    """
    return (
        stats.where(F.col("time").isNotNull())
        .groupBy(*by)
        .agg(F.sum("vcount").alias("vcount"), merged_speed().alias("vspeed"))
    )


def with_link_attributes(df: DataFrame, road_links: DataFrame) -> DataFrame:
    """Attach road attributes by exact link text; sentinels and unknown links get nulls."""
    return df.join(road_links.select("link", *ROAD_ATTRIBUTE_COLUMNS), "link", "left").select(
        *df.columns, *ROAD_ATTRIBUTE_COLUMNS
    )


# Reference SQL (DuckDB) over the tables registered as views of their names.

MERGED_LINK_STATS_CTE = """
merged AS (
    SELECT time, link,
           CAST(sum(vcount) AS BIGINT) AS vcount,
           CASE WHEN sum(speed_count) > 0
                THEN coalesce(sum(speed_sum), 0) / sum(speed_count) END AS vspeed
    FROM link_batch_stats
    WHERE time IS NOT NULL
    GROUP BY time, link
)"""

STORED_LINK_STATS_MERGED_SQL = f"WITH {MERGED_LINK_STATS_CTE} SELECT time, link, vcount, vspeed FROM merged"

LINK_STATS_FROM_TRAJECTORIES_SQL = """
SELECT TIMESTAMPTZ '2026-03-31 23:30:00+00' + to_seconds(CAST(floor(t) AS BIGINT)) AS time,
       link,
       count(*) AS vcount,
       avg(CAST(v AS FLOAT)) AS vspeed
FROM trajectories
WHERE floor(t) >= 0 AND floor(t) < 3600 AND CAST(floor(t) AS BIGINT) % 5 = 0
  AND link IS DISTINCT FROM 'waiting_at_origin_node'
GROUP BY 1, 2
"""

LINK_STATS_WITH_ATTRIBUTES_SQL = f"""
WITH {MERGED_LINK_STATS_CTE}
SELECT m.time, m.link, m.vcount, m.vspeed, r.from_node, r.to_node, r.length,
       r.free_flow_speed, r.jam_density, r.lanes, r.signal_group
FROM merged m LEFT JOIN road_links r ON m.link = r.link
"""
