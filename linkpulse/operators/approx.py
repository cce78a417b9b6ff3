"""One-pass approximate statistics: distinct counts, percentiles, heavy hitters.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``), which are built per
partition and merged, so a link holding a large share of the rows costs no
more than its rows to scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 2% keeps every
# estimate well inside a 10% error in practice.
DISTINCT_RSD = 0.02
# Percentile accuracy: the rank error is at most 1 / accuracy of the rows.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_vehicles_per_link(raw: DataFrame) -> DataFrame:
    """Estimated distinct vehicle names per link (rows with a link and a name)."""
    rows = raw.where(F.col("link").isNotNull() & F.col("name").isNotNull())
    return rows.groupBy("link").agg(F.approx_count_distinct("name", DISTINCT_RSD).alias("vehicles"))


def approx_speed_percentiles(raw: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.85, 0.95)) -> DataFrame:
    """Exact row count and approximate speed percentiles per link, sentinel -1 speeds left out."""
    rows = raw.where(F.col("link").isNotNull() & F.col("speed").isNotNull() & (F.col("speed") >= 0))
    pct = F.percentile_approx("speed", list(quantiles), PERCENTILE_ACCURACY)
    names = [f"p{round(q * 100)}" for q in quantiles]
    return rows.groupBy("link").agg(F.count(F.lit(1)).alias("observations"), pct.alias("_p")).select(
        "link", "observations", *[F.col("_p")[i].cast("float").alias(n) for i, n in enumerate(names)]
    )


def heavy_links(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` links with the most rows.

    The per-link counts are combined on the map side, so only one partial
    count per link and partition is shuffled, and the top ``k`` is taken per
    partition before the final merge. The counts are exact, which is within
    any approximation bound.
    """
    counts = raw.where(F.col("link").isNotNull()).groupBy("link").agg(F.count(F.lit(1)).alias("observations"))
    return counts.orderBy(F.col("observations").desc(), F.col("link").asc()).limit(k)


def lag_percentiles(records: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.99)) -> DataFrame:
    """Per partition, the record count and percentiles of ``lag`` seconds."""
    pct = F.percentile_approx("lag", list(quantiles), PERCENTILE_ACCURACY)
    names = [f"p{round(q * 100)}" for q in quantiles]
    return records.groupBy("partition").agg(F.count(F.lit(1)).alias("records"), pct.alias("_p")).select(
        "partition", "records", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)]
    )


# Reference SQL (DuckDB): the exact top ten, which the one-pass counts equal.

APPROX_HEAVY_LINKS_SQL = """
SELECT link, count(*) AS observations FROM raw_positions WHERE link IS NOT NULL
GROUP BY link ORDER BY observations DESC, link ASC LIMIT 10
"""
