"""The three traffic answers, kept current while messages arrive.

After every micro-batch the answers are derived anew from small tables:

* ``candidates`` has, for each hour of event time, the two link rows that can
  answer a question. Only the hours a micro-batch touches are read again from
  the statistics store, so a late message corrects its own hour.
* ``progress`` has the farthest position of each vehicle on each link. Taking a
  maximum twice changes nothing, so a repeated micro-batch does no harm.

Readers find the answers with :func:`current_answers` at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.config import has_data_files
from linkpulse.operators import ranking
from linkpulse.operators.distance import link_progress
from linkpulse.operators.link_stats import merge_link_stats
from linkpulse.schemas import LINK_STATS_STORE_SCHEMA
from linkpulse.sources.store import overwrite_partitions
from linkpulse.streaming.ingest import OnStored
from linkpulse.streaming.runner import current_version, replace_table

CANDIDATE_SCHEMA = "time timestamp, link string, vcount bigint, vspeed double, hour string"
ANSWER_SCHEMA = "question string, time timestamp, subject string, value double"


def touched_statistics(rows: DataFrame, stats_store: str) -> DataFrame | None:
    """Stored statistics of the hours that ``rows`` have observations in; None without any.

    A micro-batch holds few hours, whatever its number of rows.
    """
    spark = rows.sparkSession
    hour = F.date_trunc("hour", "time")
    hours = sorted(r["hour"] for r in rows.where("time IS NOT NULL").select(hour.alias("hour")).distinct().collect())
    if not hours:
        return None
    days = rows.where("time IS NOT NULL").select(F.col("event_date").cast("string").alias("day")).distinct().collect()
    stats = spark.read.schema(LINK_STATS_STORE_SCHEMA).option("basePath", stats_store).parquet(
        *[f"{stats_store}/event_date={r['day']}" for r in days]
    )
    inside = (F.col("time") >= hours[0]) & (F.col("time") < F.lit(hours[-1]) + F.expr("INTERVAL 1 HOUR"))
    return stats.where(inside & hour.isin(hours))


def keep_answers(stats_store: str, folder: str) -> OnStored:
    """A handler for the ingest that keeps the answers under ``folder`` current."""
    new_progress, new_answers = replace_table(f"{folder}/progress"), replace_table(f"{folder}/answers")

    def refresh(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        stats = touched_statistics(rows, stats_store)
        if stats is not None:
            overwrite_partitions(ranking.hourly_candidates(merge_link_stats(stats)), f"{folder}/candidates", ("hour",))
        seen = rows.where("name IS NOT NULL AND time IS NOT NULL").select("name", "link", "position")
        before = current_version(spark, f"{folder}/progress")
        if before:
            seen = seen.unionByName(spark.read.parquet(before).withColumnRenamed("max_position", "position"))
        new_progress(link_progress(seen), batch_id)
        progress = spark.read.parquet(current_version(spark, f"{folder}/progress")).withColumnRenamed("max_position", "position")
        candidates = spark.createDataFrame([], CANDIDATE_SCHEMA)
        if has_data_files(spark, f"{folder}/candidates"):
            candidates = spark.read.schema(CANDIDATE_SCHEMA).parquet(f"{folder}/candidates")
        answers = ranking.report_rows(ranking.busiest_and_fastest(candidates), ranking.farthest_vehicles(progress))
        new_answers(answers.coalesce(1), batch_id)

    return refresh


def current_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The answers after the newest micro-batch; no rows before the first."""
    version = current_version(spark, f"{folder}/answers")
    return spark.read.schema(ANSWER_SCHEMA).parquet(version) if version else spark.createDataFrame([], ANSWER_SCHEMA)
