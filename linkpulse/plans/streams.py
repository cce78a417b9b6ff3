"""Streaming jobs over the positions topic.

Each job reads the topic as a stream (here, the records landed under
``data_dir``; in production a Kafka topic through ``TopicSource``), runs the
query until everything available is processed, and returns the result as
it was written, read back from storage. Checkpoints and output tables live
in a fresh folder under the shared checkpoint root.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpulse.config import configure, has_data_files, path_exists, work_dir
from linkpulse.functions.messages import DECODED_MESSAGES_CTE, decode_messages, decode_payload
from linkpulse.functions.timefmt import parse_bound
from linkpulse.operators import road_metrics, trips
from linkpulse.operators.link_stats import merged_speed
from linkpulse.plans import questions
from linkpulse.plans.params import RANGE_END, RANGE_START, REPLAY_START
from linkpulse.schemas import LINK_STATS_STORE_SCHEMA, POSITION_COLUMNS, RAW_STORE_SCHEMA
from linkpulse.sources.files import read_simulator_csv
from linkpulse.sources.tables import read_table
from linkpulse.sources.topic import TopicSink, TopicSource, landed_table_source, read_topic_stream
from linkpulse.streaming import archive, clean, ingest, live, replay, report
from linkpulse.streaming.runner import current_version, replace_table, run_available


def _source(data_dir: str) -> TopicSource:
    return landed_table_source(data_dir, "position_messages")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_topic_stream(spark, _source(data_dir))


def _complete(
    spark: SparkSession, result: DataFrame, job: str, finish: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Run a complete-mode query to the end of the topic; return the final table.

    ``finish`` derives the table from the query's state after every micro-batch.
    """
    base = work_dir(spark, job)
    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(replace_table(f"{base}/result", finish))
        .option("checkpointLocation", f"{base}/checkpoint")
    )
    run_available(writer)
    version = current_version(spark, f"{base}/result")
    if version is None:
        # No micro-batch ran (an empty topic): the answer is empty.
        empty = spark.createDataFrame([], result.schema)
        return finish(empty) if finish else empty
    return spark.read.parquet(version)


def _append(spark: SparkSession, result: DataFrame, job: str) -> DataFrame:
    """Run an append-mode query into a Parquet file sink; return what it wrote."""
    base = work_dir(spark, job)
    table = f"{base}/result"
    writer = (
        result.writeStream.outputMode("append")
        .format("parquet")
        .option("path", table)
        .option("checkpointLocation", f"{base}/checkpoint")
    )
    run_available(writer)
    if not path_exists(spark, table):
        return spark.createDataFrame([], result.schema)
    return spark.read.schema(result.schema).parquet(table)


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """A store written by a stream, or an empty frame when no micro-batch wrote one."""
    if not has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _ingest_target(spark: SparkSession, job: str) -> ingest.IngestTarget:
    base = work_dir(spark, job)
    return ingest.IngestTarget(f"{base}/raw_positions", f"{base}/link_batch_stats", f"{base}/checkpoint")


# Ingest into the stores.

def ingest_raw_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into both stores; returns the raw store's observations."""
    configure(spark)
    target = _ingest_target(spark, "ingest")
    ingest.ingest_available(spark, _source(data_dir), target)
    return _stored(spark, target.raw_store, RAW_STORE_SCHEMA).select(*POSITION_COLUMNS)


def ingest_link_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into both stores; returns the statistics store merged per (time, link).

    Undecodable messages form the group whose time and link are null.
    """
    configure(spark)
    target = _ingest_target(spark, "ingest")
    ingest.ingest_available(spark, _source(data_dir), target)
    stats = _stored(spark, target.stats_store, LINK_STATS_STORE_SCHEMA)
    return stats.groupBy("time", "link").agg(F.sum("vcount").alias("vcount"), merged_speed().alias("vspeed"))


def live_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into both stores and keep the three traffic answers current; returns the last ones."""
    configure(spark)
    target = _ingest_target(spark, "live-report")
    answers = work_dir(spark, "live-answers")
    ingest.ingest_available(spark, _source(data_dir), target, on_stored=report.keep_answers(target.stats_store, answers))
    return report.current_answers(spark, answers)


def resume_ingest_after_restart(
    spark: SparkSession, data_dir: str, crash_after_raw: int = 0, files_per_batch: int | None = None
) -> DataFrame:
    """Crash the ingest after the raw write of one micro-batch, resume on the same checkpoint; returns the raw store."""
    configure(spark)
    target = _ingest_target(spark, "ingest_restart")
    source = replace(_source(data_dir), max_files_per_trigger=files_per_batch)
    ingest.ingest_with_restart(spark, source, target, crash_after_raw=crash_after_raw)
    return _stored(spark, target.raw_store, RAW_STORE_SCHEMA).select(*POSITION_COLUMNS)


def land_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each topic record once, by arrival date; returns the archive."""
    configure(spark)
    base = work_dir(spark, "archive")
    archive.archive_available(spark, _source(data_dir), f"{base}/archive", f"{base}/checkpoint")
    schema = T.StructType.fromDDL("topic string, partition int, offset bigint, timestamp timestamp, value binary, arrival_date date")
    return _stored(spark, f"{base}/archive", schema).select(*archive.ARCHIVE_COLUMNS)


def publish_clean_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the topic into a clean topic with mended links and one of rejected messages; returns the messages of both."""
    base = work_dir(configure(spark), "clean-topic")
    topics = TopicSink(path=f"{base}/topics")
    run_available(clean.clean_topic(spark, _source(data_dir), read_table(spark, data_dir, "road_links"), topics, f"{base}/checkpoint"))
    is_clean = F.col("topic") == clean.CLEAN_TOPIC
    messages = _stored(spark, topics.path, T.StructType.fromDDL("value binary, topic string"))
    return messages.withColumn("m", F.when(is_clean, decode_payload(F.col("value")))).select(
        F.when(is_clean, "clean").otherwise("rejected").alias("outlet"),
        *[F.col(f"m.{c}").alias(c) for c in POSITION_COLUMNS],
        F.when(~is_clean, F.col("value")).alias("original"),
    )


def replay_trajectories_to_topic(
    spark: SparkSession, data_dir: str, start: str = REPLAY_START, ticks_per_batch: int = 60, step_seconds: float = 0.0
) -> DataFrame:
    """Replay the export to a topic folder in tick order; returns the published messages.

    This catch-up replay takes five simulated minutes (60 ticks) per
    micro-batch and sends them as fast as the sink accepts; a live replay uses
    ``ticks_per_batch=1, step_seconds=5``, one tick every 5 seconds.
    """
    configure(spark)
    base = work_dir(spark, "replay")
    sink = TopicSink(topic="traffic.positions", path=f"{base}/topic")
    replay.replay(
        spark,
        read_table(spark, data_dir, "trajectories"),
        start,
        sink,
        staging=f"{base}/staging",
        checkpoint=f"{base}/checkpoint",
        ticks_per_batch=ticks_per_batch,
        step_seconds=step_seconds,
    )
    return spark.read.schema("tick_time timestamp, value binary").parquet(sink.path).select(
        "tick_time", F.col("value").cast("string").alias("value")
    )


def simulation_run_report(
    spark: SparkSession, csv_path: str, run_start: str = REPLAY_START, start: str = RANGE_START, end: str = RANGE_END
) -> DataFrame:
    """From a simulator's CSV export to the three answers for a time range.

    The run is published to a topic, ingested as a stream into both stores, and
    the stores are asked. Bounds that cannot be read raise ``ValueError`` before
    any work, and so does a question without an answer afterwards.
    """
    parse_bound(start), parse_bound(end)
    base = work_dir(configure(spark), "simulation-run")
    topic = TopicSink(topic="traffic.positions", path=f"{base}/topic")
    replay.publish_run(read_simulator_csv(spark, csv_path), run_start, topic)
    # The stores have the names that the range questions look for.
    target = ingest.IngestTarget(f"{base}/raw_positions.parquet", f"{base}/link_batch_stats.parquet", f"{base}/checkpoint")
    ingest.ingest_available(spark, TopicSource(path=topic.path), target)
    return questions.traffic_report(spark, base, start, end)


# Live statistics.

def stream_message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of records received on the topic (0 when nothing arrived)."""
    counted = _complete(spark, live.message_count(_records(spark, data_dir)), "message_count")
    if counted.isEmpty():
        return spark.createDataFrame([(0,)], "messages bigint")
    return counted


def stream_link_stats_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-instant link counts and mean speeds, re-emitted in full after every micro-batch."""
    decoded = decode_messages(_records(spark, data_dir))
    return _complete(spark, live.link_stats_complete(decoded), "link_stats_complete")


def stream_link_stats_watermarked(spark: SparkSession, data_dir: str, lateness: str = "10 seconds") -> DataFrame:
    """Live per-instant link statistics emitted once, final, when the watermark passes the instant."""
    decoded = decode_messages(_records(spark, data_dir))
    return _append(spark, live.link_stats_watermarked(decoded, lateness), "link_stats_watermarked")


def stream_dedupe_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded stream without repeated observations (retries and double landing)."""
    decoded = decode_messages(_records(spark, data_dir))
    return _append(spark, live.dedupe_positions(decoded), "dedupe_positions")


def latest_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's newest observation, kept live."""
    return _complete(spark, live.latest_positions(_records(spark, data_dir)), "latest_positions")


def vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's activity sessions, split by gaps of more than 30 seconds."""
    decoded = decode_messages(_records(spark, data_dir))
    return _complete(spark, live.vehicle_sessions(decoded), "vehicle_sessions")


def sliding_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations and distinct vehicles per link over one-minute windows sliding by 5 seconds."""
    decoded = decode_messages(_records(spark, data_dir))
    return _complete(spark, live.pane_counts(decoded), "sliding_link_counts", finish=live.sliding_link_counts)


def stream_distinct_vehicles_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vehicles per minute of event time."""
    decoded = decode_messages(_records(spark, data_dir))
    return _complete(spark, live.distinct_vehicles_per_minute(decoded), "distinct_vehicles_per_minute")


def stream_od_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live demand: the first-seen table is kept by the stream, demand re-derived per batch."""
    decoded = decode_messages(_records(spark, data_dir))
    return _complete(spark, live.first_seen(decoded), "od_demand", finish=trips.first_seen_demand)


def stuck_vehicle_alerts(spark: SparkSession, data_dir: str, min_seconds: int = 60) -> DataFrame:
    """Vehicles nearly stopped on one link for at least ``min_seconds``.

    The stream keeps the distinct slow instants; episodes are consecutive
    5-second runs of them per vehicle and link.
    """
    decoded = decode_messages(_records(spark, data_dir))
    slow = _append(spark, live.slow_instants(decoded), "slow_instants").distinct()
    runs = road_metrics.consecutive_runs(slow, ["name", "link"])
    episodes = runs.groupBy("name", "link", "run_id").agg(
        F.min("time").alias("stuck_from"), F.max("time").alias("stuck_until"), F.count(F.lit(1)).alias("instants")
    )
    long_enough = F.unix_seconds("stuck_until") - F.unix_seconds("stuck_from") >= min_seconds
    return episodes.where(long_enough).select("name", "link", "stuck_from", "stuck_until", "instants")


# Reference SQL (DuckDB): final results of the streams over the whole topic.

_POSITIONS = "name, origin, destination, time, link, position, spacing, speed"

INGEST_RAW_POSITIONS_SQL = f"WITH {DECODED_MESSAGES_CTE} SELECT {_POSITIONS} FROM decoded"

LINK_STATS_OVER_STREAM_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT time, link, count(*) AS vcount, avg(speed) AS vspeed FROM decoded GROUP BY time, link
"""

LIVE_TRAFFIC_REPORT_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
d AS (SELECT * FROM decoded WHERE time IS NOT NULL),
l AS (SELECT time, link, count(*) AS vcount, avg(speed) AS vspeed FROM d GROUP BY time, link),
p AS (SELECT name, link, max(position) AS far FROM d WHERE name IS NOT NULL GROUP BY name, link),
v AS (SELECT name, coalesce(sum(CAST(far AS DOUBLE)), 0) + 1 AS total FROM p GROUP BY name)
(SELECT 'least_busy_link' AS question, time, link AS subject, CAST(vcount AS DOUBLE) AS value
 FROM l ORDER BY vcount, time, link NULLS LAST LIMIT 1)
UNION ALL
(SELECT 'fastest_link', time, link, vspeed FROM l ORDER BY vspeed DESC NULLS LAST, time, link NULLS LAST LIMIT 1)
UNION ALL
(SELECT 'longest_distance_vehicle', CAST(NULL AS TIMESTAMPTZ), name, total FROM v ORDER BY total DESC, name LIMIT 1)
"""

STREAM_MESSAGE_COUNT_SQL = "SELECT count(*) AS messages FROM position_messages"

LAND_TOPIC_ARCHIVE_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, value,
       CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS arrival_date
FROM position_messages
"""

STREAM_DEDUPE_POSITIONS_SQL = f"WITH {DECODED_MESSAGES_CTE} SELECT DISTINCT {_POSITIONS} FROM decoded WHERE time IS NOT NULL"

LATEST_VEHICLE_POSITIONS_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY time DESC, timestamp DESC, partition DESC, "offset" DESC) AS rn
      FROM decoded WHERE name IS NOT NULL AND time IS NOT NULL)
SELECT name, time, link, position, speed FROM r WHERE rn = 1
"""

VEHICLE_SESSIONS_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
d AS (SELECT name, time FROM decoded WHERE name IS NOT NULL AND time IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > INTERVAL 30 SECOND THEN 1 ELSE 0 END AS nw
      FROM d WINDOW w AS (PARTITION BY name ORDER BY time)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY name ORDER BY time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT name, min(time) AS session_start, max(time) + INTERVAL 30 SECOND AS session_end, count(*) AS observations
FROM s GROUP BY name, sid
"""

SLIDING_LINK_COUNTS_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
d AS (SELECT name, link, CAST(floor(epoch(time) / 5) * 5 AS BIGINT) AS last_start FROM decoded WHERE time IS NOT NULL),
w AS (SELECT name, link, last_start - 5 * k AS ws FROM d, range(0, 12) AS r(k))
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 60) AS window_end, link,
       count(*) AS observations, count(DISTINCT name) AS vehicles
FROM w GROUP BY ws, link
"""

STREAM_OD_DEMAND_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
f AS (SELECT name, origin, destination, min(time) AS fs FROM decoded
      WHERE name IS NOT NULL AND time IS NOT NULL GROUP BY name, origin, destination),
b AS (SELECT to_timestamp(floor(epoch(fs) / 30) * 30) AS ws, origin, destination FROM f)
SELECT ws AS window_start, ws + INTERVAL 30 SECOND AS window_end, origin, destination, count(*) AS vehicles
FROM b GROUP BY ws, origin, destination
"""

STUCK_VEHICLE_ALERTS_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
s AS (SELECT DISTINCT name, link, time FROM decoded
      WHERE name IS NOT NULL AND link IS NOT NULL AND time IS NOT NULL AND speed >= 0 AND speed < 1.0),
g AS (SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w <> INTERVAL 5 SECOND THEN 1 ELSE 0 END AS nw
      FROM s WINDOW w AS (PARTITION BY name, link ORDER BY time)),
r AS (SELECT *, sum(nw) OVER (PARTITION BY name, link ORDER BY time ROWS UNBOUNDED PRECEDING) AS rid FROM g)
SELECT name, link, min(time) AS stuck_from, max(time) AS stuck_until, count(*) AS instants
FROM r GROUP BY name, link, rid HAVING max(time) - min(time) >= INTERVAL 60 SECOND
"""

_FOLDED = "trim(translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')"

PUBLISH_CLEAN_TOPIC_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
known AS (SELECT link FROM road_links UNION SELECT unnest(['trip_end', 'waiting_at_origin_node'])),
spellings AS (SELECT {_FOLDED.format("link")} AS folded, min(link) AS smallest FROM known GROUP BY 1),
mended AS (SELECT d.* REPLACE (coalesce(k.link, s.smallest) AS link)
           FROM decoded d LEFT JOIN known k ON d.link = k.link LEFT JOIN spellings s ON {_FOLDED.format("d.link")} = s.folded)
SELECT 'clean' AS outlet, name, origin, destination, strftime(time AT TIME ZONE 'UTC', '%d/%m/%Y %H:%M:%S') AS time, link,
       position, spacing, speed, CAST(NULL AS BLOB) AS original
FROM mended WHERE name IS NOT NULL AND time IS NOT NULL AND link IS NOT NULL
UNION ALL
SELECT 'rejected', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, value
FROM mended WHERE name IS NULL OR time IS NULL OR link IS NULL
"""
