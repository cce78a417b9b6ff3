"""Jobs over the stores, the road network dimension and the landed topic.

Each job reads its tables from ``data_dir`` and returns a lazy DataFrame;
maintenance jobs (compaction, rebuilding statistics) write under a fresh
folder of the shared checkpoint root and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.config import checkpoint_root, configure, work_dir
from linkpulse.functions.messages import DECODED_MESSAGES_CTE, decode_messages, encode_messages
from linkpulse.operators import approx, distance, quality, road_metrics, runs, topic_audit
from linkpulse.operators.link_stats import merge_link_stats, partial_link_stats, with_link_attributes
from linkpulse.operators.positions import with_event_date
from linkpulse.plans.params import RUN_GAP_SECONDS
from linkpulse.schemas import LINK_STATS_STORE_COLUMNS, POSITION_COLUMNS, RAW_STORE_COLUMNS
from linkpulse.sources import store as store_io
from linkpulse.sources.documents import DocumentStore, all_documents, publish_stores, store_from_environment
from linkpulse.sources.history import import_history
from linkpulse.sources.tables import read_link_stats_store, read_raw_store, read_table


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, table)


def _roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "road_links")


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_link_stats(_read(spark, data_dir, "link_batch_stats"))


# Statistics store.

def stored_link_stats_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vehicle count and mean speed per (time, link) from the stored partial rows."""
    return _merged(spark, data_dir)


def link_stats_with_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged statistics with the road attributes of their link; other links keep empty attributes."""
    return with_link_attributes(_merged(spark, data_dir), _roads(spark, data_dir))


def link_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per kilometre and lane on each road link at each instant."""
    return road_metrics.link_density(_merged(spark, data_dir), _roads(spark, data_dir))


def link_speed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per road link, mean per-instant speed relative to free-flow speed."""
    return road_metrics.link_speed_index(_merged(spark, data_dir), _roads(spark, data_dir))


def speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instants whose speed is more than three deviations from the link's mean."""
    return road_metrics.speed_anomalies(_merged(spark, data_dir), _roads(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive instants below 30% of a road link's free-flow speed."""
    return road_metrics.congestion_episodes(_merged(spark, data_dir), _roads(spark, data_dir))


def active_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road links where congestion starts, told from those held up by a queue ahead."""
    return road_metrics.active_bottlenecks(_merged(spark, data_dir), _roads(spark, data_dir))


def compare_runs(spark: SparkSession, data_dir: str, gap: int = RUN_GAP_SECONDS) -> DataFrame:
    """Traffic on each road link per run beside the run before."""
    return runs.compare_runs(_read(spark, data_dir, "raw_positions"), gap)


def run_to_run_variation(spark: SparkSession, data_dir: str, gap: int = RUN_GAP_SECONDS) -> DataFrame:
    """How much the traffic on each road link varies between runs by chance."""
    return runs.run_to_run_variation(_read(spark, data_dir, "raw_positions"), gap)


def publish_to_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both stores as documents; returns the documents as the store holds them.

    The environment names the store; without it the documents go to JSON files
    in a new work folder.
    """
    files = DocumentStore("json", {"path": work_dir(configure(spark), "documents") + "/{collection}"})
    store = store_from_environment(files)
    publish_stores(_read(spark, data_dir, "raw_positions"), _read(spark, data_dir, "link_batch_stats"), store)
    return all_documents(spark, store)


def import_document_store(spark: SparkSession, documents: str) -> DataFrame:
    """Take over the observations of a document store into new stores; returns the rows of both.

    ``documents`` is a folder of JSON documents with a subfolder per
    collection. It is read unless the environment names another store.
    """
    base = work_dir(configure(spark), "imported")
    source = store_from_environment(DocumentStore("json", {"path": documents.rstrip("/") + "/{collection}"}))
    import_history(spark, source, f"{base}/raw_positions", f"{base}/link_batch_stats")
    raw = read_raw_store(spark, f"{base}/raw_positions").select(F.lit("raw").alias("store"), *POSITION_COLUMNS)
    stats = read_link_stats_store(spark, f"{base}/link_batch_stats").select(F.lit("stats").alias("store"), "time", "link", "vcount", "vspeed")
    return raw.unionByName(stats, allowMissingColumns=True)


def link_level_of_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level of service (A to F) of every road link per hour, from its speed relative to free flow."""
    return road_metrics.level_of_service(_merged(spark, data_dir), _roads(spark, data_dir))


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of recorded instants at which each road link had a statistic."""
    return road_metrics.link_coverage(_read(spark, data_dir, "link_batch_stats"), _read(spark, data_dir, "road_links"))


def signal_group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean speeds per day and signal group, with day and overall totals."""
    return road_metrics.signal_group_rollup(_read(spark, data_dir, "link_batch_stats"), _roads(spark, data_dir))


def link_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed speed forecast for the next instants of every road link."""
    return road_metrics.link_speed_forecast(_merged(spark, data_dir), _roads(spark, data_dir))


def split_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instants and links whose statistics are spread over several stored rows."""
    return quality.split_ticks(_read(spark, data_dir, "link_batch_stats"))


# Raw store.

def link_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Farthest position of each named vehicle on each link over the raw store."""
    raw = _read(spark, data_dir, "raw_positions").where(F.col("name").isNotNull())
    return distance.link_progress(raw)


def vehicle_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total distance per vehicle name over the raw store (per-link maxima summed)."""
    raw = _read(spark, data_dir, "raw_positions").where(F.col("name").isNotNull())
    return distance.vehicle_distance(raw, trip_end="keep")


def link_interval_stats(spark: SparkSession, data_dir: str, interval: str = "5 minutes") -> DataFrame:
    """Observations, distinct vehicles and mean speed per link and epoch-aligned interval."""
    raw = _read(spark, data_dir, "raw_positions").where(F.col("time").isNotNull())
    return (
        raw.groupBy(F.window("time", interval).alias("w"), "link")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.countDistinct("name").alias("vehicles"),
            F.avg("speed").alias("mean_speed"),
        )
        .select(F.col("w.start").alias("window_start"), "link", "observations", "vehicles", "mean_speed")
    )


def speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed speeds per link in 5 m/s bins."""
    return road_metrics.speed_histogram(_read(spark, data_dir, "raw_positions"))


def position_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows on known roads with a position off the link or a negative speed."""
    return quality.position_out_of_range(_read(spark, data_dir, "raw_positions"), _roads(spark, data_dir))


def raw_restart_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw store without rows a restart wrote again, keeping the earliest batch's copy."""
    return quality.restart_dedupe(_read(spark, data_dir, "raw_positions"))


def store_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instants and links whose raw row count differs from the stored statistics' count."""
    return quality.store_consistency(_read(spark, data_dir, "raw_positions"), _read(spark, data_dir, "link_batch_stats"))


def unknown_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link values in the telemetry tables that are neither a known road nor a sentinel."""
    tables = {t: _read(spark, data_dir, t) for t in ("trajectories", "raw_positions", "link_batch_stats")}
    return quality.unknown_links(tables, _roads(spark, data_dir))


def approx_distinct_vehicles_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vehicles per link over the raw store."""
    return approx.approx_distinct_vehicles_per_link(_read(spark, data_dir, "raw_positions"))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 85th and 95th percentile speed per link."""
    return approx.approx_speed_percentiles(_read(spark, data_dir, "raw_positions"))


def approx_heavy_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten links with the most stored observations."""
    return approx.heavy_links(_read(spark, data_dir, "raw_positions"))


def run_identification(spark: SparkSession, data_dir: str, gap: int = RUN_GAP_SECONDS) -> DataFrame:
    """Simulation runs found by gaps in time, with their rows and vehicles."""
    return runs.run_summary(_read(spark, data_dir, "raw_positions"), gap)


def run_longest_distance_vehicle(spark: SparkSession, data_dir: str, gap: int = RUN_GAP_SECONDS) -> DataFrame:
    """Per simulation run, the vehicle that travelled farthest."""
    return runs.run_farthest_vehicle(_read(spark, data_dir, "raw_positions"), gap)


def od_flow_between_boundaries(spark: SparkSession, data_dir: str, gap: int = RUN_GAP_SECONDS) -> DataFrame:
    """Distinct vehicles per run and origin-destination pair."""
    return runs.od_flow_per_run(_read(spark, data_dir, "raw_positions"), gap)


def message_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every stored observation as a wire message and decode it again."""
    raw = _read(spark, data_dir, "raw_positions")
    return decode_messages(encode_messages(raw)).select(*POSITION_COLUMNS)


# Store maintenance.

def rebuild_link_stats(raw: DataFrame, stats_store: str) -> None:
    """Recompute per-batch statistics from raw rows and overwrite only those batches."""
    rows = partial_link_stats(raw, by=("batch_id", "time", "link"))
    store_io.replace_batches(with_event_date(rows).select(*LINK_STATS_STORE_COLUMNS), stats_store)


def rebuild_link_stats_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the statistics rows of every batch in the raw store; returns the rebuilt store."""
    stats_store = f"{work_dir(spark, 'rebuild_link_stats')}/link_batch_stats"
    rebuild_link_stats(_read(spark, data_dir, "raw_positions"), stats_store)
    return read_link_stats_store(spark, stats_store).select(
        "batch_id", "time", "link", "vcount", "vspeed", "speed_sum", "speed_count", "event_date"
    )


def compact_stored_tables(spark: SparkSession, data_dir: str, rows_per_file: int = store_io.ROWS_PER_FILE) -> DataFrame:
    """Compact the raw store into a few files per event date; returns the compacted store.

    The copy is complete before anything reads it. For a store registered
    as a catalog table, ``sources.store.compact_table`` also switches the
    table to the copy in one catalog update.
    """
    target = f"{work_dir(spark, 'compact_raw_positions')}/raw_positions"
    store_io.compact(_read(spark, data_dir, "raw_positions"), target, rows_per_file)
    return read_raw_store(spark, target).select(*RAW_STORE_COLUMNS)


# Landed topic records.

def undecodable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that decode to nothing usable, with the reason, written to a quarantine table."""
    quarantine = f"{work_dir(spark, 'quarantine')}/undecodable_messages"
    topic_audit.undecodable(_read(spark, data_dir, "position_messages")).write.parquet(quarantine)
    return spark.read.schema("partition int, offset bigint, value_text string, reason string").parquet(quarantine)


def field_type_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message field, records holding a value that cannot be read as its type."""
    return topic_audit.field_type_errors(_read(spark, data_dir, "position_messages"))


def offset_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition, missing and repeated offsets among the landed records."""
    return topic_audit.offset_gaps(_read(spark, data_dir, "position_messages"))


def arrival_throughput_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and payload bytes per topic partition and minute of arrival."""
    return topic_audit.arrival_throughput(_read(spark, data_dir, "position_messages"))


def event_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile arrival delay per topic partition."""
    return approx.lag_percentiles(topic_audit.event_lag(_read(spark, data_dir, "position_messages")))


def late_message_report(spark: SparkSession, data_dir: str, lateness_seconds: int = 10) -> DataFrame:
    """Records whose event time lags the newest one already received by more than the lateness."""
    checkpoint_root(spark)
    return topic_audit.late_messages(_read(spark, data_dir, "position_messages"), lateness_seconds)


PUBLISH_TO_DOCUMENT_STORE_SQL = """
SELECT 'raw_data' AS collection, name, origin, destination, strftime(time AT TIME ZONE 'UTC', '%d/%m/%Y %H:%M:%S') AS time, link,
       position, spacing, speed, CAST(NULL AS BIGINT) AS vcount, CAST(NULL AS DOUBLE) AS vspeed
FROM raw_positions
UNION ALL
SELECT 'processed_data', NULL, NULL, NULL, strftime(time AT TIME ZONE 'UTC', '%d/%m/%Y %H:%M:%S'), link, NULL, NULL, NULL, vcount, vspeed
FROM link_batch_stats
"""

# Reference SQL (DuckDB).

LINK_INTERVAL_STATS_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, time) AS window_start, link, count(*) AS observations,
       count(DISTINCT name) AS vehicles, avg(speed) AS mean_speed
FROM raw_positions WHERE time IS NOT NULL GROUP BY 1, 2
"""

MESSAGE_ROUND_TRIP_SQL = "SELECT name, origin, destination, time, link, position, spacing, speed FROM raw_positions"

COMPACT_STORED_TABLES_SQL = "SELECT * FROM raw_positions"

REBUILD_LINK_STATS_FROM_RAW_SQL = """
SELECT batch_id, time, link, count(*) AS vcount,
       CASE WHEN count(speed) > 0 THEN sum(CAST(speed AS DOUBLE)) / count(speed) END AS vspeed,
       sum(CAST(speed AS DOUBLE)) AS speed_sum, count(speed) AS speed_count,
       CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM raw_positions GROUP BY batch_id, time, link
"""

OFFSET_GAP_CHECK_SQL = """
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated
FROM position_messages GROUP BY topic, partition
"""

ARRIVAL_THROUGHPUT_PER_PARTITION_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM position_messages)
SELECT partition, time_bucket(INTERVAL 1 MINUTE, timestamp) AS window_start, count(*) AS messages,
       sum(coalesce(octet_length(value), 0)) AS payload_bytes
FROM r GROUP BY 1, 2
"""

_RECORDS = f"""{DECODED_MESSAGES_CTE},
records AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM decoded)"""

UNDECODABLE_MESSAGES_SQL = f"""
WITH {_RECORDS}
SELECT partition, "offset", value_text,
       CASE WHEN value IS NULL THEN 'null_value' WHEN j IS NULL THEN 'unparsable' ELSE 'no_fields' END AS reason
FROM records
WHERE name IS NULL AND origin IS NULL AND destination IS NULL AND time IS NULL AND link IS NULL
  AND position IS NULL AND spacing IS NULL AND speed IS NULL
"""

_PRESENT = "json_type(j, '$.{f}') IS NOT NULL AND json_type(j, '$.{f}') <> 'NULL'"
_TEXT_ERROR = "count(*) FILTER (WHERE " + _PRESENT + " AND json_type(j, '$.{f}') IN ('OBJECT', 'ARRAY'))"
_NUMBER_ERROR = "count(*) FILTER (WHERE " + _PRESENT + " AND json_type(j, '$.{f}') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'))"
_TIME_ERROR = (
    "count(*) FILTER (WHERE " + _PRESENT.format(f="time")
    + " AND (json_type(j, '$.time') <> 'VARCHAR' OR try_strptime(j ->> '$.time', '%d/%m/%Y %H:%M:%S') IS NULL))"
)

FIELD_TYPE_ERRORS_SQL = f"""
WITH {_RECORDS},
c AS (SELECT {_TEXT_ERROR.format(f="name")} AS name, {_TEXT_ERROR.format(f="origin")} AS origin,
             {_TEXT_ERROR.format(f="destination")} AS destination, {_TIME_ERROR} AS time,
             {_TEXT_ERROR.format(f="link")} AS link, {_NUMBER_ERROR.format(f="position")} AS position,
             {_NUMBER_ERROR.format(f="spacing")} AS spacing, {_NUMBER_ERROR.format(f="speed")} AS speed
      FROM records WHERE j IS NOT NULL),
u AS (UNPIVOT c ON name, origin, destination, time, link, position, spacing, speed INTO NAME field VALUE records)
SELECT field, records FROM u WHERE records > 0
"""

LATE_MESSAGE_REPORT_SQL = f"""
WITH {_RECORDS},
n AS (SELECT *, max(time) OVER (ORDER BY timestamp, partition, "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM records)
SELECT partition, "offset", time, timestamp AS arrival, CAST(floor(epoch(newest) - epoch(time)) AS BIGINT) AS lag_seconds
FROM n WHERE time IS NOT NULL AND time < newest - INTERVAL 10 SECOND
"""
