"""Jobs over the trajectory export: backfills, trips, routes, exports, quality.

Jobs that write (backfills and exports) use a fresh folder under the shared
checkpoint root and return what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkpulse.config import configure, work_dir
from linkpulse.operators import quality, road_metrics, trips
from linkpulse.operators.link_stats import link_stats
from linkpulse.operators.positions import to_positions, with_event_date
from linkpulse.plans.params import REPLAY_START
from linkpulse.schemas import POSITION_COLUMNS, TRAJECTORY_SCHEMA
from linkpulse.sources import files
from linkpulse.sources.store import ROWS_PER_FILE, overwrite_partitions
from linkpulse.sources.tables import read_table


def _trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "trajectories")


def backfill_raw_positions(trajectories: DataFrame, store: str, start: str = REPLAY_START, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Load replayed observations of an export into a raw store partitioned by event date.

    Dynamic partition overwrite replaces the dates being loaded, so loading
    the same export again replaces its rows instead of adding copies.
    """
    rows = with_event_date(to_positions(trajectories, start))
    overwrite_partitions(rows, store, partition_by=("event_date",), rows_per_file=rows_per_file)


def backfill_raw_positions_from_trajectories(spark: SparkSession, data_dir: str, start: str = REPLAY_START) -> DataFrame:
    """Backfill the raw store from the export in batch; returns the loaded store."""
    store = f"{work_dir(spark, 'backfill_raw_positions')}/raw_positions"
    backfill_raw_positions(_trajectories(spark, data_dir), store, start)
    schema = "name string, origin string, destination string, time timestamp, link string, position float, spacing float, speed float, event_date date"
    return spark.read.schema(schema).parquet(store).select(*POSITION_COLUMNS, "event_date")


def link_stats_from_trajectories(spark: SparkSession, data_dir: str, start: str = REPLAY_START) -> DataFrame:
    """Per-instant link counts and mean speeds straight from the export, stored by event date."""
    positions = to_positions(_trajectories(spark, data_dir), start)
    out = f"{work_dir(spark, 'link_stats_from_trajectories')}/link_stats"
    overwrite_partitions(with_event_date(link_stats(positions)), out, partition_by=("event_date",), rows_per_file=ROWS_PER_FILE)
    schema = "time timestamp, link string, vcount bigint, vspeed double, event_date date"
    return spark.read.schema(schema).parquet(out).select("time", "link", "vcount", "vspeed")


def vehicle_link_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sighting and distinct logged instants of each vehicle on each road link."""
    return trips.link_dwell(_trajectories(spark, data_dir))


def mean_link_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per road link, vehicles that used it and their mean and longest time on it."""
    return trips.mean_link_travel_time(_trajectories(spark, data_dir))


def vehicle_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's ordered list of road links travelled."""
    return trips.vehicle_routes(_trajectories(spark, data_dir))


def turning_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link-to-link turning matrix: moves and vehicles per pair of consecutive road links."""
    return trips.turning_movements(_trajectories(spark, data_dir))


def route_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, moves between network links and those whose links do not meet at a node."""
    road_links = read_table(spark, data_dir, "road_links")
    return trips.route_continuity(_trajectories(spark, data_dir), road_links)


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per trip: departure and arrival offsets, completion and distance."""
    return trips.trip_summary(_trajectories(spark, data_dir))


def od_travel_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed trips and their mean and longest travel time per origin-destination pair."""
    return trips.od_travel_time_matrix(_trajectories(spark, data_dir))


def link_flow_rate(spark: SparkSession, data_dir: str, start: str = REPLAY_START) -> DataFrame:
    """Vehicles entering each road link per five-minute interval."""
    return trips.link_flow_rate(_trajectories(spark, data_dir), start)


def od_demand_measured(spark: SparkSession, data_dir: str, start: str = REPLAY_START) -> DataFrame:
    """Measured demand: vehicles first seen per origin-destination pair and 30-second interval."""
    return trips.od_demand_measured(_trajectories(spark, data_dir), start)


def link_travel_time_reliability(spark: SparkSession, data_dir: str, start: str = REPLAY_START) -> DataFrame:
    """Median, 95th percentile and buffer index of time on each road link per hour of entry."""
    return trips.link_travel_time_reliability(_trajectories(spark, data_dir), start)


def link_occupancy(spark: SparkSession, data_dir: str, start: str = REPLAY_START) -> DataFrame:
    """Vehicles on each road link at each replayed instant against its jam capacity."""
    roads = read_table(spark, data_dir, "road_links")
    return road_metrics.link_occupancy(_trajectories(spark, data_dir), roads, start)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null count and row count of every trajectory column."""
    return quality.column_profile(_trajectories(spark, data_dir))


def trajectory_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the export's known defects, one row per issue."""
    return quality.trajectory_quality(_trajectories(spark, data_dir))


def planned_vs_measured_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The simulator's planned demand beside the demand measured from first appearances."""
    configure(spark)
    return trips.planned_vs_measured_demand(read_table(spark, data_dir, "demand_schedule"), read_table(spark, data_dir, "trajectories"))


def time_space_diagram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance covered since entering the network at every observation on a road."""
    configure(spark)
    return trips.time_space_diagram(read_table(spark, data_dir, "trajectories"), read_table(spark, data_dir, "road_links"))


def network_fundamental_diagram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density, speed and flow of the whole road network per five minutes."""
    return road_metrics.fundamental_diagram(_trajectories(spark, data_dir), read_table(spark, data_dir, "road_links"))


def signal_green_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green time of each signal group at each intersection, from the traffic that arrived."""
    return road_metrics.signal_green_splits(_trajectories(spark, data_dir), read_table(spark, data_dir, "road_links"))


def export_trajectories_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as CSV with a header and return it read back with its types."""
    out = f"{work_dir(spark, 'export_csv')}/trajectories_csv"
    files.export_csv(_trajectories(spark, data_dir), out)
    return files.read_csv(spark, out, TRAJECTORY_SCHEMA)


def export_trajectories_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as JSON Lines with explicit nulls and return it read back."""
    out = f"{work_dir(spark, 'export_json')}/trajectories_json"
    files.export_json(_trajectories(spark, data_dir), out)
    return files.read_json(spark, out, TRAJECTORY_SCHEMA).select(*TRAJECTORY_SCHEMA.fieldNames())


# Reference SQL (DuckDB). Exports read back equal the table; the backfill
# equals the replayed rows of the export (start 2026-03-31 23:30:00 UTC).

EXPORT_TRAJECTORIES_SQL = "SELECT * FROM trajectories"

BACKFILL_RAW_POSITIONS_SQL = """
WITH p AS (SELECT *, TIMESTAMPTZ '2026-03-31 23:30:00+00' + to_seconds(CAST(floor(t) AS BIGINT)) AS tt
           FROM trajectories
           WHERE floor(t) >= 0 AND floor(t) < 3600 AND CAST(floor(t) AS BIGINT) % 5 = 0
             AND link IS DISTINCT FROM 'waiting_at_origin_node')
SELECT name, orig AS origin, dest AS destination, tt AS time, link,
       CAST(x AS FLOAT) AS position, CAST(s AS FLOAT) AS spacing, CAST(v AS FLOAT) AS speed,
       CAST(tt AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM p
"""

COLUMN_PROFILE_SQL = """
WITH c AS (SELECT count(*) AS n, count(idx) AS idx, count(name) AS name, count(dn) AS dn, count(orig) AS orig,
                  count(dest) AS dest, count(t) AS t, count(link) AS link, count(x) AS x, count(s) AS s, count(v) AS v
           FROM trajectories)
SELECT 'idx', 'bigint', idx, n FROM c UNION ALL SELECT 'name', 'string', name, n FROM c
UNION ALL SELECT 'dn', 'int', dn, n FROM c UNION ALL SELECT 'orig', 'string', orig, n FROM c
UNION ALL SELECT 'dest', 'string', dest, n FROM c UNION ALL SELECT 't', 'double', t, n FROM c
UNION ALL SELECT 'link', 'string', link, n FROM c UNION ALL SELECT 'x', 'double', x, n FROM c
UNION ALL SELECT 's', 'double', s, n FROM c UNION ALL SELECT 'v', 'double', v, n FROM c
"""
