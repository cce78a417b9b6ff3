"""Jobs over the road network: shortest travel times, strong connectivity and remaining-time prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkpulse.config import checkpoint_root, configure
from linkpulse.operators import network, prediction
from linkpulse.sources.tables import read_table


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    checkpoint_root(spark)
    return read_table(spark, data_dir, "road_links")


def free_flow_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest free-flow travel time between every ordered pair of connected nodes."""
    return network.free_flow_shortest_paths(_links(spark, data_dir))


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongly connected component (smallest member name) and its size for every node."""
    return network.strongly_connected_components(_links(spark, data_dir))


def observed_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest observed travel time between boundary nodes, links weighted by measured time on them."""
    links = _links(spark, data_dir)
    return network.observed_shortest_paths(read_table(spark, data_dir, "trajectories"), links)


def trip_travel_time_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted (and, for completed trips, actual) remaining travel time at every road observation."""
    links = _links(spark, data_dir)
    return prediction.remaining_travel_time(read_table(spark, data_dir, "trajectories"), links)


def trip_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the remaining-time predictions fall from the actual times, per destination."""
    return prediction.prediction_error(trip_travel_time_prediction(spark, data_dir))


def link_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What closing each road link would do to the vehicles that used it."""
    links = _links(spark, data_dir)
    return network.link_closure_impact(read_table(spark, data_dir, "trajectories"), links)


def delay_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time lost between each origin and destination, split into waiting, detours and congestion."""
    links = _links(spark, data_dir)
    return network.delay_by_cause(read_table(spark, data_dir, "trajectories"), links)
