"""Remaining travel time of a vehicle to its destination.

For every road observation the prediction is

    (link length - position) / recent speed   (the rest of the current link)
  + fastest observed travel time from the link's end node to the destination
  + one tick, since a trip's end is logged one tick after its last road sighting

where the recent speed is the vehicle's mean speed over its last three road
observations (at least 1 m/s, so a stopped vehicle does not predict an
infinite time), and the network travel times are shortest paths over the
observed per-link times. Completed trips also carry the actual remaining time
(first ``trip_end`` offset minus the observation's offset), so the table
serves both live prediction and evaluation of the predictor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.operators.network import observed_link_costs, shortest_paths
from linkpulse.operators.positions import is_trip_end
from linkpulse.schemas import TICK_SECONDS

MIN_SPEED = 1.0


def remaining_travel_time(
    trajectories: DataFrame, road_links: DataFrame, recent_rows: int = 3, history: DataFrame | None = None
) -> DataFrame:
    """One row per road observation of every vehicle with predicted and actual remaining seconds.

    Link times are learned from ``history`` (another trajectory export, for
    example earlier runs) when given, else from ``trajectories`` itself.
    """
    links = road_links.select("link", "to_node", "length")
    on_network = trajectories.join(links, "link", "inner")
    w = Window.partitionBy("name").orderBy("t", "idx")
    # Copies of an exported row share idx and sit next to each other.
    rows = on_network.withColumn("_prev_idx", F.lag("idx").over(w)).where(
        F.col("_prev_idx").isNull() | (F.col("_prev_idx") != F.col("idx"))
    )
    recent = F.avg("v").over(w.rowsBetween(-(recent_rows - 1), 0))
    rows = rows.withColumn("recent_speed", F.greatest(F.coalesce(recent, F.lit(MIN_SPEED)), F.lit(MIN_SPEED)))
    on_link = F.greatest(F.col("length") - F.col("x"), F.lit(0.0)) / F.col("recent_speed")

    arcs = observed_link_costs(trajectories if history is None else history, road_links).select(
        F.col("from_node").alias("src"), F.col("to_node").alias("dst"), "cost"
    )
    paths = shortest_paths(arcs).select(
        F.col("src").alias("to_node"), F.col("dst").alias("dest"), F.col("cost").alias("network_time")
    )
    rows = rows.join(paths, ["to_node", "dest"], "left")
    network_time = F.when(F.col("to_node") == F.col("dest"), F.lit(0.0)).otherwise(F.col("network_time"))

    arrivals = trajectories.where(is_trip_end(F.col("link"))).groupBy("name", "orig", "dest").agg(
        F.min("t").alias("arrive_t")
    )
    rows = rows.join(arrivals, ["name", "orig", "dest"], "left")
    return rows.select(
        "name",
        "orig",
        "dest",
        "t",
        "link",
        "x",
        "recent_speed",
        (on_link + network_time + F.lit(float(TICK_SECONDS))).alias("predicted_remaining"),
        (F.col("arrive_t") - F.col("t")).alias("actual_remaining"),
    )


def prediction_error(predictions: DataFrame) -> DataFrame:
    """Mean absolute and mean signed error of the predictor per destination, on completed trips."""
    done = predictions.where(F.col("actual_remaining").isNotNull() & F.col("predicted_remaining").isNotNull())
    err = F.col("predicted_remaining") - F.col("actual_remaining")
    return done.groupBy("dest").agg(
        F.count(F.lit(1)).alias("observations"), F.avg(F.abs(err)).alias("mean_abs_error"), F.avg(err).alias("mean_error")
    )

