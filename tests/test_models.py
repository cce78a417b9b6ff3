"""Predictors checked by held-out accuracy and against a direct computation."""

import datetime as dt
import os

from pyspark.sql import functions as F


def test_remaining_time_beats_a_constant_guess_on_held_out_vehicles(spark, data_root):
    from linkpulse.operators.prediction import remaining_travel_time
    from linkpulse.sources.tables import read_table

    folder = os.path.join(data_root, "sf0.01")
    trajectories = read_table(spark, folder, "trajectories")
    roads = read_table(spark, folder, "road_links")
    held_out = F.pmod(F.xxhash64("name"), F.lit(2)) == 1
    train, test = trajectories.where(~held_out), trajectories.where(held_out)
    # The constant guess is the mean remaining time seen on the training vehicles.
    seen = remaining_travel_time(train, roads).where(F.col("actual_remaining").isNotNull())
    constant = seen.agg(F.avg("actual_remaining")).first()[0]
    preds = remaining_travel_time(test, roads, history=train).where(F.col("actual_remaining").isNotNull())
    errors = preds.agg(
        F.avg(F.abs(F.col("predicted_remaining") - F.col("actual_remaining"))).alias("model"),
        F.avg(F.abs(F.lit(constant) - F.col("actual_remaining"))).alias("constant"),
    ).first()
    assert preds.count() > 0
    assert errors["model"] < 0.5 * errors["constant"]
