"""Replay publishes every kept row once, as wire JSON, tick after tick."""

import json
import os

from pyspark.sql import functions as F

# Made-up export: two vehicles, a waiting row, an off-grid row and a row at the horizon.
ROWS = [
    (0, "0", 5, "N1", "S1", 0.0, "waiting_at_origin_node", -1.0, -1.0, -1.0),
    (1, "0", 5, "N1", "S1", 5.0, "N1I1", 350.0, -1.0, 30.0),
    (2, "0", 5, "N1", "S1", 10.0, "trip_end", -1.0, -1.0, -1.0),
    (3, "1", 5, "E1", "W1", 0.0, "E1I4", 250.0, -1.0, None),
    (4, "1", 5, "E1", "W1", 7.5, "E1I4", 400.0, -1.0, 50.0),
    (5, "1", 5, "E1", "W1", 3600.0, "I4I3", 400.0, -1.0, 50.0),
]


def test_registered_replay_round_trips_to_the_replayed_rows(spark, data_root):
    from compare import assert_same
    from linkpulse.functions.messages import decode_messages
    from linkpulse.plans import exports, streams

    folder = os.path.join(data_root, "sf0.001")
    sent = streams.replay_trajectories_to_topic(spark, folder)
    decoded = decode_messages(sent.select(F.col("value").cast("binary").alias("value")))
    expected = f"SELECT name, origin, destination, time, link, position, spacing, speed FROM ({exports.BACKFILL_RAW_POSITIONS_SQL})"
    assert_same(decoded, expected, folder, digits=12)
    assert sent.where(F.col("tick_time") != F.to_timestamp(F.get_json_object("value", "$.time"), "dd/MM/yyyy HH:mm:ss")).count() == 0
