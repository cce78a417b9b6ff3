"""Hand-checked answers on a 13-row trajectory table small enough to verify by eye.

The rows cross a month boundary, include a vehicle still waiting at its
origin, an off-grid row, a row at the horizon, a null speed and a trip end.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkpulse.functions.timefmt import parse_bound
from linkpulse.operators.link_stats import link_stats, merge_link_stats, partial_link_stats
from linkpulse.operators.positions import time_range, to_positions
from linkpulse.schemas import TRAJECTORY_SCHEMA

START = "2024-09-30 23:59:50"

GOLDEN = [
    (0, "0", 5, "N1", "S1", 0.0, "waiting_at_origin_node", -1.0, -1.0, -1.0),
    (1, "0", 5, "N1", "S1", 5.0, "N1I1", 350.0, -1.0, 30.0),
    (2, "0", 5, "N1", "S1", 10.0, "N1I1", 500.0, -1.0, 30.0),
    (3, "0", 5, "N1", "S1", 15.0, "I1S1", 150.0, -1.0, 30.0),
    (4, "0", 5, "N1", "S1", 20.0, "trip_end", -1.0, -1.0, -1.0),
    (5, "1", 5, "N1", "W1", 5.0, "N1I1", 100.0, 250.0, 10.0),
    (6, "1", 5, "N1", "W1", 10.0, "N1I1", 200.0, 300.0, 20.0),
    (7, "1", 5, "N1", "W1", 12.0, "N1I1", 240.0, 260.0, 20.0),
    (8, "1", 5, "N1", "W1", 15.0, "N1I1", 300.0, -1.0, None),
    (9, "2", 5, "E1", "W1", 0.0, "E1I4", 250.0, -1.0, 50.0),
    (10, "2", 5, "E1", "W1", 5.0, "E1I4", 500.0, -1.0, 50.0),
    (11, "2", 5, "E1", "W1", 10.0, "I4I3", 149.5, -1.0, 29.5),
    (12, "2", 5, "E1", "W1", 3600.0, "I4I3", 400.0, -1.0, 50.0),
]


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture
def positions(spark):
    return to_positions(spark.createDataFrame(GOLDEN, TRAJECTORY_SCHEMA), START).withColumn(
        "event_date", F.to_date("time")
    )


def test_replay_keeps_ten_rows(positions):
    assert positions.count() == 10


def test_link_stats(positions):
    got = sorted(tuple(r) for r in link_stats(positions).collect())
    assert got == [
        (ts("2024-09-30 23:59:50"), "E1I4", 1, 50.0),
        (ts("2024-09-30 23:59:55"), "E1I4", 1, 50.0),
        (ts("2024-09-30 23:59:55"), "N1I1", 2, 20.0),
        (ts("2024-10-01 00:00:00"), "I4I3", 1, 29.5),
        (ts("2024-10-01 00:00:00"), "N1I1", 2, 25.0),
        (ts("2024-10-01 00:00:05"), "I1S1", 1, 30.0),
        (ts("2024-10-01 00:00:05"), "N1I1", 1, None),
        (ts("2024-10-01 00:00:10"), "trip_end", 1, -1.0),
    ]


def test_partial_rows_merge_to_one_batch_answer(positions):
    a = positions.where(F.col("name") != "1")
    b = positions.where(F.col("name") == "1")
    partials = partial_link_stats(a).unionByName(partial_link_stats(b))
    merged = sorted(tuple(r) for r in merge_link_stats(partials).collect())
    assert merged == sorted(tuple(r) for r in link_stats(positions).collect())


def _range(df, lo="30/09/2024 23:59:50", hi="01/10/2024 00:00:10"):
    return time_range(df, parse_bound(lo), parse_bound(hi))


def test_bad_bounds_raise():
    with pytest.raises(ValueError):
        parse_bound("2024-09-30 23:59:50")
    with pytest.raises(ValueError):
        parse_bound("31/09/2024 00:00:00")


def test_missing_store_fails_clearly(spark, scratch):
    from linkpulse.sources.tables import read_store

    with pytest.raises(FileNotFoundError):
        read_store(spark, scratch + "/nothing-here", "raw_positions")
