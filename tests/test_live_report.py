"""Answers kept current by the ingest, and streams whose state stays small."""

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from linkpulse.plans import streams
from linkpulse.sources.topic import TopicSource, read_topic_stream
from linkpulse.streaming import archive


@pytest.fixture(scope="module")
def topic(spark, data_root, tmp_path_factory):
    """The small topic in four files, in order of arrival."""
    records = spark.read.parquet(os.path.join(data_root, "sf0.001", "position_messages.parquet"))
    folder = str(tmp_path_factory.mktemp("topic") / "records")
    for part in np.array_split(sorted(r[0] for r in records.select("offset").distinct().collect()), 4):
        records.where(F.col("offset").between(int(part[0]), int(part[-1]))).coalesce(1).write.mode("append").parquet(folder)
    return TopicSource(path=folder, max_files_per_trigger=1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_live_report_equals_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if os.path.isdir(path):
        assert_same(streams.live_traffic_report(spark, path), streams.LIVE_TRAFFIC_REPORT_SQL, path)


def test_offset_ranges():
    starts = ends = np.zeros(0, np.int64)
    rng, met = np.random.default_rng(1), set()
    for _ in range(200):
        offsets = np.unique(rng.integers(0, 300, rng.integers(0, 12)))
        new, starts, ends = archive.add_offsets(starts, ends, offsets)
        assert new.tolist() == [x not in met for x in offsets.tolist()]
        met |= set(offsets.tolist())
        assert {x for a, b in zip(starts, ends) for x in range(a, b)} == met
        assert (starts[1:] > ends[:-1]).all()


def test_archive_state_holds_ranges(spark, scratch, topic):
    stream = archive.archive_records(read_topic_stream(spark, topic))
    query = stream.writeStream.format("parquet").option("path", f"{scratch}/archive").option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start()
    query.awaitTermination()
    records = spark.read.parquet(topic.path)
    assert spark.read.parquet(f"{scratch}/archive").count() == records.select("topic", "partition", "offset").distinct().count()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == records.select("topic", "partition").distinct().count()


def test_unreadable_bounds_stop_a_report_before_any_work(spark):
    with pytest.raises(ValueError):
        streams.simulation_run_report(spark, "no such file", start="2026-04-01 00:00:00")
