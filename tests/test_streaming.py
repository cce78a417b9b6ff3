"""Streaming behaviour on a small topic split over several files.

Each file becomes one micro-batch (``max_files_per_trigger=1``), so one
instant's messages are spread over two batches and the stores hold partial
rows that must merge to the batch answer.
"""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from linkpulse.sources.topic import TopicSource
from linkpulse.streaming import archive

UTC = dt.timezone.utc


def message(name, time, link, position, speed):
    return json.dumps(
        {"name": name, "origin": "N1", "destination": "S1", "time": time, "link": link,
         "position": position, "spacing": -1.0, "speed": speed}
    ).encode()


# Made-up topic: three files; the 00:00:05 tick on N1I1 is split between the
# first two, the last file repeats one record (landed twice) and carries an
# unparsable payload.
FILES = [
    [message("0", "01/04/2026 00:00:00", "N1I1", 100.0, 10.0), message("1", "01/04/2026 00:00:05", "N1I1", 50.0, 20.0)],
    [message("2", "01/04/2026 00:00:05", "N1I1", 60.0, None), message("0", "01/04/2026 00:00:05", "N1I1", 150.0, 12.0)],
    [message("0", "01/04/2026 00:00:10", "trip_end", -1.0, -1.0), b"not json"],
]


def write_topic(folder):
    os.makedirs(folder)
    offset = 0
    base = dt.datetime(2026, 4, 1, 0, 0, 1, tzinfo=UTC)
    for i, values in enumerate(FILES):
        rows = []
        for v in values:
            rows.append({"key": None, "value": v, "topic": "traffic.positions", "partition": 0,
                         "offset": offset, "timestamp": base + dt.timedelta(seconds=offset), "timestamp_type": 0})
            offset += 1
        if i == len(FILES) - 1:
            rows.append(dict(rows[0]))
        table = pa.Table.from_pylist(rows, schema=pa.schema([
            ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
            ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestamp_type", pa.int32())]))
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return offset + 1


@pytest.fixture
def topic(scratch):
    folder = os.path.join(scratch, "topic")
    rows = write_topic(folder)
    return TopicSource(path=folder, max_files_per_trigger=1), rows


def test_archive_keeps_each_record_once(spark, scratch, topic):
    source, n = topic
    out, ckpt = os.path.join(scratch, "archive"), os.path.join(scratch, "archive-ckpt")
    archive.archive_available(spark, source, out, ckpt)
    archive.archive_available(spark, source, out, ckpt)
    rows = spark.read.parquet(out)
    assert rows.count() == n - 1
    assert rows.select("topic", "partition", "offset").distinct().count() == n - 1


def test_live_tables_over_an_empty_topic_are_empty(spark, scratch):
    from linkpulse.plans import streams

    folder = os.path.join(scratch, "empty")
    os.makedirs(folder)
    empty = pa.Table.from_pylist([], schema=pa.schema([
        ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
        ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestamp_type", pa.int32())]))
    pq.write_table(empty, os.path.join(folder, "position_messages.parquet"))
    for job in (
        streams.stream_link_stats_complete,
        streams.stream_od_demand,
        streams.stream_dedupe_positions,
        streams.ingest_raw_positions,
        streams.ingest_link_batch_stats,
        streams.land_topic_archive,
    ):
        assert job(spark, folder).count() == 0
    assert streams.stream_od_demand(spark, folder).columns == ["window_start", "window_end", "origin", "destination", "vehicles"]
    assert [tuple(r) for r in streams.stream_message_count(spark, folder).collect()] == [(0,)]


def test_live_table_is_complete_after_a_crash_during_a_write(spark, scratch):
    from linkpulse.streaming.runner import current_version, replace_table

    path = os.path.join(scratch, "live")
    assert current_version(spark, path) is None
    write = replace_table(path)
    for batch in range(4):
        write(spark.range(batch + 1), batch)
    assert len(os.listdir(path)) == 2
    os.makedirs(os.path.join(path, f"{4:012d}-half", "_temporary"))  # made up: a write that never finished
    assert spark.read.parquet(current_version(spark, path)).count() == 4
