"""Archive the positions topic to Parquet files partitioned by arrival date.

The file sink and the checkpoint together write each micro-batch exactly
once, so a restart neither loses nor repeats records. Records landed twice
upstream (same topic, partition and offset) are dropped, however late they
arrive. The state that tells them holds ranges of offsets: a stretch without
gaps is one range, whatever its length, so the state grows with the gaps.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from linkpulse.config import configure
from linkpulse.sources.topic import TopicSource, read_topic_stream
from linkpulse.streaming.runner import run_available

ARCHIVE_COLUMNS = ["topic", "partition", "offset", "timestamp", "value", "arrival_date"]
# Offsets that share one state entry, so that a large topic partition is archived by many tasks.
SEGMENT = 1_000_000


def add_offsets(starts, ends, offsets):
    """Which ``offsets`` are new, and the ranges with them added.

    Ranges hold ``start`` to ``end - 1``, in order and apart; ``offsets`` are
    distinct and in order.
    """
    import numpy as np

    at = np.searchsorted(starts, offsets, "right") - 1
    new = (at < 0) | (offsets >= np.append(ends, 0)[at])
    edges = np.concatenate([starts, offsets[new]])
    order = np.argsort(edges, kind="stable")
    starts, ends = edges[order], np.concatenate([ends, offsets[new] + 1])[order]
    first = np.append(True, starts[1:] > ends[:-1]) if len(starts) else np.zeros(0, bool)
    return new, starts[first], ends[np.append(first[1:], True)] if len(ends) else ends


def first_copies(key: tuple, frames: Iterator, state: GroupState) -> Iterator:
    """Records of one segment of a topic partition whose offset was not met before."""
    import numpy as np

    starts, ends = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
    for frame in frames:
        once = frame.drop_duplicates("offset").sort_values("offset")
        new, starts, ends = add_offsets(starts, ends, once["offset"].to_numpy(np.int64))
        yield once[new][["topic", "partition", "offset", "timestamp", "value"]]
    state.update((starts.tolist(), ends.tolist()))


def archive_records(records: DataFrame) -> DataFrame:
    """One row per distinct record, with its arrival date."""
    segments = records.withColumn("segment", F.floor(F.col("offset") / SEGMENT))
    unique = segments.groupBy("topic", "partition", "segment").applyInPandasWithState(
        first_copies,
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
        "starts array<bigint>, ends array<bigint>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return unique.withColumn("arrival_date", F.to_date("timestamp")).select(*ARCHIVE_COLUMNS)


def archive_available(spark: SparkSession, source: TopicSource, archive: str, checkpoint: str) -> None:
    """Append everything the topic holds now to the archive, then stop."""
    configure(spark)
    stream = archive_records(read_topic_stream(spark, source))
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("arrival_date")
        .option("path", archive)
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)
