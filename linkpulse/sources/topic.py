"""The positions topic as a stream source and as a sink.

A topic is either a Kafka topic (``kafka`` format options) or a folder of
landed topic records in Parquet, which is what an archive of the topic looks
like and what tests and backfills use. Both deliver the same record columns:
``key, value, topic, partition, offset, timestamp, timestamp_type``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linkpulse.config import is_file
from linkpulse.schemas import TOPIC_RECORD_SCHEMA


@dataclass(frozen=True)
class TopicSource:
    """Where a stream of topic records comes from.

    ``kafka_options`` (for example ``kafka.bootstrap.servers`` and
    ``subscribe``) selects the Kafka source, read from the earliest offset.
    Otherwise ``path`` is a folder of landed record files, optionally narrowed
    by ``file_glob``. ``max_files_per_trigger`` or else ``max_bytes_per_trigger``
    bounds each micro-batch; for Kafka the option ``maxOffsetsPerTrigger`` does.
    """

    path: str | None = None
    file_glob: str | None = None
    max_files_per_trigger: int | None = None
    max_bytes_per_trigger: int = 8 << 30
    kafka_options: dict[str, str] = field(default_factory=dict)


def read_topic_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """A streaming DataFrame of topic records.

    The file source reads folders only, so a topic landed as one file is read
    from its folder by name.
    """
    if source.kafka_options:
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        return reader.options(**source.kafka_options).load()
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    path, file_glob = source.path.rstrip("/"), source.file_glob
    if not file_glob and is_file(spark, path):
        path, file_glob = path.rsplit("/", 1)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(source.max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(source.max_bytes_per_trigger))
    return reader.parquet(path)


def landed_table_source(data_dir: str, table: str = "position_messages") -> TopicSource:
    """The landed records of a topic kept as ``<data_dir>/<table>.parquet``, a file or a folder."""
    return TopicSource(path=f"{data_dir.rstrip('/')}/{table}.parquet")


def topic_at(address: str, max_offsets: int = 10_000_000) -> TopicSource:
    """The topic at ``kafka://host:port[,host:port]/topic``, or the folder of landed records at any other path.

    A micro-batch takes at most ``max_offsets`` records of a Kafka topic.
    """
    if not address.startswith("kafka://"):
        return TopicSource(path=address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    return TopicSource(
        kafka_options={"kafka.bootstrap.servers": servers, "subscribe": name, "maxOffsetsPerTrigger": str(max_offsets)}
    )


# Kafka's timestamp type for a time set by the broker when it appends a record.
LOG_APPEND_TIME = 1


@dataclass(frozen=True)
class TopicSink:
    """Where messages are published: a Kafka topic or a folder of landed files."""

    topic: str = "traffic.positions"
    path: str | None = None
    kafka_options: dict[str, str] = field(default_factory=dict)


def publish(messages: DataFrame, sink: TopicSink) -> None:
    """Send one keyless message per row of ``messages`` (a ``value`` text column).

    Kafka assigns partitions and offsets itself. A folder of landed records
    gets the append time as ``timestamp`` and log-append as its type; other
    columns of ``messages`` are kept. The
    write returns once every message is acknowledged (Kafka) or committed
    (files), so nothing is left unflushed when it returns.
    """
    key = F.lit(None).cast("binary").alias("key")
    value = F.col("value").cast("binary").alias("value")
    if sink.kafka_options:
        (
            messages.select(key, value)
            .write.format("kafka")
            .options(**sink.kafka_options)
            .option("topic", sink.topic)
            .save()
        )
        return
    extra = [c for c in messages.columns if c != "value"]
    records = messages.select(
        key,
        value,
        F.lit(sink.topic).alias("topic"),
        F.current_timestamp().alias("timestamp"),
        F.lit(LOG_APPEND_TIME).alias("timestamp_type"),
        *extra,
    )
    records.write.mode("append").parquet(sink.path)


def stream_to_topics(messages: DataFrame, sink: TopicSink, checkpoint: str) -> DataStreamWriter:
    """A stream, yet to be started, that sends each row's ``value`` to the ``topic`` it names.

    A restart goes on from the checkpoint. Files of a folder then hold every
    message once (read the folder as a whole, it has one subfolder per topic);
    Kafka may get the messages of an interrupted micro-batch twice.
    """
    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    if sink.kafka_options:
        return writer.format("kafka").options(**sink.kafka_options)
    return writer.format("parquet").partitionBy("topic").option("path", sink.path)
