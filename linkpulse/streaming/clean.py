"""A clean topic made from the positions topic, for programs that must rely on it.

Usable messages are published again with the fields of the original topic and
link names as the road network spells them. Messages without a vehicle, a time
or a known link go unchanged to a topic of their own.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linkpulse.config import configure
from linkpulse.functions.messages import decode_messages, encode_messages
from linkpulse.schemas import SENTINEL_LINKS
from linkpulse.sources.topic import TopicSink, TopicSource, read_topic_stream, stream_to_topics

CLEAN_TOPIC = "traffic.positions.clean"
REJECTED_TOPIC = "traffic.positions.rejected"


def folded(link: Column) -> Column:
    """A link name without surrounding spaces and differences of ASCII case."""
    return F.trim(F.translate(link, ascii_uppercase, ascii_lowercase))


def mend_links(positions: DataFrame, road_links: DataFrame) -> DataFrame:
    """``positions`` with links as the road network spells them.

    A known link stays. Any other becomes the smallest known one that equals it
    apart from ASCII case and surrounding spaces, or null.
    """
    sentinels = positions.sparkSession.createDataFrame([(link,) for link in SENTINEL_LINKS], "link string")
    known = road_links.select("link").unionByName(sentinels)
    spellings = known.groupBy(folded(F.col("link")).alias("_folded")).agg(F.sort_array(F.collect_set("link")).alias("_known"))
    mended = F.when(F.array_contains("_known", F.col("link")), F.col("link")).otherwise(F.get("_known", F.lit(0)))
    joined = positions.withColumn("_folded", folded(F.col("link"))).join(spellings, "_folded", "left")
    return joined.withColumn("link", mended).select(*positions.columns)


def sort_out(records: DataFrame, road_links: DataFrame, clean: str = CLEAN_TOPIC, rejected: str = REJECTED_TOPIC) -> DataFrame:
    """(topic, value) per topic record: a clean message, or the unchanged value for the topic of rejected ones."""
    decoded = decode_messages(records.withColumn("original", F.col("value")), keep=["original"])
    usable = F.col("name").isNotNull() & F.col("time").isNotNull() & F.col("link").isNotNull()
    messages = encode_messages(mend_links(decoded, road_links).withColumn("usable", usable), extra=["original", "usable"])
    return messages.select(
        F.when(F.col("usable"), clean).otherwise(rejected).alias("topic"),
        F.when(F.col("usable"), F.col("value").cast("binary")).otherwise(F.col("original")).alias("value"),
    )


def clean_topic(spark: SparkSession, source: TopicSource, road_links: DataFrame, sink: TopicSink, checkpoint: str) -> DataStreamWriter:
    """A stream, yet to be started, that sorts the messages of ``source`` into the two topics of ``sink``."""
    configure(spark)
    return stream_to_topics(sort_out(read_topic_stream(spark, source), road_links), sink, checkpoint)
