"""Topics kept as folders, with one topic partition per micro-batch."""

import os

import pytest
from pyspark.sql import functions as F

from linkpulse.sources.topic import TopicSource, landed_table_source, read_topic_stream
from linkpulse.streaming.archive import archive_available


@pytest.fixture(scope="module")
def folder_topic(spark, data_root, tmp_path_factory):
    """The small topic as a folder with one file per topic partition."""
    records = spark.read.parquet(os.path.join(data_root, "sf0.001", "position_messages.parquet"))
    data_dir = str(tmp_path_factory.mktemp("topic"))
    for p in [r[0] for r in records.select("partition").distinct().orderBy("partition").collect()]:
        # Made up for the test: each partition lags a day behind the one before it.
        late = F.col("timestamp") - F.expr(f"INTERVAL {p} DAYS")
        part = records.where(F.col("partition") == p).withColumn("timestamp", late)
        part.coalesce(1).write.mode("append").parquet(f"{data_dir}/position_messages.parquet")
    return data_dir


def test_folder_and_file_topics_deliver_all_records(spark, data_root, folder_topic, scratch):
    for n, data_dir in enumerate([os.path.join(data_root, "sf0.001"), folder_topic]):
        stream = read_topic_stream(spark, landed_table_source(data_dir))
        query = stream.writeStream.format("parquet").option("path", f"{scratch}/out{n}").option(
            "checkpointLocation", f"{scratch}/state{n}"
        ).trigger(availableNow=True).start()
        query.awaitTermination()
        expected = spark.read.parquet(f"{data_dir}/position_messages.parquet").count()
        assert spark.read.parquet(f"{scratch}/out{n}").count() == expected > 0


def test_archive_keeps_records_of_lagging_partitions(spark, folder_topic, scratch):
    path = f"{folder_topic}/position_messages.parquet"
    archive_available(spark, TopicSource(path=path, max_files_per_trigger=1), f"{scratch}/archive", f"{scratch}/state")
    expected = spark.read.parquet(path).select("topic", "partition", "offset").distinct().count()
    assert spark.read.parquet(f"{scratch}/archive").count() == expected
