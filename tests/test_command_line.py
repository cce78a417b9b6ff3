"""The command line: parameters, CSV import and the running ingest."""

import os

import pytest
from test_files import CSV
from test_streaming import write_topic

from linkpulse.__main__ import import_csv, ingest, parameters, resolve
from linkpulse.sources.tables import read_raw_store, read_trajectories
from linkpulse.sources.topic import topic_at


def test_settings_take_the_type_of_the_parameter():
    job = resolve("questions.top_distance_vehicles")
    assert parameters(job, ["start=01/04/2026 07:00:00", "k=3"]) == {"start": "01/04/2026 07:00:00", "k": 3}
    with pytest.raises(SystemExit):
        parameters(job, ["data_dir=/x"])


def test_kafka_address_becomes_options():
    options = topic_at("kafka://a:9092,b:9092/traffic.positions").kafka_options
    assert options["kafka.bootstrap.servers"] == "a:9092,b:9092" and options["subscribe"] == "traffic.positions"


def test_simulator_csv_becomes_the_trajectory_table(spark, scratch):
    with open(f"{scratch}/output.csv", "w") as f:
        f.write(CSV)
    import_csv(spark, f"{scratch}/output.csv", f"{scratch}/trajectories.parquet")
    assert read_trajectories(spark, f"{scratch}/trajectories.parquet").count() == 3


def test_running_ingest_stores_the_topic(spark, scratch):
    rows = write_topic(os.path.join(scratch, "topic"))
    query = ingest(spark, os.path.join(scratch, "topic"), f"{scratch}/stores", processing_time="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_raw_store(spark, f"{scratch}/stores/raw_positions.parquet").count() == rows
