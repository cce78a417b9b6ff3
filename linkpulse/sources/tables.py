"""Readers for the telemetry tables, always with explicit schemas.

A table path may be a single Parquet file or a folder of files; the stores are
folders partitioned by ``event_date`` (and ``batch_id``), which Spark
discovers from the layout, so the same reader serves both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from linkpulse.schemas import (
    DEMAND_SCHEMA,
    LINK_STATS_STORE_SCHEMA,
    RAW_STORE_SCHEMA,
    ROAD_LINK_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    TRAJECTORY_SCHEMA,
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "trajectories": TRAJECTORY_SCHEMA,
    "road_links": ROAD_LINK_SCHEMA,
    "position_messages": TOPIC_RECORD_SCHEMA,
    "raw_positions": RAW_STORE_SCHEMA,
    "link_batch_stats": LINK_STATS_STORE_SCHEMA,
    "demand_schedule": DEMAND_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    """Location of a named table under a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a fixed schema (no inference, columns in schema order)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the named telemetry tables under ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def read_store(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a store table, failing with a clear message when the store does not exist."""
    from linkpulse.config import path_exists

    if not path_exists(spark, path):
        raise FileNotFoundError(f"store {table!r} not found at {path}")
    return read_parquet(spark, path, TABLE_SCHEMAS[table])


def read_trajectories(spark: SparkSession, path: str) -> DataFrame:
    """A trajectory export kept as Parquet."""
    return read_parquet(spark, path, TRAJECTORY_SCHEMA)


def read_raw_store(spark: SparkSession, path: str) -> DataFrame:
    """The raw positions store (a file or a partitioned folder)."""
    return read_parquet(spark, path, RAW_STORE_SCHEMA)


def read_link_stats_store(spark: SparkSession, path: str) -> DataFrame:
    """The per-batch link statistics store (a file or a partitioned folder)."""
    return read_parquet(spark, path, LINK_STATS_STORE_SCHEMA)
