"""Schemas, sentinel values and time formats shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Simulator export: one row per vehicle and logged instant.
TRAJECTORY_SCHEMA = T.StructType(
    [
        T.StructField("idx", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("dn", T.IntegerType()),
        T.StructField("orig", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("t", T.DoubleType()),
        T.StructField("link", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("s", T.DoubleType()),
        T.StructField("v", T.DoubleType()),
    ]
)
TRAJECTORY_COLUMNS = [f.name for f in TRAJECTORY_SCHEMA.fields]

# Road network dimension: one row per directed link.
ROAD_LINK_SCHEMA = T.StructType(
    [
        T.StructField("link", T.StringType()),
        T.StructField("from_node", T.StringType()),
        T.StructField("to_node", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("free_flow_speed", T.DoubleType()),
        T.StructField("jam_density", T.DoubleType()),
        T.StructField("lanes", T.IntegerType()),
        T.StructField("signal_group", T.IntegerType()),
    ]
)
ROAD_ATTRIBUTE_COLUMNS = [f.name for f in ROAD_LINK_SCHEMA.fields if f.name != "link"]

# A topic record as a Kafka source delivers it (and as landed files keep it).
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

# The JSON object carried by each position message. Time is day-first text.
WIRE_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("position", T.FloatType()),
        T.StructField("spacing", T.FloatType()),
        T.StructField("speed", T.FloatType()),
    ]
)
POSITION_COLUMNS = [f.name for f in WIRE_MESSAGE_SCHEMA.fields]
TEXT_FIELDS = ["name", "origin", "destination", "time", "link"]
NUMBER_FIELDS = ["position", "spacing", "speed"]

# A decoded observation: the wire fields with time typed.
POSITION_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.TimestampType() if f.name == "time" else f.dataType)
        for f in WIRE_MESSAGE_SCHEMA.fields
    ]
)

# Raw store: decoded observations plus the micro-batch that wrote them.
RAW_STORE_SCHEMA = T.StructType(
    POSITION_SCHEMA.fields
    + [
        T.StructField("batch_id", T.LongType()),
        T.StructField("event_date", T.DateType()),
    ]
)
RAW_STORE_COLUMNS = [f.name for f in RAW_STORE_SCHEMA.fields]

# Statistics store: one partial row per (time, link) of one micro-batch.
LINK_STATS_STORE_SCHEMA = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("link", T.StringType()),
        T.StructField("vcount", T.LongType()),
        T.StructField("vspeed", T.DoubleType()),
        T.StructField("speed_sum", T.DoubleType()),
        T.StructField("speed_count", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("event_date", T.DateType()),
    ]
)
LINK_STATS_STORE_COLUMNS = [f.name for f in LINK_STATS_STORE_SCHEMA.fields]

# Planned demand: vehicles to leave an origin for a destination within an interval of the run.
DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("interval_start", T.IntegerType()),
        T.StructField("interval_end", T.IntegerType()),
        T.StructField("planned_vehicles", T.DoubleType()),
    ]
)

# Link values that are not roads: vehicles queued before entering the
# network, and vehicles that have finished (position, spacing and speed -1).
WAITING_LINK = "waiting_at_origin_node"
TRIP_END_LINK = "trip_end"
SENTINEL_LINKS = (WAITING_LINK, TRIP_END_LINK)

# Wire time text: written zero-padded, read padded or not.
WIRE_TIME_WRITE_FORMAT = "dd/MM/yyyy HH:mm:ss"
WIRE_TIME_READ_FORMAT = "d/M/yyyy H:m:s"
BOUND_TIME_FORMAT = "%d/%m/%Y %H:%M:%S"

# The simulator logs every 5 seconds over a one-hour horizon.
TICK_SECONDS = 5
HORIZON_SECONDS = 3600
