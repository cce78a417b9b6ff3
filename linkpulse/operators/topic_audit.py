"""Audits of the landed topic records: decoding failures, gaps, lag, lateness.

A record is identified by ``(topic, partition, offset)``; a record landed
twice is one record, while a producer retry is a new record at a new offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.config import checkpoint_root
from linkpulse.functions.messages import decode_messages, is_one_value, payload_text
from linkpulse.functions.timefmt import parse_wire_time
from linkpulse.schemas import POSITION_COLUMNS, TEXT_FIELDS

RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per topic record (landing the same record twice yields identical rows)."""
    return records.dropDuplicates(RECORD_KEY)


def _variant(records: DataFrame) -> Column:
    text = payload_text(F.col("value"))
    return F.when(is_one_value(text), F.try_parse_json(text))


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def undecodable(records: DataFrame) -> DataFrame:
    """Records whose eight decoded fields are all null, with the reason.

    ``null_value`` for a null payload, ``unparsable`` when the text is not a
    JSON object, otherwise ``no_fields``.
    """
    decoded = decode_messages(distinct_records(records), keep=("partition", "offset", "value"))
    all_null = F.lit(True)
    for c in POSITION_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    v = _variant(decoded)
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~_is_object(v), "unparsable")
        .otherwise("no_fields")
    )
    return decoded.where(all_null).select(
        "partition", "offset", payload_text(F.col("value")).alias("value_text"), reason.alias("reason")
    )


def field_type_errors(records: DataFrame) -> DataFrame:
    """Per field, records where the key is present with a non-null value of the wrong type.

    Text fields accept strings, numbers and booleans; measures accept only
    JSON numbers; time must be text holding a valid day-first date.
    """
    objects = distinct_records(records).select(_variant(records).alias("v")).where(_is_object(F.col("v")))
    checks = []
    for field in POSITION_COLUMNS:
        value = F.try_variant_get(F.col("v"), f"$.{field}", "variant")
        present = value.isNotNull() & ~F.is_variant_null(value)
        kind = F.schema_of_variant(value)
        if field == "time":
            text = F.try_variant_get(F.col("v"), "$.time", "string")
            bad = ~kind.startswith("STRING") | parse_wire_time(text).isNull()
        elif field in TEXT_FIELDS:
            bad = kind.startswith("OBJECT") | kind.startswith("ARRAY")
        else:
            numeric = kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)")
            bad = ~numeric
        checks.append(F.count(F.when(present & bad, 1)).alias(field))
    counts = objects.agg(*checks)
    rows = counts.unpivot([], POSITION_COLUMNS, "field", "records")
    return rows.where(F.col("records") > 0)


def offset_gaps(records: DataFrame) -> DataFrame:
    """Per topic partition: offset span, distinct offsets, missing and repeated ones."""
    return (
        records.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.countDistinct("offset").alias("records"),
            F.count(F.lit(1)).alias("_rows"),
        )
        .select(
            "topic",
            "partition",
            "min_offset",
            "max_offset",
            "records",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
            (F.col("_rows") - F.col("records")).alias("repeated"),
        )
    )


def arrival_throughput(records: DataFrame, interval: str = "1 minute") -> DataFrame:
    """Records and payload bytes per partition and epoch-aligned interval of arrival."""
    return (
        distinct_records(records)
        .groupBy("partition", F.window("timestamp", interval).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("bigint").alias("payload_bytes"),
        )
        .select("partition", F.col("w.start").alias("window_start"), "messages", "payload_bytes")
    )


def event_lag(records: DataFrame) -> DataFrame:
    """Per record with a readable event time: arrival minus event time in seconds."""
    decoded = decode_messages(distinct_records(records), keep=("partition", "timestamp"))
    lag = (F.unix_micros("timestamp") - F.unix_micros("time")) / 1_000_000.0
    return decoded.where(F.col("time").isNotNull()).select("partition", lag.alias("lag"))


def late_messages(records: DataFrame, lateness_seconds: int = 10) -> DataFrame:
    """Records whose event time is more than ``lateness_seconds`` behind the newest seen before them.

    Arrival order is (timestamp, partition, offset). The running maximum over
    that order is a parallel prefix scan: records are range-partitioned in
    arrival order, each range computes its own running maximum, and the
    maximum of all earlier ranges (one row per range, a small table) is
    carried in. No task ever sees more than its own range.
    """
    decoded = decode_messages(distinct_records(records), keep=("partition", "offset", "timestamp"))
    order = ["timestamp", "partition", "offset"]
    rows = decoded.select(*order, "time", F.unix_micros("time").alias("t_us"))
    checkpoint_root(records.sparkSession)
    n = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Materialised once, so the per-range maxima and the scan see the same ranges.
    ranged = rows.repartitionByRange(n, *order).withColumn("pid", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("prev_us", F.max("t_us").over(within))
    part_max = ranged.groupBy("pid").agg(F.max("t_us").alias("m"))
    carry = part_max.select(
        "pid", F.max("m").over(Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)).alias("carry")
    )
    newest = F.greatest(F.col("prev_us"), F.col("carry"))
    joined = scanned.join(F.broadcast(carry), "pid", "left").withColumn("newest_us", newest)
    late = joined.where(F.col("time").isNotNull() & (F.col("t_us") < F.col("newest_us") - lateness_seconds * 1_000_000))
    return late.select(
        "partition",
        "offset",
        "time",
        F.col("timestamp").alias("arrival"),
        F.floor((F.col("newest_us") - F.col("t_us")) / 1_000_000).cast("bigint").alias("lag_seconds"),
    )
