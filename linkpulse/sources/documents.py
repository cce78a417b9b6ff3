"""Documents in a document store, or in files of the same form.

A store is given as a Spark format and its options, in which ``{collection}``
stands for the collection's name. Connection settings come from the
environment (:func:`store_from_environment`), never from code.

A document's ``_id`` is a digest of its content and its number among equal
documents, so publishing the same rows again names the same documents. A
database connector replaces documents of equal id; files only get new ones.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpulse.config import has_data_files
from linkpulse.functions.timefmt import format_wire_time
from linkpulse.schemas import POSITION_COLUMNS, WIRE_MESSAGE_SCHEMA

FILE_FORMATS = ("json", "parquet", "orc")
# Equal documents that one task numbers and writes.
COPIES = 100_000

# Collections and their fields, as the readers of the store know them.
RAW_COLLECTION = "raw_data"
STATS_COLLECTION = "processed_data"
DOCUMENT_SCHEMAS = {
    RAW_COLLECTION: WIRE_MESSAGE_SCHEMA,
    STATS_COLLECTION: T.StructType(
        [
            T.StructField("time", T.StringType()),
            T.StructField("link", T.StringType()),
            T.StructField("vcount", T.LongType()),
            T.StructField("vspeed", T.DoubleType()),
        ]
    ),
}


@dataclass(frozen=True)
class DocumentStore:
    """Where documents are kept: a Spark format and its options."""

    format: str
    options: dict[str, str] = field(default_factory=dict)

    def options_of(self, collection: str) -> dict[str, str]:
        return {k: v.replace("{collection}", collection) for k, v in self.options.items()}

    def read(self, spark: SparkSession, collection: str, schema: T.StructType) -> DataFrame:
        """The documents of a collection; none before the first is published."""
        options = self.options_of(collection)
        if self.format in FILE_FORMATS and not has_data_files(spark, options["path"]):
            return spark.createDataFrame([], schema)
        return spark.read.format(self.format).schema(schema).options(**options).load()

    def publish(self, rows: DataFrame, collection: str) -> None:
        """Add one document per row; rows published before change nothing."""
        documents = with_ids(rows)
        if self.format in FILE_FORMATS:
            known = self.read(rows.sparkSession, collection, T.StructType.fromDDL("_id string"))
            documents = documents.join(known, "_id", "left_anti")
        documents.write.format(self.format).mode("append").options(**self.options_of(collection)).save()


def store_from_environment(fallback: DocumentStore | None = None) -> DocumentStore:
    """The store that LINKPULSE_DOCUMENTS_FORMAT and LINKPULSE_DOCUMENTS_OPTIONS (a JSON object) describe."""
    name = os.environ.get("LINKPULSE_DOCUMENTS_FORMAT")
    if name:
        return DocumentStore(name, json.loads(os.environ.get("LINKPULSE_DOCUMENTS_OPTIONS", "{}")))
    if fallback is None:
        raise ValueError("set LINKPULSE_DOCUMENTS_FORMAT and LINKPULSE_DOCUMENTS_OPTIONS to name the document store")
    return fallback


def with_ids(rows: DataFrame) -> DataFrame:
    """``rows`` with an ``_id`` made of their content and their number among equal rows.

    Equal rows are counted and written out again, so that no task gathers them;
    large groups are written by several tasks.
    """
    content = F.sha2(F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}), 256)
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("_n")).withColumn("_content", content)
    few = counted.where(F.col("_n") <= COPIES).withColumn("_part", F.lit(0).cast("bigint"))
    parts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / COPIES)))
    many = counted.where(F.col("_n") > COPIES).withColumn("_part", parts).repartition("_content", "_part")
    first = F.col("_part") * COPIES
    number = F.explode(F.sequence(first, F.least(first + COPIES, F.col("_n")) - 1))
    numbered = few.unionByName(many).withColumn("_number", number)
    return numbered.select(F.concat_ws("-", "_content", "_number").alias("_id"), *rows.columns)


def publish_stores(raw: DataFrame, stats: DataFrame, store: DocumentStore) -> None:
    """Publish the raw store and the statistics store as the two collections; times become day-first text."""
    wire_time = format_wire_time(F.col("time"))
    store.publish(raw.select(*POSITION_COLUMNS).withColumn("time", wire_time), RAW_COLLECTION)
    store.publish(stats.select("time", "link", "vcount", "vspeed").withColumn("time", wire_time), STATS_COLLECTION)


def all_documents(spark: SparkSession, store: DocumentStore) -> DataFrame:
    """The documents of both collections under the collection's name; fields that one lacks are null."""
    raw, stats = (
        store.read(spark, name, schema).select(F.lit(name).alias("collection"), *schema.names) for name, schema in DOCUMENT_SCHEMAS.items()
    )
    return raw.unionByName(stats, allowMissingColumns=True)
