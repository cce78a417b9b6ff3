"""Taking over the observations that a document store already holds.

The stream job that filled the store read its topic from the start again after
every restart, so equal documents are one observation. The history becomes one
batch of its own in both stores: importing it again replaces that batch, and a
later ingest adds its micro-batches beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.timefmt import parse_wire_time
from linkpulse.operators.link_stats import partial_link_stats
from linkpulse.operators.positions import with_event_date
from linkpulse.schemas import LINK_STATS_STORE_COLUMNS, POSITION_COLUMNS, RAW_STORE_COLUMNS, WIRE_MESSAGE_SCHEMA
from linkpulse.sources.documents import RAW_COLLECTION, DocumentStore
from linkpulse.sources.store import HISTORY_BATCH, clustered, overwrite_partitions
from linkpulse.sources.tables import read_raw_store


def observations(documents: DataFrame) -> DataFrame:
    """One row per different document, with ``time`` typed; documents without any value are none."""
    known = F.coalesce(*[F.col(c).cast("string") for c in POSITION_COLUMNS]).isNotNull()
    return documents.select(*POSITION_COLUMNS).where(known).distinct().withColumn("time", parse_wire_time(F.col("time")))


def import_history(
    spark: SparkSession, documents: DocumentStore, raw_store: str, stats_store: str, collection: str = RAW_COLLECTION
) -> None:
    """Write the observations of a collection into the raw store, and their statistics into the other one.

    The statistics are computed from the stored observations, since the
    document store's own ones count repeated documents. A repeated import
    replaces the dates it brings; a date that the collection has lost since
    keeps its earlier import.
    """
    as_history = lambda rows: with_event_date(rows).withColumn("batch_id", F.lit(HISTORY_BATCH).cast("bigint"))
    found = as_history(observations(documents.read(spark, collection, WIRE_MESSAGE_SCHEMA)))
    overwrite_partitions(clustered(found.select(*RAW_STORE_COLUMNS), ("event_date",)), raw_store)
    stored = read_raw_store(spark, raw_store).where(F.col("batch_id") == HISTORY_BATCH)
    stats = as_history(partial_link_stats(stored)).select(*LINK_STATS_STORE_COLUMNS)
    overwrite_partitions(clustered(stats, ("event_date",)), stats_store)
