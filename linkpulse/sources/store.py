"""The two stores: partitioned Parquet folders written batch by batch.

The ingest lays out both stores as ``<store>/event_date=D/batch_id=N/``. A write
replaces exactly the partitions present in the written rows (dynamic partition
overwrite), so writing one micro-batch again after a failure replaces its
earlier rows instead of adding copies. Reads that filter on ``event_date``
skip every other date's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.config import list_names, path_exists, work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a new work folder and read it back.

    Later steps start from the files, so lineage stays short, a lost executor
    costs no recomputation, and joins are planned with the result's real size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


STORE_PARTITIONS = ("event_date", "batch_id")
# Batch id of observations taken over from elsewhere; micro-batches count from 0.
HISTORY_BATCH = -1

# Rows per output file for bulk rewrites: about 128 to 256 MB of Parquet for
# the narrow telemetry rows.
ROWS_PER_FILE = 4_000_000


def clustered(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Rows of each partition folder brought together, in one shuffle.

    Folders of a date may be of any size: they are rebalanced, so that a large
    one is written by several tasks. Folders of a micro-batch are small but
    many: a fixed number of tasks keeps their creation parallel.
    """
    if "batch_id" in partition_by:
        return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by)
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = STORE_PARTITIONS, rows_per_file: int | None = None
) -> None:
    """Write rows into a partitioned Parquet folder, replacing only their partitions.

    Without ``rows_per_file`` every task writes its own rows, which suits a
    micro-batch (one batch id, one or two dates) read from many topic
    partitions: no shuffle, and the write is as parallel as the read. Bulk
    rewrites that touch many folders (thousands of batches, whole days) set
    it: rows are clustered by folder and no file gets more than that many.
    """
    writer = (clustered(df, partition_by) if rows_per_file else df).write
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", str(rows_per_file))
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def has_batch_folders(spark: SparkSession, path: str) -> bool:
    """Whether a store has a folder per micro-batch, as the ingest writes it; a store without rows has none."""
    dates = [n for n in list_names(spark, path) if n.startswith("event_date=")]
    return bool(dates) and any(n.startswith("batch_id=") for n in list_names(spark, f"{path}/{dates[0]}"))


def replace_batches(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write all rows of some batches into a store, leaving its other batches as they are.

    A store that the ingest writes keeps its folder per batch, and only those
    of the given batches are replaced. Any other store, a new one too, has a few
    files per event date, however many batches there are: the dates of the given
    batches are written again, with the rows that other batches have there.
    """
    spark = df.sparkSession
    if has_batch_folders(spark, path):
        return overwrite_partitions(df, path, rows_per_file=rows_per_file)
    if path_exists(spark, path):
        df = stored(df, "new-batches")
        old, new = spark.read.schema(df.schema).parquet(path), df.select(*STORE_PARTITIONS).distinct()
        same_date = old["event_date"].eqNullSafe(new["event_date"])
        others = old.join(new, same_date, "left_semi").join(new, same_date & old["batch_id"].eqNullSafe(new["batch_id"]), "left_anti")
        # The files that these rows come from are about to be replaced.
        df = df.unionByName(stored(others, "other-batches"))
    overwrite_partitions(df, path, ("event_date",), rows_per_file)


def compact(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Rewrite a store into a few files per event date, each of at most ``rows_per_file`` rows.

    A date holding a large share of the rows is written by several tasks.
    Spark's commit protocol publishes the new files only when every task has
    finished, so readers never see a half-written copy; the source is never
    modified.
    """
    writer = clustered(df, ("event_date",)).write.mode("errorifexists").option("maxRecordsPerFile", str(rows_per_file))
    writer.partitionBy("event_date").parquet(path)


def compact_table(spark, table: str, new_location: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Compact a store registered as a catalog table and switch the table to the copy.

    The compacted copy is written completely to ``new_location`` first; only
    then does the table's location move to it, in one catalog update, so a
    reader of the table sees either the old files or the new ones, never a
    mix. The old files are left in place for the owner of the store to
    remove once no reader uses them.
    """
    compact(spark.table(table), new_location, rows_per_file)
    quoted = new_location.replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{quoted}'")
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
