"""Running streaming queries and keeping whole-result tables up to date."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linkpulse.config import list_names, path_exists, remove_folder


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source's limits give, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def replace_table(path: str, finish: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that writes a new version of a Parquet table with each batch.

    Used with ``complete`` output mode, where every micro-batch carries the
    whole current state; ``finish`` turns it into the table's rows. Readers
    find the newest complete version with :func:`current_version`, also while
    the next one is written or after a crash. The two newest versions stay.
    """
    written: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = f"{path}/{batch_id:012d}-{uuid.uuid4().hex}"
        (finish(batch) if finish else batch).write.parquet(version)
        written.append(version)
        if len(written) > 2:
            remove_folder(batch.sparkSession, written.pop(0))

    return handle


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of a live table, or None before the first."""
    complete = [v for v in list_names(spark, path) if path_exists(spark, f"{path}/{v}/_SUCCESS")]
    return f"{path}/{max(complete)}" if complete else None
