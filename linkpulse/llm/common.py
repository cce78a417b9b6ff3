"""Helpers shared by the operators: batched Python work and stored results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from linkpulse.config import configure, work_dir

# Rows per Arrow batch: texts may be long, and a worker holds one batch.
BATCH_ROWS = 512


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings and bound the Arrow batches."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark


def map_columns(df: DataFrame, work: Callable[[Iterator[list[list]]], Iterator[list]], schema: str) -> DataFrame:
    """Run ``work`` once per partition over batches given as lists of columns.

    ``work`` yields batches as lists of columns in the order of ``schema``.
    """
    prepare(df.sparkSession)
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    fields = StructType.fromDDL(schema)

    def run(batches):
        import pyarrow as pa

        arrow = to_arrow_schema(fields)
        for columns in work([c.to_pylist() for c in b.columns] for b in batches if b.num_rows):
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)],
                schema=arrow,
            )

    return df.mapInArrow(run, fields)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    spark = prepare(df.sparkSession)
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
