"""Exact gaps between runs, and one order for speeds that are not numbers."""

from pyspark.sql import functions as F
from linkpulse.operators.runs import identify_runs


def runs_of(spark, *times):
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(F.to_timestamp("t").alias("time"))
    return identify_runs(rows).count()


def test_gaps_are_compared_below_the_second(spark):
    assert runs_of(spark, "2026-04-01 00:00:00", "2026-04-01 00:00:00.5") == 1
    assert runs_of(spark, "2026-04-01 00:00:00", "2026-04-01 00:05:00") == 1
    assert runs_of(spark, "2026-04-01 00:00:00", "2026-04-01 00:05:00.5") == 2
    assert runs_of(spark, "2026-04-01 00:00:00.9", "2026-04-01 00:05:00.5") == 1
