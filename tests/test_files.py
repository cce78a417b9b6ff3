"""Reading the simulator's CSV export."""

import os

# Made-up export in the simulator's layout: an unnamed index column first.
CSV = """,name,dn,orig,dest,t,link,x,s,v
0,0,5,N1,S1,0.0,waiting_at_origin_node,-1.0,-1.0,-1.0
1,0,5,N1,S1,5.0,N1I1,350.0,-1.0,30.0
2,1,5,E1,W1,7.5,E1I4,400.0,-1.0,
"""


def test_compacted_table_switches_to_the_complete_copy(spark, scratch):
    import glob

    from pyspark.sql import functions as F

    from linkpulse.sources.store import compact_table

    old = os.path.join(scratch, "raw_v1")
    rows = spark.range(200).select(
        F.col("id").cast("string").alias("name"), F.expr("date_add(DATE'2026-04-01', CAST(id % 2 AS INT))").alias("event_date")
    )
    rows.repartition(10).write.partitionBy("event_date").parquet(old)
    spark.sql(f"CREATE TABLE raw_compaction_test (name STRING, event_date DATE) USING parquet PARTITIONED BY (event_date) LOCATION '{old}'")
    spark.catalog.recoverPartitions("raw_compaction_test")
    before = sorted(map(tuple, spark.table("raw_compaction_test").collect()))
    new = os.path.join(scratch, "raw_v2")
    compact_table(spark, "raw_compaction_test", new)
    after = sorted(map(tuple, spark.table("raw_compaction_test").collect()))
    assert after == before
    assert len(glob.glob(os.path.join(new, "event_date=*", "*.parquet"))) == 2
    assert len(glob.glob(os.path.join(old, "event_date=*", "*.parquet"))) == 20
    spark.sql("DROP TABLE raw_compaction_test")


def test_store_files_hold_at_most_the_given_rows(spark, scratch):
    import glob

    from linkpulse.sources.store import overwrite_partitions

    rows = spark.range(1000).selectExpr("1 AS name", "date_add(DATE'2026-04-01', CAST(id % 10 = 0 AS INT)) AS event_date")
    overwrite_partitions(rows, f"{scratch}/store", ("event_date",), rows_per_file=100)
    counts = [spark.read.parquet(f).count() for f in glob.glob(f"{scratch}/store/event_date=*/*.parquet")]
    assert sum(counts) == 1000 and max(counts) <= 100


def test_rebuilt_statistics_replace_only_their_batches(spark, scratch):
    import glob

    from linkpulse.plans.stores import rebuild_link_stats
    from linkpulse.sources.store import overwrite_partitions
    from linkpulse.sources.tables import read_link_stats_store

    # Made-up observations: 40 batches over two dates, one batch without a time.
    raw = spark.range(400).selectExpr(
        "id % 40 AS batch_id", "IF(id % 40 = 7, NULL, TIMESTAMP'2026-04-30 23:59:00' + make_interval(0, 0, 0, 0, 0, id % 2, 0)) AS time",
        "'I11I12' AS link", "CAST(id AS FLOAT) AS speed",
    )
    again = raw.where("batch_id IN (3, 7)").selectExpr("batch_id", "time", "link", "CAST(1 AS FLOAT) AS speed")
    rebuild_link_stats(raw, f"{scratch}/new")
    before = read_link_stats_store(spark, f"{scratch}/new")
    overwrite_partitions(before, f"{scratch}/live")  # a folder per batch, as the ingest writes it
    assert len(glob.glob(f"{scratch}/new/**/*.parquet", recursive=True)) < 10
    folders = glob.glob(f"{scratch}/live/*/*")
    expected = {r["batch_id"]: 10.0 if r["batch_id"] in (3, 7) else r["speed_sum"] for r in before.collect()}
    assert len(expected) == 40 and sum(expected.values()) > 20
    for store in ("new", "live"):
        rebuild_link_stats(again, f"{scratch}/{store}")
        rows = read_link_stats_store(spark, f"{scratch}/{store}").collect()
        assert len(rows) == 40 and {r["batch_id"]: r["speed_sum"] for r in rows} == expected
    assert sorted(glob.glob(f"{scratch}/live/*/*")) == sorted(folders)
