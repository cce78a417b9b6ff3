"""URL allow and block rules by a sorted sweep over reversed hosts.

Written with the labels reversed (``org.example.``), a host and all of its
subdomains form one interval of the sort order, and intervals of different
hosts are nested or apart. A sweep in that order therefore needs only a stack
of the hosts whose interval is open. Each interval's start and end carry the
stack that holds from there on; URLs sorted in between take the latest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STACK = "array<struct<path:string,rule:string,verdict:string>>"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Sort key under which a host and its subdomains are neighbours."""
    return F.concat(F.array_join(F.reverse(F.split(host, "[.]")), "."), F.lit(".")).cast("binary")


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path, verdict) as a DataFrame."""
    rows = F.array(*[F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules])
    return spark.range(1).select(F.inline(rows))


def interval_stacks(rules: DataFrame) -> DataFrame:
    """Start and end of every rule host's interval with the rules open after it."""
    rules = rules.where("host IS NOT NULL AND verdict IS NOT NULL").select(
        F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    )
    own = rules.groupBy("host").agg(
        F.collect_set(F.struct("path", F.concat("host", "path").alias("rule"), "verdict")).alias("own")
    )
    labels = F.split("host", "[.]")
    depth = F.explode(F.sequence(F.lit(1), F.size(labels))).alias("depth")
    above = own.select("host", labels.alias("labels"), depth).select(
        "host", F.array_join(F.expr("slice(labels, depth, size(labels))"), ".").alias("above")
    )
    nested = above.join(own.withColumnRenamed("host", "above"), "above").groupBy("host").agg(
        F.flatten(F.collect_list("own")).alias("inside"),
        F.flatten(F.collect_list(F.when(F.col("above") != F.col("host"), F.col("own")))).alias("outside"),
    )
    key = host_key(F.col("host"))
    # No UTF-8 text holds the byte FF, so it closes the interval.
    return nested.select(F.inline(F.array(
        F.struct(key.alias("key"), F.col("inside").alias("stack")),
        F.struct(F.concat(key, F.lit(b"\xff")).alias("key"), F.col("outside").alias("stack")),
    )))


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Verdict of the longest fitting rule for every row: ``id_col``, host, path, rule, verdict.

    A rule fits its host and all subdomains when the URL's path starts with the
    rule's path. Of equally long rules that fit, the last in text order wins,
    and ``block`` goes before ``allow``. URLs that no rule fits get ``default``
    and a null rule. A null URL, or one without ``://``, has an empty host and
    path. Repeated rows are judged one by one; empty tables give empty results.

    The rows are dealt to as many sweeps as there are shuffle partitions, each
    with all intervals, so a host with most of the rows does not end up in one
    task.
    """
    spark = pages.sparkSession
    sweeps = int(spark.conf.get("spark.sql.shuffle.partitions")) * 4
    urls = pages.select(
        F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
        F.pmod(F.monotonically_increasing_id(), F.lit(sweeps)).cast("int").alias("sweep"), F.lit(1).alias("is_url"),
    ).withColumn("key", host_key(F.col("host"))).withColumn("stack", F.lit(None).cast(STACK))
    edges = interval_stacks(rules).select(
        F.lit(None).cast(pages.schema[id_col].dataType).alias("id"), F.lit("").alias("host"), F.lit("").alias("path"),
        F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))).alias("sweep"), F.lit(0).alias("is_url"), "key", "stack",
    )
    order = Window.partitionBy("sweep").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = urls.unionByName(edges).withColumn("stack", F.last("stack", ignorenulls=True).over(order)).where("is_url = 1")
    fitting = F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(F.length(r["rule"]).alias("n"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    return swept.withColumn("best", best).select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
