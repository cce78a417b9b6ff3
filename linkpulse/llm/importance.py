"""Resampling of documents towards the word statistics of a target text.

Features are runs of one to three words, hashed into buckets by CRC-32. A
bucket's gain is the logarithm of how much likelier the target uses it than the
documents do, and a document weighs the sum of its features' gains. Weights
plus noise give a draw without replacement in proportion to importance.

Frequent words and pairs of words form the head of the vocabulary: their
checksums are broadcast. Features of the tail are hashed where they stand. Both
give the same buckets, so the totals are exact whatever the head holds.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import chain
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import map_columns, store
from linkpulse.llm.contamination import words_of

# Distinct features that a task counts before it reports the frequent ones.
COUNTED = 1_000_000


class Checksums(dict):
    """CRC-32 of the head's features; that of any other feature is computed when asked for.

    A word is a key as it is, a pair as a tuple.
    """

    def __missing__(self, feature: bytes | tuple[bytes, bytes]) -> int:
        return crc32(feature if isinstance(feature, bytes) else b" ".join(feature))


def feature_buckets(words: list[bytes], known: Checksums, buckets: int):
    """The bucket of every run of one to three words, repeats included."""
    import numpy as np

    one = map(known.__getitem__, words)
    two = list(map(known.__getitem__, zip(words, words[1:])))
    three = map(crc32, (b" " + w for w in words[2:]), two)
    return np.fromiter(chain(one, two, three), np.int64) % buckets


def frequent_features(texts: DataFrame, head: int) -> Checksums:
    """Checksums of the words and pairs whose share of all words or pairs is at least 1 / ``head``.

    Such a feature has that share in some part of the texts, so every task
    reports the ones that are frequent in its parts. At most ``2 * head`` are
    taken, those reported most.
    """

    def report(batches):
        words, pairs = Counter(), Counter()

        def frequent():
            for counts in (words, pairs):
                least = counts.total() / head
                found = [(f if isinstance(f, bytes) else b" ".join(f), n) for f, n in counts.items() if n >= least]
                counts.clear()
                if found:
                    yield [list(c) for c in zip(*found, strict=True)]

        for (column,) in batches:
            for text in column:
                found = words_of(text)
                words.update(found)
                pairs.update(zip(found, found[1:]))
            if len(pairs) > COUNTED:
                yield from frequent()
        yield from frequent()

    reported = map_columns(texts.select("text"), report, "feature binary, n bigint")
    most = reported.groupBy("feature").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "feature").limit(2 * head)
    split = [bytes(r["feature"]).split(b" ") for r in most.collect()]
    return Checksums({(w[0] if len(w) == 1 else tuple(w)): crc32(b" ".join(w)) for w in split})


def bucket_totals(texts: DataFrame, known, buckets: int) -> list[int]:
    """Features of all texts in each bucket."""

    def count(batches):
        import numpy as np

        totals = np.zeros(buckets, np.int64)
        for (column,) in batches:
            for text in column:
                totals += np.bincount(feature_buckets(words_of(text), known.value, buckets), minlength=buckets)
        used = np.flatnonzero(totals)
        yield [used.tolist(), totals[used].tolist()]

    totals = [0] * buckets
    for r in map_columns(texts.select("text"), count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[r["bucket"]] = r["n"]
    return totals


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of target to source shares per bucket, each count plus one, rounded down."""
    s_all, t_all = float(sum(source) + len(source)), float(sum(target) + len(target))
    return [math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(source, target, strict=True)]


def noise(id_col: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the id and the seed only, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def number_rows(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their place in a global order, from 1, as column ``place``.

    Rows are dealt by ranges of the order and sorted within them; a range's
    places start after all rows of the ranges before it.
    """
    spark = rows.sparkSession
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    dealt = store(dealt.withColumn("range", F.shiftright("at", 33)).withColumn("at", F.col("at").bitwiseAND((1 << 33) - 1)), "ordered")
    before, starts = 0, []
    for r in dealt.groupBy("range").count().orderBy("range").collect():
        starts.append((r["range"], before))
        before += r["count"]
    ranges = spark.createDataFrame(starts, "range bigint, before bigint")
    return dealt.join(ranges, "range").withColumn("place", F.col("before") + F.col("at") + 1).drop("range", "before", "at")


def resample_towards(
    documents: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 5,
    least_words: int = 20, buckets: int = 10_000, head: int = 20_000, seed: int = 42,
) -> DataFrame:
    """Draw documents that read like ``target``: ``id_col``, n_features, weight, score, rank.

    ``percent`` percent of the documents with at least ``least_words`` words are
    drawn, those with the highest scores; ties go to the smaller id. ``rank``
    runs from 1 and is null for documents that are not drawn. Null and empty
    texts have no features and weigh 0. Repeated rows count, and are drawn, one
    by one. With an empty target every bucket is as likely as any other there.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wanted = target.select(F.col(text_col).alias("text"))
    context = docs.sparkSession.sparkContext
    known = context.broadcast(frequent_features(docs, head))
    gains = context.broadcast(bucket_gains(bucket_totals(docs, known, buckets), bucket_totals(wanted, known, buckets)))

    def weigh(batches):
        import numpy as np

        gain = np.array(gains.value, np.int64)
        for ids, texts in batches:
            words = [words_of(t) for t in texts]
            found = [feature_buckets(w, known.value, buckets) for w in words]
            yield [ids, [len(w) >= least_words for w in words], [len(f) for f in found], [int(gain[f].sum()) for f in found]]

    kind = docs.schema["id"].dataType.simpleString()
    weighed = map_columns(docs, weigh, f"id {kind}, long boolean, n_features bigint, weight bigint")
    scored = store(weighed.withColumn("score", F.col("weight") + noise(F.col("id"), seed)), "importance")
    draws = percent * scored.where("long").count() // 100
    placed = number_rows(scored, [F.desc("long"), F.desc("score"), F.asc("id")])
    return placed.select(
        F.col("id").alias(id_col), "n_features", "weight", "score", F.when(F.col("place") <= draws, F.col("place")).alias("rank")
    )
