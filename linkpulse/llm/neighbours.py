"""Approximate nearest neighbours with a hash-prefix forest.

Each tree writes every vector as a string of 64 bits, the sides of random
hyperplanes it lies on, and keeps the strings in sorted order. Vectors with a
long common prefix lie close together, and are one range of the sorted array.
A query starts at its longest matching prefix over all trees and then shortens
the prefix in all trees at once until enough candidates are in reach.

The vectors are indexed in blocks of bounded size, each with a forest of its
own; queries visit every block and the best of all blocks are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.llm.common import prepare

DEPTH = 64


class PrefixForest:
    """Sorted arrays of hash strings over the rows of a matrix."""

    def __init__(self, vectors, trees: int, seed: int):
        import numpy as np

        draw = np.random.default_rng(seed)
        self.centre = vectors.mean(axis=0)
        self.planes = draw.standard_normal((trees, vectors.shape[1], DEPTH))
        self.order, self.strings = [], []
        for strings in self.hash(vectors):
            order = np.argsort(strings, kind="stable")
            self.order.append(order)
            self.strings.append(strings[order])

    def hash(self, vectors):
        """Per tree, the 64-bit string of every vector."""
        import numpy as np

        for planes in self.planes:
            yield np.packbits((vectors - self.centre) @ planes > 0, axis=1).view(">u8").ravel().astype(np.uint64)

    def candidates(self, queries, least: int) -> list:
        """For every query the rows whose strings share the longest prefix that reaches ``least`` rows."""
        import numpy as np

        strings = list(self.hash(queries))
        found = [None] * len(queries)
        open_queries = np.arange(len(queries))
        for length in range(DEPTH, -1, -1):
            rest = np.uint64((1 << (DEPTH - length)) - 1)
            ranges = []
            for mine, sorted_strings in zip(strings, self.strings, strict=True):
                low = mine[open_queries] & ~rest
                ranges.append((np.searchsorted(sorted_strings, low, "left"), np.searchsorted(sorted_strings, low | rest, "right")))
            reach = sum(hi - lo for lo, hi in ranges)
            left = []
            for i, q in enumerate(open_queries):
                if reach[i] >= least or length == 0:
                    rows = np.zeros(len(self.order[0]), bool)
                    for order, (lo, hi) in zip(self.order, ranges, strict=True):
                        rows[order[lo[i] : hi[i]]] = True
                    if rows.sum() >= least or length == 0:
                        found[q] = np.flatnonzero(rows)
                        continue
                left.append(q)
            open_queries = np.array(left, int)
            if not left:
                return found
        return found


def clean_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v) of the ids with a finite vector that is not all zero; the smallest of several."""
    v = F.col(vector_col).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = F.col(id_col).isNotNull() & v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0)
    return vectors.where(good).select(F.col(id_col).alias("id"), v.alias("v")).groupBy("id").agg(F.min("v").alias("v"))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    trees: int = 16,
    share: float = 0.75,
    block_rows: int = 8192,
    query_rows: int = 4096,
    seed: int = 7,
) -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank, ``id_col``, score.

    ``score`` is the Euclidean distance in double precision, ties go to the
    smaller id, and a query never finds its own id. ``share`` is the part of a
    block's distinct vectors that a query's common prefixes must reach: vectors
    without cluster structure need over half for a recall of 0.9, clustered
    ones a few hundredths. Equal vectors count once in the index, with their
    ``k + 1`` smallest ids, so any number of copies is found in order. Null or
    zero vectors, and those with null or non-finite components, take no part;
    vectors of another dimension than the query's are not compared. Of rows
    with equal ids the smallest vector counts.
    """
    spark = prepare(vectors.sparkSession)
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = clean_vectors(vectors, id_col, vector_col)
    asked = clean_vectors(queries, id_col, vector_col)
    blocks = max(1, -(-rows.count() // block_rows))
    parts = max(1, -(-asked.count() // query_rows))
    sides = (
        rows.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks")).select(
            "*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
        ),
        asked.select("id", "v", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"), F.lit(True).alias("asks")).withColumn(
            "part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
        ),
    )

    def search(frame):
        import numpy as np
        import pandas as pd

        out = []
        sizes = frame["v"].str.len()
        for _, same in frame.groupby(sizes):
            block, ask = same[~same["asks"]], same[same["asks"]]
            if block.empty or ask.empty:
                continue
            block = block.sort_values("id")
            x, first, copy_of = np.unique(np.stack(block["v"].to_numpy()), axis=0, return_index=True, return_inverse=True)
            ids = block["id"].to_numpy()
            by_vector = np.argsort(copy_of.ravel(), kind="stable")
            starts = np.searchsorted(copy_of.ravel()[by_vector], np.arange(len(x) + 1))
            q = np.stack(ask["v"].to_numpy())
            near = PrefixForest(x, trees, seed).candidates(q, min(len(x), max(k + 1, int(share * len(x)))))
            for me, v, rows_near in zip(ask["id"], q, near, strict=True):
                far = np.sqrt(((x[rows_near] - v) ** 2).sum(axis=1))
                if len(far) > k + 1:
                    edge = np.partition(far, k)[k]
                    rows_near, far = rows_near[far <= edge], far[far <= edge]
                hits = [(d, i) for d, r in zip(far, rows_near, strict=True) for i in ids[by_vector[starts[r] : starts[r + 1]][: k + 1]] if i != me]
                out += [(me, i, d) for d, i in sorted(hits)[:k]]
        return pd.DataFrame(out, columns=["query_id", "id", "score"])

    found = sides[0].unionByName(sides[1]).groupBy("block", "part").applyInPandas(search, f"query_id {kind}, id {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
