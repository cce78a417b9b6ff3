"""Hard negatives for contrastive training, mined exactly.

A hard negative of an anchor has another label but scores nearly as high as a
positive. Scores are inner products of integer vectors. Every vector stores its
angles to a few reference directions; by the triangle inequality they bound the
angle between two vectors, and with their norms the score. Vectors are scored
in windows of similar angles, and a window is skipped if its bounds show that
it holds no score an anchor asks for.

Anchors and rows are dealt into blocks of bounded size, and each block of
anchors meets each block of rows once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.llm.common import prepare, store

# Rows and anchors that one task compares, and rows of a window.
BLOCK_ROWS = 4096
BLOCK_ANCHORS = 1024
WINDOW_ROWS = 128


@dataclass(frozen=True)
class Limits:
    """How many positives and negatives, and which percentages of a positive's score a negative may have."""

    positives: int = 5
    negatives: int = 3
    least: int = 50
    most: int = 95


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """(id, label, v) of the usable rows, components multiplied by ``scale`` and rounded down; one row per id."""
    x = F.col(vector_col).cast("array<double>")
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    good = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & x.isNotNull() & ~bad
    v = F.transform(x, lambda c: F.floor(c * scale).cast("double"))
    rows = vectors.where(good).select(F.col(id_col).alias("id"), F.struct(F.col(label_col).alias("label"), v.alias("v")).alias("r"))
    return rows.groupBy("id").agg(F.min("r").alias("r")).select("id", "r.label", "r.v", F.size("r.v").alias("size"))


def with_angles(rows: DataFrame, references: int) -> DataFrame:
    """Stored ``rows`` with their norm and their angles to reference directions.

    The directions are those of the ``references`` rows with the smallest hash
    of their id. They influence the number of windows skipped, not the result.
    """
    rows = store(rows, "integer-vectors")
    chosen = [r["v"] for r in rows.where(F.exists("v", lambda c: c != 0)).orderBy(F.xxhash64("id"), "id").limit(references).collect()]

    def measure(frames):
        import numpy as np

        for frame in frames:
            frame["norm"] = [float(np.sqrt(v @ v)) for v in frame["v"]]
            angles = np.full((len(frame), len(chosen)), np.pi / 2)
            for size, at in frame.groupby("size").indices.items():
                same = [i for i, r in enumerate(chosen) if len(r) == size]
                if same and size:
                    r = np.array([chosen[i] for i in same])
                    r /= np.sqrt((r * r).sum(axis=1))[:, None]
                    norm = np.maximum(frame["norm"].to_numpy()[at], 1e-300)
                    cosine = np.stack(frame["v"].to_numpy()[at]) @ r.T / norm[:, None]
                    angles[np.ix_(at, same)] = np.arccos(np.clip(cosine, -1, 1))
            # Where a direction has another size or a vector is zero, nothing is known of the angle.
            frame["angles"] = list(angles)
            yield frame

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return store(rows.mapInPandas(measure, f"{fields}, norm double, angles array<double>"), "angles")


class Windows:
    """Rows of one block in windows of similar angles, with the bounds of each window."""

    def __init__(self, frame):
        import numpy as np

        self.v, norm, angles = np.stack(frame["v"].to_numpy()), frame["norm"].to_numpy(), np.stack(frame["angles"].to_numpy())
        nearest = angles.argmin(axis=1) if angles.shape[1] else np.zeros(len(norm), int)
        own = angles[np.arange(len(norm)), nearest] if angles.shape[1] else norm
        order = np.lexsort((own, nearest))
        self.members = [order[i : i + WINDOW_ROWS] for i in range(0, len(order), WINDOW_ROWS)]
        self.sizes = np.array([len(m) for m in self.members])
        self.angles = np.stack([(angles[m].min(axis=0), angles[m].max(axis=0)) for m in self.members])
        self.norms = np.array([(norm[m].min(), norm[m].max()) for m in self.members])

    def bounds(self, norm, angles):
        """Least and greatest score that each vector can have with a row of each window, rounded outwards."""
        import numpy as np

        a, low, high = angles[:, None, :], self.angles[:, 0], self.angles[:, 1]
        near = np.maximum(low - a, a - high).max(axis=2, initial=0.0)
        far = np.minimum(a + high, 2 * np.pi - a - low).min(axis=2, initial=np.pi)
        short, long = norm[:, None] * self.norms[:, 0], norm[:, None] * self.norms[:, 1]
        slack = 1e-6 * long + 1
        best, worst = np.cos(near), np.cos(np.maximum(near, far))
        return np.where(worst > 0, short, long) * worst - slack, np.where(best > 0, long, short) * best + slack

    def scores(self, vectors, wanted):
        """Scores of each vector with all rows; minus infinity in windows that are not wanted."""
        import numpy as np

        out = np.full((len(vectors), len(self.v)), -np.inf)
        for i, members in enumerate(self.members):
            asking = np.flatnonzero(wanted[:, i])
            if len(asking):
                out[np.ix_(asking, members)] = vectors[asking] @ self.v[members].T
        return out


def take_best(scores, k: int):
    """(row, column, score) of the ``k`` greatest scores of each row; of equal ones the first column."""
    import numpy as np

    rows = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        at = scores.argmax(axis=1)
        best = scores[rows, at]
        found = np.flatnonzero(best > -np.inf)
        yield from zip(found.tolist(), at[found].tolist(), best[found].tolist())
        scores[rows, at] = -np.inf


def meet(anchors: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Anchors and rows with equal ``keys``, dealt into groups (keys, block, part) that hold every pair once."""
    blocks = rows.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    parts = anchors.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK_ANCHORS).alias("parts"))
    plan = store(blocks.join(parts, keys), "blocks")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    one_of = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    hosts = rows.join(plan, keys).withColumn("block", one_of("blocks")).withColumn("part", every("parts"))
    guests = anchors.join(plan, keys).withColumn("part", one_of("parts")).withColumn("block", every("blocks"))
    both = hosts.withColumn("asks", F.lit(False)).unionByName(guests.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    return both.drop("blocks", "parts")


def sides(frame):
    """Rows in the order of their ids, and anchors, of one group; None if either is missing."""
    rows, anchors = frame[~frame["asks"]].sort_values("id"), frame[frame["asks"]]
    return None if rows.empty or anchors.empty else (rows, anchors)


def best_positives(anchors: DataFrame, rows: DataFrame, limit: int) -> DataFrame:
    """(anchor, id, score) of the ``limit`` best other rows of each anchor's label."""

    def search(frame):
        import numpy as np
        import pandas as pd

        out = []
        if both := sides(frame):
            rows, asking = both
            windows = Windows(rows)
            low, high = windows.bounds(asking["norm"].to_numpy(), np.stack(asking["angles"].to_numpy()))
            # A window with more rows than asked for proves that many scores above its least one.
            proven = np.where(windows.sizes > limit, low, -np.inf).max(axis=1)
            scores = windows.scores(np.stack(asking["v"].to_numpy()), high >= proven[:, None])
            ids, mine = rows["id"].to_numpy(), asking["id"].to_numpy()
            at = np.minimum(np.searchsorted(ids, mine), len(ids) - 1)
            self_rows = np.flatnonzero(ids[at] == mine)
            scores[self_rows, at[self_rows]] = -np.inf
            out = [(mine[a], ids[r], int(s)) for a, r, s in take_best(scores, limit)]
        return pd.DataFrame(out, columns=["anchor", "id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    found = meet(anchors, rows, ["label", "size"]).groupBy("label", "size", "block", "part").applyInPandas(search, f"anchor {kind}, id {kind}, score bigint")
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= limit).drop("place")


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    limits: Limits = Limits(), scale: int = 256, references: int = 8,
) -> DataFrame:
    """Hard negatives of each anchor: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    An anchor's positives are the best other rows of its label. For each of them
    the best rows of other labels are returned whose score lies between
    ``limits.least`` and ``limits.most`` percent of the positive's; ties go to the
    smaller id, and ``rank`` runs from 1. ``anchors`` are rows of ``vectors``.
    Rows without an id or label, without a vector, or with null or non-finite
    components take no part; of rows with equal ids the smallest counts.
    Vectors of different sizes are not compared. Scores are exact up to 2 ** 53.
    """
    prepare(vectors.sparkSession)
    rows = with_angles(integer_vectors(vectors, id_col, vector_col, label_col, scale), references)
    asking = rows.join(anchors.select(F.col(id_col).alias("id")).distinct(), "id", "left_semi")
    positives = best_positives(asking, rows, limits.positives).groupBy("anchor").agg(F.collect_list(F.struct("score", "id")).alias("p"))
    positives = positives.select(F.col("anchor").alias("id"), F.col("p.score").alias("scores"), F.col("p.id").alias("ids"))
    asking = store(asking.join(positives, "id"), "anchors")

    def search(frame):
        import numpy as np
        import pandas as pd

        out = []
        if both := sides(frame):
            rows, asking = both
            windows = Windows(rows)
            low, high = windows.bounds(asking["norm"].to_numpy(), np.stack(asking["angles"].to_numpy()))
            tops = np.array([s.max() for s in asking["scores"]], float)
            floors = np.array([s.min() for s in asking["scores"]], float)
            wanted = (100 * high >= limits.least * floors[:, None]) & (100 * low <= limits.most * tops[:, None])
            scores = windows.scores(np.stack(asking["v"].to_numpy()), wanted)
            scores[asking["label"].to_numpy()[:, None] == rows["label"].to_numpy()] = -np.inf
            ids, mine = rows["id"].to_numpy(), asking["id"].to_numpy()
            for i in range(limits.positives):
                have = np.flatnonzero(asking["scores"].str.len().to_numpy() > i)
                score = np.array([s[i] for s in asking["scores"].to_numpy()[have]], float)
                partner = [p[i] for p in asking["ids"].to_numpy()[have]]
                near = scores[have]
                near[(100 * near < limits.least * score[:, None]) | (100 * near > limits.most * score[:, None])] = -np.inf
                out += [(mine[have[a]], partner[a], int(score[a]), ids[r], int(s)) for a, r, s in take_best(near, limits.negatives)]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"anchor_id {kind}, positive_id {kind}, positive_score bigint, negative_id {kind}, negative_score bigint"
    found = meet(asking, rows, ["size"]).groupBy("size", "block", "part").applyInPandas(search, schema)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= limits.negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
