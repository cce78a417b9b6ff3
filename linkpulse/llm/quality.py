"""Text quality by pairwise ranking.

A Bradley-Terry model learns from pairs of a good and a bad document: the
logistic loss of the difference of their features. It ranks documents; the
quantile of the labelled scores at which the bad ones end is the threshold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import map_columns, store

# The score that the threshold quantile is mapped to.
CUT = 0.3
# Weight of the squared weights beside the mean loss.
PENALTY = 1e-3
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def text_features(text: str | None) -> list[float]:
    """Shares of character kinds, word and line shape, and repetition of a whole text."""
    import numpy as np

    text = text or ""
    raw = text.encode()
    n = max(1, len(raw))
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = text.split(), text.split("\n")
    letters = max(1, int(counts[65:91].sum() + counts[97:123].sum()))
    marks = counts[list(PUNCTUATION)]
    return [
        *np.sqrt(marks / n).tolist(),
        float(counts[65:91].sum() / letters),
        float(counts[48:58].sum() / n),
        float(marks.sum() / n),
        float(counts[128:].sum() / n),
        float(np.log1p(len(words))),
        len(raw) / max(1, len(words)) / 10,
        len(set(words)) / max(1, len(words)),
        len(set(lines)) / len(lines),
        float(np.log1p(n / len(lines))),
        1.0 if not words else 0.0,
    ]


@dataclass(frozen=True)
class RankingModel:
    """Weights per feature and the threshold, which has score ``CUT``."""

    weights: list[float]
    threshold: float

    def score(self, features: Column) -> Column:
        """Score from 0 to 1, ``CUT`` at the threshold."""
        rank = F.aggregate(
            F.zip_with(features, F.lit(self.weights), lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x
        )
        return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(self.threshold) - rank) * F.lit((1 - CUT) / CUT))


def document_features(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, features) of every row, from one pass over the texts."""

    def features(batches):
        for ids, texts in batches:
            yield [ids, [text_features(t) for t in texts]]

    kind = documents.schema[id_col].dataType.simpleString()
    return map_columns(documents.select(id_col, text_col), features, f"id {kind}, features array<double>")


def labelled_blocks(features: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """All labelled rows, some hundreds to a row: their features as one matrix, and which of them are good."""
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    rows = features.join(known.where("label IN (0, 1)"), "id").select("features", "label")

    def block(batches):
        import numpy as np

        for values, marks in batches:
            yield [[np.array(values, float).tobytes()], [(np.array(marks) == 1).tobytes()]]

    return store(map_columns(rows, block, "features binary, good binary"), "labelled-features")


def total(blocks: DataFrame, work: Callable) -> list:
    """Sums over all blocks of the arrays that ``work`` makes of a block; each task adds up its own."""
    import numpy as np

    def run(batches):
        sums = None
        for values, marks in batches:
            for x, good in zip(values, marks, strict=True):
                good = np.frombuffer(good, bool)
                made = work(np.frombuffer(x).reshape(len(good), -1), good)
                sums = made if sums is None else [a + b for a, b in zip(sums, made, strict=True)]
        if sums is not None:
            yield [[[a.astype(float).tobytes() for a in sums]], [[a.shape for a in sums]]]

    parts = map_columns(blocks, run, "sums array<binary>, shapes array<array<int>>").collect()
    arrays = [[np.frombuffer(a).reshape(s) for a, s in zip(p["sums"], p["shapes"], strict=True)] for p in parts]
    return [sum(same) for same in zip(*arrays, strict=True)]


def pair_loss(counts, sums, scatter, weights):
    """Mean logistic loss over all pairs of a good and a bad document, its gradient and its curvature.

    Rows of like rank stand together: ``counts`` and ``sums`` of features by
    label (bad, good) and cell. ``scatter`` is the second moment of the features
    by label; what the means of the cells don't explain of it widens the curvature.
    """
    import numpy as np

    means, shares, within = [], [], 0
    for n, s, m in zip(counts, sums, scatter, strict=True):
        some = n > 0
        means.append(s[some] / n[some, None])
        shares.append(n[some] / n.sum())
        within = within + m - (means[-1].T * shares[-1]) @ means[-1]
    bad, good = means
    gap = np.subtract.outer(good @ weights, bad @ weights)
    pairs = np.outer(shares[1], shares[0])
    wrong = np.exp(-np.logaddexp(0, gap))
    pull, bend = pairs * wrong, pairs * wrong * (1 - wrong)
    cross = good.T @ bend @ bad
    curve = (good.T * bend.sum(1)) @ good + (bad.T * bend.sum(0)) @ bad - cross - cross.T + bend.sum() * within
    loss = (pairs * np.logaddexp(0, -gap)).sum() + PENALTY / 2 * weights @ weights
    return (
        loss, pull.sum(0) @ bad - pull.sum(1) @ good + PENALTY * weights, curve + PENALTY * np.eye(len(weights)),
    )


def rank_quantile(blocks: DataFrame, weights, below: int) -> float:
    """The middle of the gap between the ``below`` lowest ranks of all rows and the others; among equal ranks, the nearest gap."""
    import numpy as np

    low, high, under = -1e9, 1e9, 0
    for _ in range(8):  # a thousandth of the span is left, or a few where the gap is
        edges = np.linspace(low, high, 1001)
        counts, = total(blocks, lambda x, good: [np.histogram(x @ weights, edges)[0]])
        reached = under + np.concatenate([[0], counts.cumsum()])
        first, last = np.searchsorted(reached, below), np.searchsorted(reached, below, "right")
        if last - first >= 100:
            return float((edges[first] + edges[last - 1]) / 2)
        low, high, under = edges[first - 1], edges[last], reached[first - 1]
    return float(low if below - under <= reached[last] - below else high)


def fit_ranking(
    features: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", steps: int = 40
) -> RankingModel:
    """Learn from all labelled rows (label 1 good, 0 bad).

    Every good document is compared with every bad one: rows of like rank are
    added up where they lie, and the loss of all pairs follows from these sums.
    Each of at most ``steps`` Newton steps reads the labelled features once.
    Null labels are left out; of several labels the largest counts. Unless good
    and bad documents are labelled, the model ranks all alike and rejects none.
    """
    import numpy as np

    blocks = labelled_blocks(features, labels, id_col, label_col)
    moments = total(blocks, lambda x, good: [
        np.array([(~good).sum(), good.sum()]), np.array([x[~good].sum(0), x[good].sum(0)]),
    ])
    if not moments or not moments[0].all():
        return RankingModel([0.0] * len(text_features("")), -1.0)
    count, centre = moments[0], moments[1].sum(0) / moments[0].sum()
    squares, = total(blocks, lambda x, good: [np.array([(x[k] - centre).T @ (x[k] - centre) for k in (~good, good)])])
    spread = np.sqrt(squares.sum(0).diagonal() / count.sum()) + 1e-6
    scatter = squares / count[:, None, None] / np.outer(spread, spread)

    def cells(weights):
        def work(x, good):
            x = (x - centre) / spread
            cell = np.rint((x @ weights).clip(-16, 16) * 4).astype(int) + 64
            counts, sums = np.zeros((2, 129)), np.zeros((2, 129, x.shape[1]))
            np.add.at(counts, (good.astype(int), cell), 1)
            np.add.at(sums, (good.astype(int), cell), x)
            return [counts, sums]

        return pair_loss(*total(blocks, work), scatter, weights)

    w = np.zeros(len(centre))
    loss, slope, curve = cells(w)
    step = -np.linalg.solve(curve, slope)
    for _ in range(steps):
        tried = cells(w + step)
        if tried[0] > loss + 1e-6:  # too far
            step = step / 2
            continue
        gain, w = loss - tried[0], w + step
        loss, slope, curve = tried
        if gain < 1e-6:
            break
        step = -np.linalg.solve(curve, slope)
    # Rounded, so that the order in which rows were added up doesn't show.
    w = np.round(w, 6) / np.round(spread, 9)
    return RankingModel(w.tolist(), rank_quantile(blocks, w, int(count[0])))


def score_quality(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """Quality of every whole text: ``id_col``, held_out, score, predicted.

    One row in five, by a hash of its id, is held out from training. ``score``
    runs from 0 to 1; ``predicted`` is 1 from ``CUT`` on. Only the text
    decides: null and empty texts share one score, as do equal texts and
    repeated rows. An empty table has no scores.
    """
    features = store(document_features(documents, id_col, text_col), "quality-features")
    out = F.coalesce(F.pmod(F.crc32(F.col("id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))
    model = fit_ranking(features.where(~out), labels, id_col, label_col)
    score = model.score(F.col("features"))
    return features.select(
        F.col("id").alias(id_col), out.alias("held_out"), score.alias("score"), (score >= CUT).cast("int").alias("predicted")
    )
