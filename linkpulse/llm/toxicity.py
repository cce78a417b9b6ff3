"""Severity of toxic language by cumulative-link ordinal regression.

One set of word weights is shared by all grades; ordered thresholds cut the
weighted sum into grades. The model gives the probability of each grade, and
so the expected severity.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import map_columns, store

WORD = re.compile(r"[^\W\d_]+")
GRADES = 3  # grades above 0
# Beginnings of words are features too, since insults are inflected and compounded.
PREFIXES = (5, 6, 7)


def word_features(text: str | None) -> set[str]:
    """Distinct lower-case words of a whole text, their beginnings marked with a star, and its length class.

    The length class (a power of two of words) lets the model expect more chance
    hits in longer texts.
    """
    found = WORD.findall((text or "").lower())
    words = set(found)
    return words.union({f"#{len(found).bit_length()}"}, *({w[:n] + "*" for w in words if len(w) >= n} for n in PREFIXES))


@dataclass(frozen=True)
class SeverityModel:
    """Weights of words and word beginnings, and the ordered thresholds between grades 0, 1, ..."""

    weights: dict[str, float]
    thresholds: list[float]

    def chances(self, text: str | None) -> list[float]:
        """Probability of reaching grade 1, 2, ..."""
        from math import exp

        total = sum(self.weights.get(w, 0.0) for w in word_features(text))
        return [1 / (1 + exp(min(700.0, t - total))) for t in self.thresholds]


def severity_grades(hits: list[int], toxic: list[int]) -> list[int]:
    """Grade 0 for clean texts, 1 to ``GRADES`` for toxic ones by how many telling words they hold."""
    some = sorted(h for h, t in zip(hits, toxic, strict=True) if t)
    cuts = [some[len(some) * g // GRADES] for g in range(1, GRADES)]
    return [1 + sum(h > c for c in cuts) if t else 0 for h, t in zip(hits, toxic, strict=True)]


def fit_severity(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    sample_rows: int = 20_000, least_documents: int = 4, steps: int = 1500,
) -> SeverityModel:
    """Learn from labelled texts (1 toxic, 0 clean).

    At most ``sample_rows`` labelled rows are used, those with the smallest hash
    of their id. The labels only tell toxic from clean; toxic texts are graded
    by how many distinct features they hold that toxic texts use at least three
    times as often as clean ones. Null labels are left out; of several labels
    the largest counts. Unless toxic and clean texts are labelled, the model
    finds every text clean.
    """
    import numpy as np

    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    sample = known.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(sample, "id")

    def words(batches):
        for _, bodies, marks in batches:
            yield [[list(word_features(t)) for t in bodies], marks]

    rows = store(map_columns(texts, words, "words array<string>, label int"), "labelled-words")
    # Word counts by label are summed by Spark, so only telling words reach the driver.
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not (sizes.get(0) and sizes.get(1)):
        return SeverityModel({}, [700.0] * GRADES)
    counts = rows.select(F.explode("words").alias("word"), "label").groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    ratio = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * F.lit(sizes[0] / sizes[1])
    # A word must lean to one side by more than chance would make it.
    base = F.lit(sizes[1] / (sizes[0] + sizes[1]))
    n = F.col("toxic") + F.col("clean")
    surprise = (F.col("toxic") - n * base) / F.sqrt(n * base * (1 - base))
    kept = counts.where(n >= least_documents).where((F.abs(surprise) >= 4.0) | F.startswith("word", F.lit("#"))).select("word", ratio.alias("ratio"))
    ratios = {r["word"]: r["ratio"] for r in kept.orderBy("word").collect()}
    vocabulary = {w: i for i, w in enumerate(ratios)}

    def positions(batches):
        for found, marks in batches:
            yield [[[vocabulary[w] for w in words if w in vocabulary] for words in found], marks]

    # Only the places of the words that occur reach the driver: one pair (text, word) for each.
    data = map_columns(rows, positions, "places array<int>, label int").toArrow().combine_chunks()
    places = data["places"].combine_chunks()
    word, text = places.flatten().to_numpy(), np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
    telling = np.array([r >= 3 and w[0] != "#" for w, r in ratios.items()], bool)
    hits = np.bincount(text[telling[word]], minlength=len(places))
    grade = np.array(severity_grades(hits.tolist(), data["label"].to_pylist()))
    x = np.zeros((len(places), len(vocabulary)), np.float32)
    x[text, word] = 1
    levels = np.arange(1, GRADES + 1)
    reached = (grade[:, None] >= levels).astype(float)
    # Toxic texts are few; weighting them keeps the model from calling doubtful ones clean.
    weight = np.where(grade > 0, (sizes[0] / sizes[1]) ** 0.5, 1.0)[:, None]
    w, first, gaps = np.zeros(len(vocabulary)), 1.0, np.zeros(GRADES - 1)
    speed = np.zeros(len(vocabulary) + GRADES)
    for _ in range(steps):
        # Gaps are kept as logarithms, so the thresholds stay ordered.
        cuts = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        total = x @ w.astype(np.float32)
        error = weight * (reached - 1 / (1 + np.exp(np.clip(cuts - total[:, None], -30, 30))))
        slope = error.mean(axis=0)
        later = np.cumsum(slope[::-1])[::-1]
        pull = error.sum(axis=1).astype(np.float32) @ x / len(places)
        step = np.concatenate([pull - 1e-4 * w, [-later[0]], -later[1:] * np.exp(gaps)])
        speed = 0.9 * speed + step
        w, first, gaps = w + speed[: len(w)], first + speed[len(w)], gaps + 0.1 * speed[len(w) + 1 :]
    return SeverityModel({k: float(w[i]) for k, i in vocabulary.items()}, cuts.tolist())


def score_toxicity(documents: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Severity of every whole text: ``id_col``, severity, grade, toxic.

    ``severity`` is the expected grade (0 to ``GRADES``), ``grade`` the number of
    grades that are likelier reached than not, ``toxic`` whether it is above 0.
    Null and empty texts hold no word and score lowest; repeated rows score alike.
    """

    def score(batches):
        for ids, texts in batches:
            chances = [model.chances(t) for t in texts]
            grades = [sum(c >= 0.5 for c in x) for x in chances]
            yield [ids, [sum(x) for x in chances], grades, [g > 0 for g in grades]]

    kind = documents.schema[id_col].dataType.simpleString()
    return map_columns(documents.select(id_col, text_col), score, f"`{id_col}` {kind}, severity double, grade int, toxic boolean")
