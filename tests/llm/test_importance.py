"""Importance resampling against a plain version, on small rows made up for the test."""

import hashlib
import math
import re
import zlib
from collections import Counter

from linkpulse.llm import importance
from plain import LOWER

TARGET = ["the small grey cat sat on the mat", "a cat and the mat"] * 200 + [None]
CAT = "The small Grey cat no {0} sat on the mat " * 4
# Made up: texts near and far from the target, a repeated row, nulls, empty and long texts, letters beyond ASCII.
DOCS = [(i, CAT.format(i)) for i in range(30)] + [
    (i, f"quarterly revenue figure {i} rose above all earlier estimates " * 4) for i in range(30, 60)
] + [(60, "the cat " * 4000), (61, None), (62, ""), (63, "çà et là, un ÉLAN " * 9), (64, "one two"), (7, CAT.format(7)), (None, CAT.format(7))]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [zlib.crc32(" ".join(words[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def drawn(docs, target, percent):
    """Sorted (doc, n_features, weight, score, rank)."""
    found = [(i, *features(t)) for i, t in docs]
    source, wanted = Counter(b for *_, f in found for b in f), Counter(b for t in target for b in features(t)[1])
    s_all, t_all = source.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all)))
    rows = []
    for i, n, f in found:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n])
    long = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, r in enumerate(long[: percent * len(long) // 100], 1):
        r[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


def test_resampling_equals_the_plain_version(spark):
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in DOCS], "doc_id bigint, text string, score double")
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    for head in (20_000, 3):  # the head of the vocabulary has no influence on the result
        rows = importance.resample_towards(docs, target, percent=40, head=head).collect()
        assert sorted(map(tuple, rows), key=str) == drawn(DOCS, TARGET, 40)
    chosen = [r["doc_id"] for r in rows if r["rank"]]
    assert len(chosen) == 25 and all(i is None or i < 30 or i == 60 for i in chosen)


def test_frequent_features_are_found(spark):
    texts = spark.createDataFrame([("a b a b a b c",), (None,)], "text string").repartition(2)
    known = importance.frequent_features(texts, 4)
    assert set(known) == {b"a", b"b", (b"a", b"b"), (b"b", b"a")}
    assert known[b"a", b"b"] == zlib.crc32(b"a b") and known[b"new"] == zlib.crc32(b"new")


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    some = spark.createDataFrame([(1, "word " * 30)], "doc_id bigint, text string")
    assert importance.resample_towards(none, some).count() == 0
    assert [r["rank"] for r in importance.resample_towards(some, none, percent=100).collect()] == [1]
