"""Secrets in text: fixed patterns, and random strings found by character models.

Two first-order Markov models of characters are trained on the corpus: one on
the strings that the fixed patterns mark as secrets, one on ordinary text. A
token, or a part of one between separators, is reported when the first explains
it much better than the second. The evidence adds up over its characters, so
short strings need to look more random than long ones.
"""

from __future__ import annotations

import re
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import map_columns

KINDS = ("assign", "access", "hex", "markov")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SEPARATORS = b"+/_=-"
TOKEN_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."


def known_secrets(text: str) -> list[tuple[int, int, int, int]]:
    """(start, end, kind, start of the secret value) of every fixed-pattern match."""
    found = []
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        found += [(m.start(), m.end(), 0, m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1, m.start()) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2, m.start()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def transition_counts(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Character pairs in secrets and in all other text: pair, secret, ordinary.

    ``pair`` is 256 times the first byte plus the second. Counts cover every
    row; each task sends one row per pair at most.
    """

    def count(batches):
        import numpy as np

        def pairs(text):
            b = np.frombuffer(text.encode(), np.uint8).astype(np.uint16)
            return np.bincount((b[:-1] << 8) | b[1:], minlength=65536)

        secret, ordinary = np.zeros(65536, np.int64), np.zeros(65536, np.int64)
        for (texts,) in batches:
            texts = [t for t in texts if t]
            values = " ".join(t[v:e] for t in texts for _, e, _, v in known_secrets(t))
            if texts:
                ordinary += pairs("\n".join(texts))
            if values:
                secret += pairs(values)
        ordinary = np.maximum(ordinary - secret, 0)
        at = np.flatnonzero(secret + ordinary)
        if len(at):
            yield [at.tolist(), secret[at].tolist(), ordinary[at].tolist()]

    counted = map_columns(documents.select(text_col), count, "pair int, secret bigint, ordinary bigint")
    return counted.groupBy("pair").agg(F.sum("secret").alias("secret"), F.sum("ordinary").alias("ordinary"))


def log_ratios(counts: DataFrame, smoothing: float = 1.0, random: float = 0.5, odd: float = 0.02, capitals: float = 0.1) -> list[float]:
    """Log-likelihood ratio of each character pair, secret against ordinary (65,536 values).

    The share ``random`` of secrets is taken to be uniformly random, so that
    keys unlike the known ones are found too, and the share ``odd`` of ordinary
    text, so that a few unseen pairs prove nothing at any size of corpus.
    Ordinary words may also stand in capitals, at the rate ``capitals``. At most
    65,536 rows come to the driver.
    """
    secret, ordinary = [0.0] * 65536, [0.0] * 65536
    for r in counts.where("pair BETWEEN 0 AND 65535").collect():
        secret[r["pair"]], ordinary[r["pair"]] = r["secret"], r["ordinary"]
    letters = range(ord("a"), ord("z") + 1)
    for a in letters:
        for b in letters:
            ordinary[256 * (a - 32) + b - 32] += capitals * ordinary[256 * a + b]
    out = [0.0] * 65536
    for a in TOKEN_BYTES:
        row = [256 * a + b for b in TOKEN_BYTES]
        n = len(row) * smoothing
        all_s, all_o = sum(secret[p] for p in row) + n, sum(ordinary[p] for p in row) + n
        for p in row:
            likely_s = (1 - random) * (secret[p] + smoothing) / all_s + random / len(row)
            likely_o = (1 - odd) * (ordinary[p] + smoothing) / all_o + odd / len(row)
            out[p] = log(likely_s) - log(likely_o)
    return out


def random_runs(parts: list[tuple[int, int, float]], text: bytes, threshold: float) -> list[tuple[int, int]]:
    """(start, end) of the runs of neighbouring parts whose summed ratios reach ``threshold``.

    ``parts`` has (start, end, ratio) of the parts with a ratio above zero, in
    order. Neighbours have nothing but separators between them.
    """
    found = []
    start = end = -1
    total = 0.0
    for s, e, ratio in parts:
        if total and not text[end:s].strip(SEPARATORS):
            end, total = e, total + ratio
            continue
        if total >= threshold:
            found.append((start, end))
        start, end, total = s, e, ratio
    if total >= threshold:
        found.append((start, end))
    return found


def find_secrets(
    documents: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text", threshold: float = 12.0
) -> DataFrame:
    """Spans of secrets per row: ``id_col`` and ``spans``, an array of (kind, start, end).

    Positions are code points, the end is exclusive, and spans are sorted by
    start, then kind. Neighbouring parts of a token, or one of them, count as
    ``markov`` when they overlap no fixed-pattern match and their summed
    log-likelihood ratio reaches ``threshold``. Null and empty texts have no
    spans; repeated rows are searched one by one.
    """

    def search(batches):
        import numpy as np

        table = np.array(ratios)
        inside = np.zeros(256, bool)
        inside[[b for b in TOKEN_BYTES if chr(b).isalnum()]] = True

        def scored_parts(text):
            """The text in ASCII, and (start, end, ratio) of its parts with a ratio above zero."""
            data = text.encode("ascii", "replace")  # one byte for each code point
            b = np.frombuffer(data, np.uint8)
            within = inside[b]
            edges = np.flatnonzero(np.diff(within, prepend=False, append=False))
            starts, ends = edges[::2], edges[1::2]
            pairs = np.where(within[:-1] & within[1:], table[(b[:-1].astype(np.uint16) << 8) | b[1:]], 0.0)
            sums = np.concatenate([[0.0], np.cumsum(pairs)])
            ratio = sums[ends - 1] - sums[starts]
            at = np.flatnonzero(ratio > 0)
            return data, list(zip(starts[at].tolist(), ends[at].tolist(), ratio[at].tolist(), strict=True))

        def spans(text):
            if not text:
                return []
            found = [(s, e, k) for s, e, k, _ in known_secrets(text)]
            fixed = list(found)
            data, parts = scored_parts(text)
            if fixed:
                parts = [p for p in parts if not any(p[0] < y and x < p[1] for x, y, _ in fixed)]
            found += [(s, e, 3) for s, e in random_runs(parts, data, threshold)]
            return [{"kind": KINDS[k], "start": s, "end": e} for s, e, k in sorted(found, key=lambda x: (x[0], x[2]))]

        for ids, texts in batches:
            yield [ids, [spans(t) for t in texts]]

    kind = documents.schema[id_col].dataType.simpleString()
    return map_columns(documents.select(id_col, text_col), search, f"`{id_col}` {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")
