"""Benchmark text in documents, found with a positional inverted index.

The index holds, per document, the sorted positions of every word that the
benchmark uses. A phrase is looked up from its two rarest words: their position
lists, shifted by the words' offsets in the phrase, must meet. Only there are
the other words' positions compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import map_columns, store

# Words are runs of digits, a-z and non-ASCII characters after A-Z are lower-cased.
WORD_BYTES = bytes(
    b if chr(b).isdigit() and b < 128 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in order, as UTF-8."""
    return (text or "").encode().translate(WORD_BYTES).split()


def build_index(documents: DataFrame, vocabulary: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stored postings of the vocabulary, one row per document.

    ``terms`` are vocabulary numbers in order, ``counts`` how often each occurs
    and ``positions`` all of their positions, term after term. ``n_words``
    counts every word. Documents stay whole in one row, so phrases are matched
    without a shuffle.
    """
    known = documents.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(vocabulary)})

    def index(batches):
        import numpy as np
        import pyarrow as pa

        number = known.value.get

        def lists(parts):
            ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).astype(np.int32)))

        for ids, texts in batches:
            n_words, terms, counts, positions = [], [], [], []
            for text in texts:
                words = words_of(text)
                found = np.array([number(w, -1) for w in words], np.int32)
                at = np.flatnonzero(found >= 0)
                order = np.argsort(found[at], kind="stable")
                term, count = np.unique(found[at], return_counts=True)
                n_words.append(len(words))
                terms.append(term)
                counts.append(count)
                positions.append(at[order])
            yield [ids, n_words, lists(terms), lists(counts), lists(positions)]

    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_words bigint, terms array<int>, counts array<int>, positions array<int>"
    return store(map_columns(documents.select(id_col, text_col), index, schema), "postings")


def term_frequencies(index: DataFrame) -> dict[int, int]:
    """Occurrences of each vocabulary number over all documents."""
    pair = F.explode(F.arrays_zip("terms", "counts")).alias("t")
    return {r[0]: r[1] for r in index.select(pair).groupBy("t.terms").agg(F.sum("t.counts")).collect()}


def window_anchors(items: list[list[int]], frequency: dict[int, int], window: int) -> dict[int, set[tuple[int, int, int, int]]]:
    """For each rarest term of a window: (item, its offset, second rarest term, its offset).

    Windows with a word that no document holds can't occur and have no anchor.
    """
    anchors: dict[int, set] = {}
    for item, terms in enumerate(items):
        size = min(window, len(terms))
        for start in range(len(terms) - size + 1 if terms else 0):
            rare = sorted(range(start, start + size), key=lambda i: (frequency.get(terms[i], 0), i))
            first, second = rare[0], rare[min(1, size - 1)]
            if frequency.get(terms[first]):
                anchors.setdefault(terms[first], set()).add((item, first, terms[second], second))
    return anchors


def phrase_matches(index: DataFrame, items: list[list[int]], window: int) -> DataFrame:
    """Runs of at least ``window`` item words in documents: id, item, start, stop.

    An item shorter than the window must occur whole. Positions count words.
    """
    anchors = window_anchors(items, term_frequencies(index), window)
    plan = index.sparkSession.sparkContext.broadcast((anchors, items))

    def match(batches):
        import numpy as np

        anchors, items = plan.value
        arrays = [np.array(x, np.int32) for x in items]

        for ids, n_words, terms, counts, positions in batches:
            out = []
            for doc, n, term, count, where in zip(ids, n_words, terms, counts, positions, strict=True):
                if anchors.keys().isdisjoint(term):
                    continue
                ends = np.cumsum(count)
                postings = {t: (e - c, e) for t, c, e in zip(term, count, ends.tolist(), strict=True)}
                meets = set()
                for t in anchors.keys() & postings.keys():
                    lo, hi = postings[t]
                    for item, offset, other, other_offset in anchors[t]:
                        if other in postings:
                            first = {p - offset for p in where[lo:hi]}
                            a, b = postings[other]
                            meets |= {(item, s) for s in first & {p - other_offset for p in where[a:b]}}
                if not meets:
                    continue
                words = np.full(n, -1, np.int32)
                words[where] = np.repeat(term, count)
                for item, start in meets:
                    phrase = arrays[item]
                    lo, hi = max(0, start), min(n, start + len(phrase))
                    same = np.concatenate([[False], words[lo:hi] == phrase[lo - start : hi - start], [False]])
                    edges = np.flatnonzero(same[1:] != same[:-1])
                    least = min(window, len(phrase))
                    out += [(doc, item, lo + a, lo + b) for a, b in edges.reshape(-1, 2).tolist() if b - a >= least]
            if out:
                yield [list(c) for c in zip(*out, strict=True)]

    kind = index.schema["id"].dataType.simpleString()
    return map_columns(index.select("id", "n_words", "terms", "counts", "positions"), match, f"id {kind}, item int, start int, stop int")


def proximity_matches(index: DataFrame, items: list[list[int]], within: int) -> DataFrame:
    """Places where all words of an item lie at most ``within`` words from its rarest word: id, item, position."""
    frequency = term_frequencies(index)
    wanted = [sorted(set(x), key=lambda t: (frequency.get(t, 0), t)) for x in items]

    def match(batches):
        import numpy as np

        for ids, terms, counts, positions in batches:
            out = []
            for doc, term, count, where in zip(ids, terms, counts, positions, strict=True):
                lists = dict(zip(term, np.split(np.array(where), np.cumsum(count)[:-1]), strict=True)) if term else {}
                for item, rare_first in enumerate(wanted):
                    if not rare_first or not all(t in lists for t in rare_first):
                        continue
                    places = lists[rare_first[0]]
                    for t in rare_first[1:]:
                        at = np.searchsorted(lists[t], places - within)
                        places = places[(at < len(lists[t])) & (lists[t][np.minimum(at, len(lists[t]) - 1)] <= places + within)]
                    out += [(doc, item, int(p)) for p in places]
            if out:
                yield [list(c) for c in zip(*out, strict=True)]

    kind = index.schema["id"].dataType.simpleString()
    return map_columns(index.select("id", "terms", "counts", "positions"), match, f"id {kind}, item int, position int")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5, id_col: str = "doc_id",
    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", block_items: int = 20_000,
) -> DataFrame:
    """Benchmark passages per document: ``id_col``, n_words, n_hit, items, contaminated.

    A passage is ``window`` consecutive words of an item, or a whole shorter
    item. ``n_hit`` counts the document's words inside any passage, ``items``
    lists the ids of the items found, sorted as text, and a document is
    contaminated when hit words make up at least ``percent`` of it. Null and
    empty texts have no words. Rows with equal ids are searched each, and their
    hits are pooled. The benchmark is searched in blocks of ``block_items``
    items, each with an index of its own, so its size has no limit.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("text IS NOT NULL AND item IS NOT NULL")
    blocks = max(1, -(-items.count() // block_items))
    found = words = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        texts = [words_of(r["text"]) for r in rows]
        vocabulary = sorted({w for t in texts for w in t})
        number = {w: i for i, w in enumerate(vocabulary)}
        index = build_index(documents, vocabulary, id_col, text_col)
        matches = phrase_matches(index, [[number[w] for w in t] for t in texts], window)
        names = F.lit([r["item"] for r in rows] or [""])
        matches = matches.select("id", F.get(names, F.col("item")).alias("item"), "start", "stop")
        found = matches if found is None else found.unionByName(matches)
        words = index.select("id", "n_words") if words is None else words
    # Hit words of overlapping passages count once: sum what each adds beyond those before it.
    runs = F.array_sort(F.collect_set(F.struct("start", "stop")))
    hits = F.aggregate(
        runs, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, r: F.struct((a["n"] + F.greatest(F.lit(0), r["stop"] - F.greatest(a["end"], r["start"]))).alias("n"), F.greatest(a["end"], r["stop"]).alias("end")),
    )["n"]
    hit = found.groupBy("id").agg(hits.cast("bigint").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return words.join(hit, "id", "left").select(
        F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"),
    )
