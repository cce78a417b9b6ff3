"""Language identification with character models.

Each language has an interpolated Kneser-Ney model of the letters in its words,
kept as sorted arrays of n-gram hashes. A text gets the language whose model
needs the fewest bits per character for it. How many bits the texts of a
language usually need tells which texts are in none of the learned languages.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import map_columns, store

WORD = re.compile(r"[^\W\d_]+")
# Letters of an n-gram; words stand between blanks.
ORDER = 5
# Distinct words that a task holds while it counts, and whose costs a worker remembers.
COUNTED_WORDS = 100_000
CACHED_WORDS = 300_000
UNKNOWN = "und"


def words_of(text: str | None) -> list[str]:
    """Runs of letters of a whole text, in lower case."""
    found = WORD.findall((text or "").lower())
    if not all(map(str.isalpha, found)):  # numerals such as a superscript two are no letters
        found = "".join(c if c.isalpha() else " " for c in " ".join(found)).split()
    return found


def count_grams(labelled: DataFrame) -> DataFrame:
    """(lang, gram, n): occurrences of every n-gram of ``ORDER`` letters in the texts of each language."""

    def count(batches):
        words: dict[str, Counter] = {}

        def grams():
            for lang, counts in words.items():
                found = Counter()
                for word, n in counts.items():
                    padded = " " * (ORDER - 1) + word + " "
                    for i in range(len(word) + 1):
                        found[padded[i : i + ORDER]] += n
                yield [[lang] * len(found), list(found), list(found.values())]
            words.clear()

        for langs, texts in batches:
            for lang, text in zip(langs, texts, strict=True):
                words.setdefault(lang, Counter()).update(words_of(text))
            if sum(map(len, words.values())) > COUNTED_WORDS:
                yield from grams()
        yield from grams()

    found = map_columns(labelled.select("lang", "text"), count, "lang string, gram string, n bigint")
    return store(found.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "letter-grams")


def model_counts(grams: DataFrame, entries: int) -> DataFrame:
    """(lang, gram, c) of n-grams of all lengths, at most ``entries`` of them in all.

    Shorter n-grams count the different letters before them; those at the start
    of a word, which always follow a blank, count their occurrences. If there
    are too many n-grams, the rarest are left out, by powers of two.
    """
    level = grams
    levels = [grams.select("lang", "gram", F.col("n").alias("c"))]
    for size in range(ORDER - 1, 0, -1):
        level = level.groupBy("lang", F.substring("gram", 2, size).alias("gram")).agg(F.sum("n").alias("n"), F.count("*").alias("before"))
        starts = F.startswith("gram", F.lit(" ")) if size > 1 else F.lit(False)
        levels.append(level.select("lang", "gram", F.when(starts, F.col("n")).otherwise(F.col("before")).alias("c")))
        level = level.drop("before")
    every = levels[0]
    for other in levels[1:]:
        every = every.unionByName(other)
    every = store(every, "letter-counts")
    sizes = every.groupBy(F.floor(F.log2("c")).cast("int").alias("power")).count().orderBy(F.desc("power")).collect()
    total, least = 0, 0
    for r in sizes:
        total += r["count"]
        if total > entries:
            least = r["power"] + 1
            break
    return every.where(F.col("c") >= (1 << least))


def hashed(codes):
    """One 64-bit hash per row of letter codes."""
    import numpy as np

    h = np.full(len(codes), 0x9E3779B97F4A7C15, np.uint64)
    for column in codes.T:
        h = (h ^ column.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
    return h


class SortedTable:
    """Values by hash, in sorted arrays."""

    def __init__(self, keys, values):
        import numpy as np

        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order].astype(np.float32)

    def find(self, keys, otherwise):
        """The value of each key, or the one in ``otherwise`` where the key is missing."""
        import numpy as np

        if not len(self.keys):
            return otherwise
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], otherwise)


class LetterModel:
    """Interpolated Kneser-Ney chances of a letter after up to ``ORDER - 1`` others."""

    def __init__(self, grams: dict[str, int], letters: int, discount: float = 0.75):
        import numpy as np

        self.grams: list[SortedTable] = []
        self.contexts: list[SortedTable] = []
        self.unseen = 1 / letters
        for size in range(1, ORDER + 1):
            mine = [g for g in grams if len(g) == size]
            codes = np.array(mine, f"U{size}").view(np.uint32).reshape(-1, size)
            counts = np.array([grams[g] for g in mine], float)
            context, group = np.unique(hashed(codes[:, :-1]), return_inverse=True)
            total, kinds = np.bincount(group, counts, len(context)), np.bincount(group, minlength=len(context))
            spare = discount * kinds / total
            chance = np.maximum(counts - discount, 0) / total[group] + spare[group] * self.chances(codes[:, 1:])
            self.contexts.append(SortedTable(context, spare))
            self.grams.append(SortedTable(hashed(codes), chance))

    def chances(self, codes):
        """Chance of the last letter of each row after the others."""
        import numpy as np

        chance = np.full(len(codes), self.unseen)
        for size, (grams, contexts) in enumerate(zip(self.grams, self.contexts, strict=True), 1):
            if size > codes.shape[1]:
                break
            end = codes[:, codes.shape[1] - size :]
            chance = grams.find(hashed(end), chance * contexts.find(hashed(end[:, :-1]), 1.0))
        return chance


class LanguageModels:
    """The letter models of all languages, and the costs of words met before."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        self.names = sorted(counts)
        letters = len({g for grams in counts.values() for g in grams if len(g) == 1}) + 1
        self.models = [LetterModel(counts[name], letters) for name in self.names]
        self.rows: dict[str, int] = {}
        self.costs = None

    def word_costs(self, words: list[str]):
        """Per word: its cost in nats by each model, and its number of letters with the blank after it."""
        import numpy as np

        text = "".join(" " * (ORDER - 1) + w + " " for w in words)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        sizes = np.array([len(w) + 1 for w in words])
        starts = np.cumsum(sizes) - sizes
        windows = np.lib.stride_tricks.sliding_window_view(codes, ORDER)
        # Windows that reach from one word into the next are skipped.
        windows = windows[np.arange(sizes.sum()) + np.repeat((ORDER - 1) * np.arange(len(words)), sizes)]
        _, first, same = np.unique(hashed(windows), return_index=True, return_inverse=True)
        nats = [-np.log(m.chances(windows[first])) for m in self.models]
        return np.stack([np.add.reduceat(n[same], starts) for n in nats] + [sizes], axis=1)

    def text_costs(self, texts: list[list[str]]) -> list:
        """The summed word costs of each text given as words; None for one without words."""
        import numpy as np

        if self.costs is None or len(self.rows) > CACHED_WORDS:
            self.rows, self.costs = {}, np.zeros((1024, len(self.names) + 1))
        new = list(set().union(*texts) - self.rows.keys())
        if new:
            first = len(self.rows)
            if first + len(new) > len(self.costs):
                self.costs = np.concatenate([self.costs[:first], np.zeros((2 * len(new) + first, self.costs.shape[1]))])
            self.costs[first : first + len(new)] = self.word_costs(new)
            self.rows.update(zip(new, range(first, first + len(new)), strict=True))
        return [self.costs[list(map(self.rows.__getitem__, t))].sum(axis=0) if t else None for t in texts]


def fit_languages(labelled: DataFrame, entries: int = 2_000_000) -> LanguageModels:
    """Letter models from the rows (lang, text); rows without a language are left out.

    All texts are counted. ``entries`` bounds the n-grams that the models keep,
    and so their size.
    """
    counts: dict[str, dict[str, int]] = {}
    table = model_counts(count_grams(labelled.where("lang IS NOT NULL")), entries).toArrow()
    for lang, gram, c in zip(*(table[name].to_pylist() for name in ("lang", "gram", "c")), strict=True):
        counts.setdefault(lang, {})[gram] = c
    return LanguageModels(counts)


def score_languages(documents: DataFrame, models: LanguageModels, evidence: int = 60) -> DataFrame:
    """``documents`` (id, text, ...) with ``text`` replaced by found, score and nats.

    ``found`` is the language with the least ``nats`` per letter. ``score`` is its
    chance against the other languages; letters of a text depend on each other,
    so no text counts as more than ``evidence`` of them.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)
    rest = [c for c in documents.columns if c != "text"]

    def score(batches):
        import numpy as np

        for texts, *others in batches:
            found = []
            for costs in shared.value.text_costs([words_of(t) for t in texts]) if shared.value.names else [None] * len(texts):
                if costs is None:
                    found.append((UNKNOWN, 0.0, None))
                    continue
                nats = costs[:-1] / costs[-1]
                best = int(nats.argmin())
                odds = np.exp((nats[best] - nats) * min(costs[-1], evidence)).sum()
                found.append((shared.value.names[best], float(1 / odds), float(nats[best])))
            yield [*others, *map(list, zip(*found, strict=True))]

    types = ", ".join(f"{c} {documents.schema[c].dataType.simpleString()}" for c in rest)
    return map_columns(documents.select("text", *rest), score, f"{types}, found string, score double, nats double")


def identify_languages(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    usual: float = 0.995, entries: int = 2_000_000,
) -> DataFrame:
    """Language of every whole text: ``id_col``, held_out, lang_pred, score, accepted.

    The models learn from the rows with a language, but for one row in four, by
    a hash of its id, which is held out. ``lang_pred`` is always a learned
    language, or ``und`` for texts that are null or hold no letter; those have
    score 0. ``accepted`` is false for them and for texts that need more nats per
    letter than the share ``usual`` of the learned texts in the same language,
    so they may be in another language or in none. Only the text decides, so
    repeated rows get equal answers. Without any learned language all are ``und``.
    """
    out = F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    docs = documents.select(
        F.col(id_col).alias("id"), out.alias("held_out"), F.when(~out, F.col(lang_col)).alias("lang"), F.col(text_col).alias("text")
    )
    scored = store(score_languages(docs, fit_languages(docs, entries)), "languages")
    learned = scored.where("found = lang").groupBy("found").agg(F.percentile_approx("nats", usual, 10_000).alias("most"))
    # One row for each language that the driver has a model of.
    return scored.join(F.broadcast(learned), "found", "left").select(
        F.col("id").alias(id_col), "held_out", F.col("found").alias("lang_pred"), "score", F.coalesce(F.col("nats") <= F.col("most"), F.lit(False)).alias("accepted")
    )
