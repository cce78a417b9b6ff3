"""Packing of tokenised texts into fixed-length training sequences.

Sequences have three limits: tokens, segments and loss-bearing tokens. Each
task packs its own rows: pieces wait in a bounded pool, and the next piece for
a sequence is the one whose needs, as a vector of shares of the limits, have
the largest dot product with what the sequence has left. No data is shuffled.
"""

from __future__ import annotations

import os
from collections import ChainMap
from dataclasses import dataclass
from string import punctuation
from unicodedata import normalize

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import map_columns

# Distinct words and parts whose ids a worker process remembers.
CACHED_WORDS = 1_000_000


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold, and how many pieces wait to be placed."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096
    pool: int = 512


def letters_only(word: str) -> bool:
    """Whether a word is still all letters once the tokenizer has normalised it.

    Some letters, such as a capital I with a dot, become a letter and a mark,
    which the tokenizer joins with punctuation after it.
    """
    return word.isalpha() and normalize("NFC", normalize("NFC", word).lower()).isalpha()


class WordTokenizer:
    """Token ids of texts, looked up by space-separated word.

    The tokenizer never joins characters across a space, nor letters with the
    punctuation after them, so ids of a text are the ids of these parts in order.
    """

    def __init__(self, definition: str):
        import numpy as np

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {"": b""}
        tokens = self.tokenizer.get_vocab()
        # Marks the ids that end a run of letters.
        self.ends = np.zeros(max(tokens.values()) + 1, bool)
        self.ends[[i for t, i in tokens.items() if t.endswith("</w>")]] = True

    def parts(self, texts: list[str]) -> dict[str, bytes]:
        """Ids of distinct parts; runs of letters are encoded many at a time."""
        import numpy as np

        found = {}
        letters = [t for t in texts if t.isalpha()]
        groups = [letters[i : i + 64] for i in range(0, len(letters), 64)]
        encoded = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, e in zip(groups, encoded, strict=True):
            ids = np.array(e.ids, "<u4")
            stops = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            if len(stops) == len(group):
                raw = ids.tobytes()
                found.update(zip(group, (raw[a:b] for a, b in zip([0, *stops], stops)), strict=True))
        rest = [t for t in texts if t not in found]
        for text, e in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            found[text] = np.array(e.ids, "<u4").tobytes()
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null has none."""
        known = self.known
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        ids = [list(map(known.get, words)) for words in split]
        gaps = [[i for i, x in enumerate(row) if x is None] for row in ids]
        new = list({words[i] for words, at in zip(split, gaps, strict=True) for i in at})
        stems = [w.rstrip(punctuation) for w in new]
        stems = [s.lower() if s.isascii() and s.isalpha() else s if letters_only(s) else w for s, w in zip(stems, new, strict=True)]
        tails = [w[len(s) :] for s, w in zip(stems, new, strict=True)]
        found = self.parts([t for t in {*stems, *tails} if t not in known])
        both = ChainMap(found, known) if len(known) >= CACHED_WORDS else known
        if both is known:
            known.update(found)
        found = {w: both[s] + both[t] for w, s, t in zip(new, stems, tails, strict=True)}
        if both is known:
            known.update(found)
        for words, row, at in zip(split, ids, gaps, strict=True):
            for i in at:
                row[i] = found[words[i]]
        return [b"".join(row) for row in ids]


class Packer:
    """Places pieces (document, start, ids, first loss-bearing position, all tokens) into sequences."""

    def __init__(self, limits: Limits, first_sequence: int):
        import numpy as np

        self.limits, self.sequence, self.np = limits, first_sequence, np
        self.pool: list[tuple] = []
        self.needs = np.zeros((limits.pool + 1, 3))
        self.waiting = 0  # tokens in the pool
        self.out: list[tuple] = []

    def loss(self, start: int, length: int, loss_from: int) -> int:
        return max(0, start + length - max(start, loss_from))

    def need(self, piece: tuple) -> tuple[float, float, float]:
        _, start, ids, loss_from, _ = piece
        limits = self.limits
        return len(ids) / limits.tokens, 1 / limits.segments, self.loss(start, len(ids), loss_from) / limits.loss_tokens

    def add(self, doc, ids, loss_from: int) -> None:
        """Queue one document, cut into pieces that fit an empty sequence."""
        size = min(self.limits.tokens, self.limits.loss_tokens)
        for start in range(0, len(ids), size):
            piece = (doc, start, ids[start : start + size], loss_from, len(ids))
            self.needs[len(self.pool)] = self.need(piece)
            self.pool.append(piece)
            self.waiting += len(piece[2])
            if len(self.pool) > self.limits.pool:
                self.fill()

    def take(self, i: int, length: int) -> tuple:
        """Remove the first ``length`` tokens of piece ``i``; a rest stays in the pool."""
        doc, start, ids, loss_from, total = self.pool[i]
        if length < len(ids):
            self.pool[i] = (doc, start + length, ids[length:], loss_from, total)
            self.needs[i] = self.need(self.pool[i])
        else:
            last = self.pool.pop()
            if i < len(self.pool):
                self.pool[i], self.needs[i] = last, self.needs[len(self.pool)]
        self.waiting -= length
        return doc, start, ids[:length], loss_from, total

    def fill(self) -> None:
        """Build one sequence; where the pool can't fill it, it takes a power-of-two length, which needs no padding."""
        limits, np = self.limits, self.np
        reach = self.waiting
        if len(self.pool) > limits.segments:  # short pieces use up the segments before the tokens
            lengths = self.needs[: len(self.pool), 0] * limits.tokens
            reach = round(np.partition(lengths, -limits.segments)[-limits.segments :].sum())
        size = limits.tokens if reach >= limits.tokens else 1 << (reach.bit_length() - 1)
        tokens, segments, loss = size, limits.segments, limits.loss_tokens
        while tokens and segments and loss and self.pool:
            needs = self.needs[: len(self.pool)]
            left = np.array([tokens / limits.tokens, segments / limits.segments, loss / limits.loss_tokens])
            fits = (needs <= left + 1e-12).all(axis=1)
            score = needs @ left
            if fits.any() and segments > 1:
                i = int(np.where(fits, score, -1).argmax())
                length = len(self.pool[i][2])
            else:  # nothing fits whole, or this is the last segment: cut the neediest piece to the gap
                i = int(score.argmax())
                _, start, ids, loss_from, _ = self.pool[i]
                length = min(len(ids), tokens, max(0, loss_from - start) + loss)
            doc, start, ids, loss_from, total = self.take(i, length)
            self.out.append((doc, start, length, ids.tobytes(), total, self.sequence, size - tokens))
            tokens, segments, loss = tokens - length, segments - 1, loss - self.loss(start, length, loss_from)
        self.sequence += 1

    def drain(self) -> None:
        while self.pool:
            self.fill()


def pack_sequences(
    examples: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: Limits = Limits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Pack every text, followed by ``end_id``, into sequences; one row per piece.

    Returns ``id_col``, ``start`` (ids of the text before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset``. Texts are cut where a sequence ends, and every id lies in one
    piece. ``prompt_col`` names a text put before ``text_col`` whose tokens bear
    no loss; without it all tokens do. A null or empty text is just ``end_id``.
    Repeated rows are packed each; an empty table has no pieces. Sequences are
    full but for the last ones of a task and those that short texts fill up to
    the segment limit, which take power-of-two lengths.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = examples.sparkSession.sparkContext.broadcast({"definition": f.read()})
    columns = [id_col, text_col] + ([prompt_col] if prompt_col else [])

    def pack(batches):
        import numpy as np
        from pyspark import TaskContext

        # A worker process keeps the broadcast value, and so the words met, from task to task.
        if "tokenizer" not in shared.value:
            shared.value["tokenizer"] = WordTokenizer(shared.value["definition"])
        tokenizer = shared.value["tokenizer"]
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        end = np.array([end_id], "<u4").tobytes()

        def rows():
            done, packer.out = packer.out, []
            return [list(c) for c in zip(*done)]

        for ids, texts, *prompts in batches:
            before = tokenizer.encode(prompts[0]) if prompts else [b""] * len(ids)
            for doc, prompt, body in zip(ids, before, tokenizer.encode(texts), strict=True):
                packer.add(doc, np.frombuffer(prompt + body + end, "<u4"), len(prompt) // 4)
            if packer.out:
                yield rows()
        packer.drain()
        if packer.out:
            yield rows()

    kind = examples.schema[id_col].dataType.simpleString()
    return map_columns(
        examples.select(*columns), pack,
        f"`{id_col}` {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint",
    )


def piece_digests(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Packed pieces with the CRC-32 of their ids in place of the ids."""
    return packed.select(
        id_col, "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
