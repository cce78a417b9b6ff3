"""Lines that many documents share, kept in one document only.

Two Bloom filters find the lines that occur in more than one document. Only
those are shuffled, counted exactly and, above the limit, dropped everywhere
but in one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import map_columns, store
from linkpulse.llm.seen_twice import contains, seen_twice

BLANKS = b" \t\n\v\f\r"


def line_key(line: str) -> bytes:
    """The line without ASCII white space at its ends, A-Z lower-cased, as UTF-8."""
    return line.encode().strip(BLANKS).lower()


def long_keys(text: str | None, least_chars: int) -> list[bytes]:
    """Distinct keys of at least ``least_chars`` code points in a text."""
    found = {line_key(x) for x in (text or "").split("\n") if len(x) >= least_chars}
    return [k for k in found if len(k) >= least_chars and (len(k) >= 4 * least_chars or len(k.decode()) >= least_chars)]


def drop_repeated_lines(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_chars: int = 40,
    least_documents: int = 5,
    log2_bits: int = 27,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Remove lines shared by many documents: ``id_col``, ``text``, ``n_lines``, ``n_dropped``.

    Lines are compared by their key: white space at the ends removed, A-Z
    lower-cased. Keys of at least ``least_chars`` code points in at least
    ``least_documents`` documents lose all their lines, except in the document
    with the largest id. The other lines stay in order. A null or empty text is
    one empty line. Every row counts as a document, so rows with equal ids count
    one by one and keep the same lines; a document without an id keeps its lines.
    ``log2_bits`` sizes the filters; it has no influence on the result. The
    columns named in ``carried`` come back unchanged as the fields of a column
    ``carried``. An empty table gives an empty one.
    """
    more = [F.struct(*carried).alias("carried")] if carried else []
    whole = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *more)
    docs = whole.select("id", "text")
    kind = docs.schema["id"].dataType.simpleString()

    def hashes(columns):
        from xxhash import xxh3_64_intdigest

        return [[xxh3_64_intdigest(k) for k in long_keys(t, least_chars)] for t in columns[0]]

    repeated = docs.sparkSession.sparkContext.broadcast(seen_twice(docs.select("text"), hashes, log2_bits))

    def suspects(batches):
        import numpy as np
        from xxhash import xxh3_64_intdigest

        bits = np.frombuffer(repeated.value, np.uint8)
        for ids, texts in batches:
            found = [(i, k) for i, t in zip(ids, texts, strict=True) for k in long_keys(t, least_chars)]
            if found:
                hit = contains(bits, [xxh3_64_intdigest(k) for _, k in found], log2_bits)
                yield [list(c) for c in zip(*(x for x, h in zip(found, hit, strict=True) if h))] or [[], []]

    lines = store(map_columns(docs, suspects, f"id {kind}, key binary"), "repeated-lines")
    counted = lines.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
    # Stored, so that the join below can split the rows of a very common line among tasks.
    common = store(counted.where(F.col("n") >= least_documents), "common-lines")
    losses = lines.join(common, "key").where("id != keeper").groupBy("id").agg(F.collect_set("key").alias("drop"))

    def clean(batches):
        for ids, texts, *rest, drops in batches:
            kept, total = [], []
            for text, drop in zip(texts, drops, strict=True):
                split = (text or "").split("\n")
                total.append(len(split))
                if drop:
                    gone = set(drop)
                    split = [x for x in split if len(x) < least_chars or line_key(x) not in gone]
                kept.append(split)
            yield [ids, ["\n".join(x) for x in kept], *rest, total, [n - len(x) for n, x in zip(total, kept, strict=True)]]

    kept = [f"{f.name} {f.dataType.simpleString()}" for f in whole.schema]
    return map_columns(
        whole.join(losses, "id", "left"), clean, f"{', '.join(kept)}, n_lines bigint, n_dropped bigint"
    ).withColumnRenamed("id", id_col)
