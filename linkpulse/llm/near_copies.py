"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A signature has a fixed number of b-bit MinHash values, split into chunks. By
the pigeonhole principle, two signatures that differ in fewer than
``chunks * (errors + 1)`` values differ in at most ``errors`` values of some
chunk. So each chunk is indexed under every choice of values that leaves
``errors`` out, and all such pairs share a key. Pairs are then compared on
their whole shingle sets.

Copies are collapsed before anything is compared, and large groups of similar
documents are linked through their most typical member. What remains is checked
between groups, not within them, so no step lists all pairs of a group.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import map_columns, store
from linkpulse.llm.components import connected_components, rough_groups
from linkpulse.llm.seen_twice import contains, seen_twice

# Documents that one comparison holds and those compared with them, and the shingles of each side.
GROUP_BLOCK, GROUP_SHINGLES = 512, 1 << 20
GUEST_BLOCK, GUEST_SHINGLES = 4096, 1 << 23


@dataclass(frozen=True)
class Signature:
    """Layout of the signatures: the join finds all that differ in at most ``distance`` values."""

    chunks: int = 8
    chunk_values: int = 5
    errors: int = 1
    bits: int = 16
    seed: int = 5

    @property
    def distance(self) -> int:
        return self.chunks * (self.errors + 1) - 1


def shingle_hashes(text: str | None, words_each: int):
    """Sorted distinct 64-bit hashes of the word shingles of a whole text.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text
    with fewer words than a shingle is one shingle; without words there is none.
    """
    import numpy as np
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(words_each, len(words))
    total = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):  # a multiply-and-mix chain keeps the order of the words
        total = (total ^ h[i : len(h) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


def sign(documents: DataFrame, words_each: int, layout: Signature) -> DataFrame:
    """(id, n, same, keys) per row: set size, digest of the set, and index keys of the signature."""

    def signatures(batches):
        import numpy as np
        from xxhash import xxh3_128_digest

        draw = np.random.default_rng(layout.seed)
        odd = lambda *size: draw.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        values = layout.chunks * layout.chunk_values
        factors, mix = odd(values), odd(values)
        keep = list(combinations(range(layout.chunk_values), layout.chunk_values - layout.errors))
        kept = np.array([[i in c for i in range(layout.chunk_values)] for c in keep], np.uint64)
        tags = odd(layout.chunks, len(keep))
        shift = np.uint64(64 - layout.bits)

        def keys(hashes):
            if len(hashes) <= 2048:
                least = (hashes[:, None] * factors).min(axis=0)
            else:
                least = np.array([(hashes * f).min() for f in factors])
            # The lowest hash lies near zero; another multiplication spreads it before it is cut to b bits.
            low = ((least ^ (least >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)) >> shift
            return ((low * mix).reshape(layout.chunks, -1) @ kept.T + tags).ravel().view(np.int64).tolist()

        for ids, texts in batches:
            sets = [shingle_hashes(t, words_each) for t in texts]
            yield [ids, [len(s) for s in sets], [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                   [keys(s) if len(s) else [] for s in sets]]

    kind = documents.schema["id"].dataType.simpleString()
    return store(map_columns(documents, signatures, f"id {kind}, n bigint, same binary, keys array<bigint>"), "signatures")


def shingle_sets(documents: DataFrame, words_each: int) -> DataFrame:
    """(id, n, shingles) of every row."""

    def sets(batches):
        for ids, texts in batches:
            found = [shingle_hashes(t, words_each).astype("int64").tolist() for t in texts]
            yield [ids, [len(s) for s in found], found]

    kind = documents.schema["id"].dataType.simpleString()
    return store(map_columns(documents, sets, f"id {kind}, n bigint, shingles array<bigint>"), "shingles")


def shared_sizes(sets: DataFrame) -> DataFrame:
    """(id, n, s): ``s`` is at least the number of shingles that also occur in another set."""
    unsigned = lambda columns: [[x % (1 << 64) for x in s] for s in columns[0]]
    twice = sets.sparkSession.sparkContext.broadcast(seen_twice(sets.select("shingles"), unsigned))

    def count(batches):
        import numpy as np

        bits = np.frombuffer(twice.value, np.uint8)
        log2_bits = (8 * len(bits)).bit_length() - 1
        for ids, n, shingles in batches:
            yield [ids, n, [int(contains(bits, np.array(s, np.int64).view(np.uint64), log2_bits).sum()) for s in shingles]]

    kind = sets.schema["id"].dataType.simpleString()
    return store(map_columns(sets.select("id", "n", "shingles"), count, f"id {kind}, n bigint, s bigint"), "shared-sizes")


def similar(shared: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of sizes n and m with so many common shingles reach the similarity."""
    return (100 + percent) * shared >= percent * (n + m)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return pairs.join(left, "a").join(right, "b").where(similar(common, F.col("na"), F.col("nb"), percent)).select("a", "b")


def crowds(members: DataFrame) -> DataFrame:
    """(id, crowd, n): documents around the same much-shared key have the same crowd.

    Every document takes its most shared key, and then the most shared one that
    anybody under its keys has taken.
    """
    own = members.groupBy("id").agg(F.max(F.struct("c", "key")).alias("crowd"))
    around = members.join(own, "id").groupBy("key").agg(F.max("crowd").alias("crowd"))
    return members.join(around, "key").groupBy("id").agg(F.max("crowd")["key"].alias("crowd"), F.max("n").alias("n"))


def links_between_groups(members: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents of different groups that share a key.

    ``members`` has (key, id, n, s, c) and ``groups`` (id, component). Documents
    of smaller groups visit the crowds of larger ones, which are held in blocks,
    so many small groups under one key cost no row for each pair of them. A task
    returns only links that join groups it has not joined yet.
    """
    inside = crowds(members).join(groups, "id", "left").select("id", "crowd", "n", F.coalesce("component", "id").alias("component"))
    sizes = inside.groupBy("component").agg(F.count("*").alias("size"))
    inside = store(inside.join(sizes, "component").select("id", "crowd", "n", F.struct("size", "component").alias("rank")), "groups")
    grouped = members.join(inside.drop("n"), "id")
    # Bounds over a crowd's members under a key: no member can be similar unless both hold.
    ahead = grouped.groupBy("key", F.col("crowd").alias("other")).agg(
        F.max((100 + percent) * F.col("s") - percent * F.col("n")).alias("most"), F.min("n").alias("least"), F.max("rank").alias("top")
    )
    hopeful = (F.col("top") > F.col("rank")) & (F.col("most") >= percent * F.col("n")) & similar(F.col("s"), F.col("n"), F.col("least"), percent)
    visits = store(grouped.join(ahead, "key").where(hopeful).select("id", F.col("other").alias("crowd"), "n", F.col("rank.component").alias("component")).distinct(), "visits")
    # Hosts and guests are both dealt into blocks of bounded size, and every pair of blocks meets once.
    blocks = lambda documents, shingles: F.ceil(F.greatest(F.count("*") / documents, F.sum("n") / shingles))
    plan = inside.groupBy("crowd").agg(blocks(GROUP_BLOCK, GROUP_SHINGLES).alias("blocks")).join(
        visits.groupBy("crowd").agg(blocks(GUEST_BLOCK, GUEST_SHINGLES).alias("parts")), "crowd"
    )
    plan = store(plan, "crowds")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    one_of = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    guests = visits.join(plan, "crowd").select("crowd", every("blocks").alias("block"), one_of("parts").alias("part"), "id", "component", F.lit(True).alias("visits"))
    hosts = inside.join(plan, "crowd").select(
        "crowd", one_of("blocks").alias("block"), every("parts").alias("part"), "id", F.col("rank.component").alias("component"), F.lit(False).alias("visits")
    )

    def compare(frame):
        import numpy as np
        import pandas as pd

        host, guests = frame[~frame["visits"]], frame[frame["visits"]]
        out, joined = [], {}

        def root(x):
            while x in joined:
                x = joined[x]
            return x

        if len(host) and len(guests):
            lengths = host["shingles"].str.len().to_numpy()
            everything = np.concatenate(host["shingles"].to_numpy())
            order = np.argsort(everything, kind="stable")
            values, owner = everything[order], np.repeat(np.arange(len(host)), lengths)[order]
            ids, components = host["id"].tolist(), host["component"].tolist()
            for me, group, mine in zip(guests["id"].tolist(), guests["component"].tolist(), guests["shingles"], strict=True):
                lo, hi = np.searchsorted(values, mine, "left"), np.searchsorted(values, mine, "right")
                n = hi - lo
                at = np.repeat(lo - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
                common = np.bincount(owner[at], minlength=len(host))
                for i in np.flatnonzero((100 + percent) * common >= percent * (lengths + len(mine))).tolist():
                    x, y = root(group), root(components[i])
                    if x != y:
                        joined[x] = y
                        out.append((me, ids[i]))
        return pd.DataFrame(out, columns=["a", "b"])

    kind = sets.schema["id"].dataType.simpleString()
    both = guests.unionByName(hosts).join(sets.select("id", "shingles"), "id")
    return both.groupBy("crowd", "block", "part").applyInPandas(compare, f"a {kind}, b {kind}")


def group_near_copies(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_each: int = 5, percent: int = 80,
    layout: Signature = Signature(),
) -> DataFrame:
    """Groups of near copies: ``id_col``, n_shingles, component_id, kept.

    Documents are linked when their sets of ``words_each``-word shingles have a
    Jaccard similarity of at least ``percent`` percent. ``component_id`` is the
    smallest id reachable over links, and the document with that id is
    ``kept``. Null texts and those without words have no shingles and no links.
    An id is expected to name one text; repeated rows each return the same
    result, and rows without an id are left out.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    signed = sign(docs, words_each, layout)
    # One document stands for all with the same set.
    firsts = signed.where("n > 0").groupBy("same").agg(F.min("id").alias("first"))
    distinct = signed.join(firsts, (signed["same"] == firsts["same"]) & (signed["id"] == firsts["first"]), "left_semi")
    keyed = distinct.select("id", F.explode("keys").alias("key")).distinct()
    counts = keyed.groupBy("key").agg(F.count("*").alias("c")).where("c > 1")
    shared = store(keyed.join(counts, "key").select("key", "id", "c"), "shared-keys")
    sets = shingle_sets(docs.join(shared.select("id").distinct(), "id"), words_each)
    # Without enough shingles in common with anybody, a document has no link.
    possible = shared_sizes(sets).where(similar(F.col("s"), F.col("n"), F.col("s"), percent))
    members = store(shared.join(possible, "id"), "members")
    typical = members.groupBy("key").agg(F.min(F.struct((-F.col("s") / F.col("n")).alias("order"), "id", F.col("n").alias("m"), F.col("s").alias("t"))).alias("p"))
    pairs = members.join(typical, "key").where(similar(F.least("s", "p.t"), F.col("n"), F.col("p.m"), percent)).select(
        F.col("id").alias("a"), F.col("p.id").alias("b")
    ).where("a != b").distinct()
    groups = store(rough_groups(confirmed(pairs, sets, percent)), "groups")
    rest = links_between_groups(members, sets, groups, percent)
    links = store(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(rest), "links")
    joined = connected_components(links)
    classes = firsts.join(joined, F.col("first") == F.col("id"), "left").select("same", F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", signed["id"])
    return signed.join(classes, "same", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
