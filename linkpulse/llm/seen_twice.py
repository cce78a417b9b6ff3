"""Hashes met more than once, by two Bloom filters built in parallel.

The first filter holds hashes seen once, the second those seen again. Filters
of different tasks merge without loss: a hash in the first filter of both has
been seen twice. The second filter may name hashes seen only once, never miss
one seen twice.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import map_columns

# Bytes of a filter that travel together when filters are merged.
BLOCK = 1 << 16


def positions(hashes, log2_bits: int):
    """The two bit positions of each 64-bit hash."""
    import numpy as np

    h, mask = np.asarray(hashes, np.uint64), np.uint64((1 << log2_bits) - 1)
    return (h & mask).astype(np.int64), ((h >> np.uint64(64 - log2_bits)) & mask).astype(np.int64)


def contains(bits, hashes, log2_bits: int):
    """Whether each hash is in the filter (a uint8 array)."""
    a, b = positions(hashes, log2_bits)
    return ((bits[a >> 3] >> (a & 7)) & (bits[b >> 3] >> (b & 7)) & 1).astype(bool)


def insert(bits, hashes, log2_bits: int) -> None:
    """Add hashes to the filter."""
    import numpy as np

    for p in positions(hashes, log2_bits):
        np.bitwise_or.at(bits, p >> 3, np.left_shift(1, p & 7).astype(np.uint8))


def seen_twice(rows: DataFrame, hashes_of: Callable[[list[list]], list], log2_bits: int = 27) -> bytes:
    """The second filter over all rows, as bytes (2 ** log2_bits / 8 of them).

    ``hashes_of`` gets a batch as a list of columns and returns one list of
    distinct hashes per row, so a repeat within a row does not count. The size
    is fixed, whatever the number of rows: a fuller filter names more hashes
    that were seen once, which callers confirm exactly.
    """
    size = (1 << log2_bits) // 8

    def build(batches):
        import numpy as np

        once, twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for columns in batches:
            lists = [h for h in hashes_of(columns) if len(h)]
            if not lists:
                continue
            found, count = np.unique(np.concatenate([np.asarray(h, np.uint64) for h in lists]), return_counts=True)
            insert(twice, found[(count > 1) | contains(once, found, log2_bits)], log2_bits)
            insert(once, found, log2_bits)
        for at in range(0, size, BLOCK):
            if once[at : at + BLOCK].any():
                packed = [zlib.compress(x[at : at + BLOCK].tobytes(), 1) for x in (once, twice)]
                yield [[at // BLOCK], [packed[0]], [packed[1]]]

    def merge(batches):
        import numpy as np

        blocks: dict[int, tuple] = {}
        for columns in batches:
            for at, *packed in zip(*columns, strict=True):
                once, twice = (np.frombuffer(zlib.decompress(x), np.uint8) for x in packed)
                if at in blocks:
                    o, t = blocks[at]
                    once, twice = o | once, t | twice | (o & once)
                blocks[at] = once, twice
        for at, (_, twice) in blocks.items():
            yield [[at], [zlib.compress(twice.tobytes(), 1)]]

    parts = map_columns(rows, build, "block int, once binary, twice binary")
    merged = map_columns(parts.repartition(F.col("block")), merge, "block int, twice binary")
    bits = bytearray(size)
    for r in merged.toLocalIterator():
        bits[r["block"] * BLOCK : (r["block"] + 1) * BLOCK] = zlib.decompress(r["twice"])
    return bytes(bits)
