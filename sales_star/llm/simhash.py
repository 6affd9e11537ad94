"""Near-duplicate documents by SimHash fingerprints and a trie self-join.

A fingerprint has 64 bits.  Fingerprints are kept in a binary trie, one level a
bit.  The self-join walks pairs of nodes at the same level together, adds up the
bits in which their paths differ, and drops a pair once the sum passes the limit.
What reaches the last level is linked.

The top of the trie is cut into subtrees, and each pair of subtrees whose paths
are close enough is walked in a task of its own.  A task returns links that
connect the same fingerprints, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_star.llm.components import connected_components
from sales_star.llm.text import LOWER, blocks
from sales_star.session import fresh_dir

_SIGN = np.uint64(1 << 63)
_LOWER = LOWER.tobytes()
#: Node pairs that one step of a walk holds.
_FRONTIER = 2_000_000


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: bits that more than half of its shingle hashes set."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    parts = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*[words[i:] for i in range(shingle)]))
    hashes = np.array([xxhash.xxh64_intdigest(p, seed) for p in parts], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for lo in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[lo : lo + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and ``print``, the fingerprint as a signed long; 0 for texts without words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(found, dtype=np.uint64).view(np.int64))], names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, print long")


class Trie:
    """Sorted distinct fingerprints; a node is a range of them that share their first bits."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints

    def split(self, lo: np.ndarray, hi: np.ndarray, level: int) -> np.ndarray:
        """Where the second child of each node [lo, hi) at ``level`` begins."""
        bit = np.uint64(63 - level)
        path = (self.prints[lo] >> bit | np.uint64(1)) << bit
        return np.clip(np.searchsorted(self.prints, path), lo, hi)


def linked(left: Trie, right: Trie, level: int, differ: int, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints of the two tries within ``limit`` bits, given nodes that differ in ``differ``."""
    whole = lambda trie: (np.zeros(1, np.int64), np.array([len(trie.prints)]))
    waiting = [(level, *whole(left), *whole(right), np.array([differ]))]
    while waiting:
        level, a, b, c, d, bits = waiting.pop()
        if len(a) > _FRONTIER:
            half = len(a) // 2
            waiting += [(level, *(x[part] for x in (a, b, c, d, bits))) for part in (slice(half), slice(half, None))]
            continue
        if level == 64:
            yield a, c
            continue
        m, n = left.split(a, b, level), right.split(c, d, level)
        children = [(a, m, c, n, bits), (m, b, n, d, bits), (a, m, n, d, bits + 1), (m, b, c, n, bits + 1)]
        a, b, c, d, bits = (np.concatenate(x) for x in zip(*children))
        keep = (a < b) & (c < d) & (bits <= limit)
        if left is right:
            keep &= a <= c  # each pair once
        if keep.any():
            waiting.append((level + 1, *(x[keep] for x in (a, b, c, d, bits))))


def lowest_reached(size: int, a: np.ndarray, b: np.ndarray, lowest: np.ndarray | None = None) -> np.ndarray:
    """Smallest index that each of ``size`` nodes reaches over the links a-b and those already in ``lowest``."""
    lowest = np.arange(size) if lowest is None else lowest
    while True:
        x, y = lowest[a], lowest[b]
        apart = x != y
        if not apart.any():
            return lowest
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(lowest, np.maximum(x, y), np.minimum(x, y))
        while (lowest != lowest[lowest]).any():
            lowest = lowest[lowest]


def near_duplicates(docs: DataFrame, shingle: int = 3, limit: int = 2, subtree_rows: int = 100_000) -> DataFrame:
    """Each document's fingerprint and component of near duplicates.

    Returns doc_id, ``print`` (signed long) and component_id, the smallest doc_id
    reachable over links of at most ``limit`` differing bits.  Texts without words
    have fingerprint 0, which is linked like any other.  Rows with null doc_id get
    the component of their fingerprint but link nothing: it is null if no row with
    that fingerprint has an id.  Repeated rows stay.

    ``subtree_rows`` sets how deep the trie is cut: until its largest subtree holds
    about as many fingerprints, at 14 levels at most.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(path)
    prints = spark.read.parquet(path)
    # A node is a fingerprint; it is named by its smallest doc_id.
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("id")).where(F.col("id").isNotNull())

    deepest = 14
    sizes = np.zeros(1 << deepest, dtype=np.int64)
    for row in nodes.groupBy(F.shiftrightunsigned("print", 64 - deepest).alias("path")).count().collect():
        sizes[row["path"]] = row["count"]
    level = next((n for n in range(4, deepest) if sizes.reshape(1 << n, -1).sum(axis=1).max() <= subtree_rows), deepest)

    top = np.arange(1 << level)
    flips = top[np.bitwise_count(top) <= limit]
    own = F.shiftrightunsigned("print", 64 - level).cast("int")
    near = F.explode(F.transform(F.lit(flips.tolist()), lambda x: x.bitwiseXOR(F.col("own")))).alias("other")
    placed = (
        nodes.withColumn("own", own)
        .select("print", "id", "own", near)
        .select("print", "id", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def walk(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        prints, ids = frame["print"].to_numpy().view(np.uint64), frame["id"].to_numpy()
        order = np.argsort(prints)
        prints, ids, own = prints[order], ids[order], frame["own"].to_numpy()[order]
        cut = int(np.searchsorted(own, high))
        left = Trie(prints[:cut]) if low != high else Trie(prints)
        right, shift = (Trie(prints[cut:]), cut) if low != high else (left, 0)
        lowest = np.arange(len(ids))
        if len(left.prints) and len(right.prints):
            for a, b in linked(left, right, level, int(low ^ high).bit_count(), limit):
                lowest = lowest_reached(len(ids), a, b + shift, lowest)
        tied = np.flatnonzero(lowest != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[tied], "b": ids[lowest[tied]]})

    links = placed.groupBy("low", "high").applyInPandas(walk, "a long, b long")
    components = connected_components(links)
    reached = nodes.join(components, nodes["id"] == components["node"], "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(reached, "print", "left").select("doc_id", "print", "component_id")
