"""Remove passages that already occurred earlier in the corpus.

A passage is a window of consecutive words.  Few windows occur twice, so a
count-min sketch finds those that may, and only they are grouped:

1. Each partition counts in a sketch, and the sketches are merged.  What is
   counted for a window is its anchor: the eight consecutive words in it with the
   smallest hash.  Equal windows have equal anchors at different places, so an
   anchor's count is never below its windows' counts, and neighbouring windows
   mostly share one, which keeps the sketch small.
2. Windows whose anchor may be repeated are grouped by a 96-bit hash of their
   words, which gives the first place of each.
3. Each document loses the words of its repeated windows that are not first.

The sketch has a fixed size.  When the corpus outgrows it more windows are
grouped, but the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_star.llm.text import Words, blocks, hash_words, mix, split_words

_ANCHOR = 8
_LAST = np.iinfo(np.int64).max
_SLICES = 128


def _joined(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, from runs of half the length."""
    step, run, total, done = 1, hashes, None, 0
    with np.errstate(over="ignore"):
        while True:
            if size & step:
                part = run[done:]
                total = part if total is None else mix(total[: len(part)] * np.uint64(0xD6E8FEB86659FD93) + part)
                done += step
            if done == size:
                return total[: max(0, len(hashes) - size + 1)]
            run = mix(run[:-step] * np.uint64(0xA0761D6478BD642F) + run[step:]) if len(run) > step else run[:0]
            step *= 2


def _smallest(keys: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` consecutive keys."""
    run, span = keys, 1
    while span * 2 <= size:
        run, span = np.minimum(run[:-span], run[span:]), span * 2
    return np.minimum(run[: len(keys) - size + 1], run[size - span :]) if size > span else run


class Windows:
    """The windows of a run of texts: index of the first word, and the word runs that anchor them."""

    def __init__(self, words: Words, size: int):
        self.words, self.size = words, size
        self.hashes = hash_words(words)
        whole = np.arange(max(0, len(words.start) - size + 1))
        self.start = whole[words.text[whole] == words.text[whole + size - 1]]
        if not len(self.start):
            self.anchor = self.anchor_hash = np.zeros(0, dtype=np.uint64)
            return
        span = min(_ANCHOR, size)
        runs = _joined(self.hashes, span)
        # The leftmost smallest run: equal windows choose the same one, at different places.
        keys = (runs & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(runs), dtype=np.uint64)
        self.anchor = (_smallest(keys, size - span + 1)[self.start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.anchor_hash = runs[self.anchor]

    def keys(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of the words of the chosen windows."""
        return tuple(_joined(h, self.size)[self.start[chosen]] for h in (self.hashes, hash_words(self.words, seed=2)))


def _cells(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two cells of a hash, one in either half of the sketch."""
    half = np.uint64(1 << (bits - 1))
    return (hashes >> np.uint64(65 - bits)), (mix(hashes) >> np.uint64(65 - bits)) + half


def _repeated_anchors(docs: DataFrame, window: int, bits: int) -> np.ndarray:
    """Merged sketch: a bit for each cell that was counted twice or more."""
    width = (1 << bits) // _SLICES // 8

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, 1 << (bits - 3)), dtype=np.uint8)
        for batch in blocks(batches):
            found = Windows(split_words(batch.column("text")), window)
            places = np.unique(found.anchor, return_index=True)[1]
            for cells in _cells(found.anchor_hash[places], bits):
                cells, times = np.unique(cells, return_counts=True)
                if len(cells):
                    flags, place = (128 >> (cells & np.uint64(7)).astype(np.int64)).astype(np.uint8), cells >> np.uint64(3)
                    begins = np.flatnonzero(np.r_[True, np.diff(place) != 0])
                    place, seen = place[begins], np.bitwise_or.reduceat(flags, begins)
                    twice[place] |= once[place] & seen | np.bitwise_or.reduceat(flags * (times > 1), begins)
                    once[place] |= seen
        for i in np.flatnonzero(once.reshape(_SLICES, width).any(axis=1)):
            pack = [pa.array([pa.compress(x.reshape(_SLICES, width)[i].tobytes(), "zstd", asbytes=True)]) for x in (once, twice)]
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), *pack], names=["slice", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, once, twice = None, None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([twice.tobytes()])], names=["slice", "twice"])
        for batch in batches:
            for row in batch.to_pylist():
                a, b = (np.frombuffer(pa.decompress(row[x], width, "zstd", asbytes=True), np.uint8) for x in ("once", "twice"))
                if row["slice"] != now:
                    if now is not None:
                        yield done()
                    now, once, twice = row["slice"], a, b
                else:
                    once, twice = once | a, twice | b | (once & a)
        if now is not None:
            yield done()

    parts = docs.select("text").mapInArrow(count, "slice int, once binary, twice binary")
    merged = parts.repartition("slice").sortWithinPartitions("slice").mapInArrow(merge, "slice int, twice binary")
    sketch = np.zeros((_SLICES, width), dtype=np.uint8)
    for row in merged.collect():
        sketch[row["slice"]] = np.frombuffer(row["twice"], dtype=np.uint8)
    return sketch.ravel()


def _maybe_repeated(found: Windows, sketch: np.ndarray) -> np.ndarray:
    """Indexes of the windows whose anchors the sketch counted twice or more."""
    bits = (8 * len(sketch)).bit_length() - 1
    keep = np.ones(len(found.anchor_hash), dtype=bool)
    for cells in _cells(found.anchor_hash, bits):
        keep &= (sketch[(cells >> np.uint64(3)).astype(np.int64)] >> (np.uint8(7) - (cells & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
    return np.flatnonzero(keep)


def _first_places(candidates: DataFrame) -> DataFrame:
    """For each document and text, the windows in ``candidates`` that occur nowhere earlier, as word numbers."""
    firsts = candidates.groupBy("a", "b").agg(F.min(F.struct("doc", "hash", "at")).alias("first")).select("first.*")
    return firsts.groupBy("doc", "hash").agg(F.collect_list("at").alias("firsts"))


def _spans(covered: np.ndarray) -> np.ndarray:
    """Runs of true values as rows [first, end)."""
    return np.flatnonzero(np.diff(np.r_[False, covered, False])).reshape(-1, 2)


def remove_repeated_passages(docs: DataFrame, window: int = 20, sketch_bits: int = 28) -> DataFrame:
    """Documents without the words of passages that start earlier in the corpus.

    Earlier means in a document of smaller doc_id, or before it in the same
    document.  A word goes if any window of ``window`` words over it is such a
    repeat; windows are judged on the input, not on what is left.

    Returns doc_id, kept_text (kept words joined by one blank), n_words, n_removed
    and removed, the removed spans as [first word, end).  Null and empty texts have
    no words.  Rows that share a doc_id come one after the other, in the order of a
    hash of their texts; rows with null doc_id come after all others.  Other columns
    are ignored, and an empty table gives no rows.

    ``sketch_bits`` sets the number of counters, a power of two.  A task holds two
    bits for each while it counts, the merged sketch one.
    """
    keyed = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"), F.xxhash64("text").alias("hash"))
    sketch = docs.sparkSession.sparkContext.broadcast(_repeated_anchors(docs, window, sketch_bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = Windows(split_words(batch.column("text")), window)
            chosen = _maybe_repeated(found, sketch.value)
            if not len(chosen):
                continue
            a, b = (key.view(np.int64) for key in found.keys(chosen))
            b = b.astype(np.int32)
            text = found.words.text[found.start[chosen]]
            # Of windows that occur often here, only the first can be the corpus's first.
            doc, hashes = (batch.column(name).to_numpy() for name in ("doc", "hash"))
            order = np.lexsort((found.start[chosen], hashes[text], doc[text], b, a))
            order = order[np.r_[True, (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0)]]
            a, b, chosen = a[order], b[order], chosen[order]
            text = found.words.text[found.start[chosen]]
            at = (found.start[chosen] - found.words.first[text]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, doc[text], hashes[text], at)], names=["a", "b", "doc", "hash", "at"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = Windows(split_words(batch.column("text")), window)
            words, start = found.words, found.start[_maybe_repeated(found, sketch.value)]
            firsts = batch.column("firsts")
            own = np.repeat(np.arange(len(batch)), pc.list_value_length(firsts).fill_null(0).to_numpy())
            repeats = np.setdiff1d(start, words.first[own] + firsts.flatten().to_numpy(), assume_unique=True)
            change = np.zeros(len(words.start) + 1, dtype=np.int64)
            np.add.at(change, repeats, 1)
            np.add.at(change, repeats + window, -1)
            covered = np.cumsum(change[:-1]) > 0
            kept, removed, sizes = [], [], []
            for lo, hi in zip(words.first, words.first[1:]):
                left = lo + np.flatnonzero(~covered[lo:hi])
                kept.append(b" ".join([words.data[i:j].tobytes() for i, j in zip(words.start[left], words.stop[left])]))
                removed.append(_spans(covered[lo:hi]).tolist())
                sizes.append((hi - lo, hi - lo - len(left)))
            total, gone = np.array(sizes, dtype=np.int64).T
            columns = [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), total, gone, pa.array(removed, pa.list_(pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "kept_text", "n_words", "n_removed", "removed"])

    firsts = _first_places(keyed.select("doc", "hash", "text").mapInArrow(candidates, "a long, b int, doc long, hash long, at int"))
    # Of equal rows, one holds the first places and the others only repeat it.
    leads = F.col("row") == F.min("row").over(Window.partitionBy("doc", "hash"))
    return (
        keyed.join(firsts, ["doc", "hash"], "left")
        .withColumn("row", F.monotonically_increasing_id())
        .select("doc_id", "text", F.when(leads, F.col("firsts")).alias("firsts"))
        .mapInArrow(cut, "doc_id long, kept_text string, n_words long, n_removed long, removed array<array<long>>")
    )
