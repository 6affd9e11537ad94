"""Words of Arrow text columns as numpy arrays.

Word work over a whole corpus runs inside Spark tasks on Arrow batches.  These
helpers find all words of a batch at once and hash them without a Python loop
over words.  A word is a maximal run of bytes other than blank and the control
characters 0x09 to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: A-Z to a-z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Text bytes that one step of vectorised work holds, unless one text alone is longer.
BLOCK_BYTES = 4_000_000


@dataclass
class Words:
    """Words of a run of texts: byte spans in ``data`` and the number of the text each lies in."""

    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    text: np.ndarray
    #: Index of each text's first word, and the number of words at the end.
    first: np.ndarray


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold at most ``size`` bytes, or are a single text."""
    for batch in batches:
        lengths = np.nan_to_num(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(float)).astype(np.int64)
        ends, lo = np.cumsum(lengths), 0
        while lo < len(lengths):
            before = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(lo, hi - lo)
            lo = hi


def split_words(texts: pa.Array) -> Words:
    """All words of the texts; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    bounds = offsets[offsets < len(data)]
    begins = inside[1:-1] & ~inside[:-2]
    begins[bounds] = inside[1:-1][bounds]
    closes = inside[1:-1] & ~inside[2:]
    last = offsets[1:][offsets[1:] > 0] - 1
    closes[last] = inside[1:-1][last]
    start, stop = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, offsets)
    return Words(data, start, stop, np.repeat(np.arange(len(texts)), np.diff(first)), first)


#: Powers of the base and of its inverse, as far as some text has needed them.
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    if len(_POWERS[0]) <= size:
        _POWERS[:] = [np.cumprod(np.r_[np.uint64(1), np.full(size * 5 // 4, x, dtype=np.uint64)]) for x in (_BASE, _INVERSE)]
    return _POWERS


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def hash_words(words: Words, seed: int = 1, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process; ``lower`` folds A-Z first."""
    codes = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        codes = codes[LOWER]
    power, inverse = _powers(len(words.data))
    with np.errstate(over="ignore"):
        total = np.zeros(len(words.data) + 1, dtype=np.uint64)
        np.cumsum(codes[words.data] * power[: len(words.data)], out=total[1:])
        return mix((total[words.stop] - total[words.start]) * inverse[words.start] + (words.stop - words.start).astype(np.uint64))
