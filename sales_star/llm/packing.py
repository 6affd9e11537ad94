"""Pack documents into fixed-length training sequences of even attention cost.

Attention over a piece of n tokens costs about ``linear * n + quadratic * n**2``,
and pieces in one sequence do not attend to each other.  Documents are taken in
descending length, and each goes to the sequence of lowest cost so far that has
room for it.  A document that fits nowhere is cut: the open sequence of lowest
cost takes what it has room for and the rest is placed again by its own length.
Every sequence is therefore full; what remains of a block goes to a few short ones
whose lengths are powers of two.

Each task packs its documents in blocks, so nothing is shuffled and memory does
not grow with the table.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sales_star.llm.text import blocks

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, cost double"
)
#: Letters, digits and signs of Latin-1 in lower case, cut as the tokenizer cuts them.
_PARTS = re.compile(
    r"[a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff]+|'(?:s|t|re|ve|m|ll|d)|[0-9\xb2\xb3\xb9\xbc-\xbe]"
    r"|[^\x00-\x20\x7f-\xa0a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff0-9\xb2\xb3\xb9\xbc-\xbe]+"
)
#: Control characters but for white space.
_CONTROL = bytes([*range(9), *range(14, 32), *range(127, 161)])
_HELD_PARTS = 500_000


class PartIds(dict):
    """Ids of each part of a word as little-endian unsigned 32-bit numbers, looked up on first use."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer, self._model = tokenizer, tokenizer.model
        #: What stands for each letter beyond ASCII in the vocabulary.
        self._letters = {n: "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(chr(n))) for n in range(161, 256)}

    def encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, part: str) -> bytes:
        if len(self) >= _HELD_PARTS:
            self.clear()
        ids = [token.id for token in self._model.tokenize(part.translate(self._letters))]
        packed = self[part] = struct.pack(f"<{len(ids)}I", *ids)
        return packed


def _latin(text: str) -> bool:
    """Whether a text is Latin-1 without control characters other than white space."""
    try:
        raw = text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return len(raw.translate(None, _CONTROL)) == len(raw)


class WordTokenizer:
    """Token ids of whole texts for a vocabulary of lower-case words.

    Such a tokenizer gives a text the ids of its parts in turn, so those of each part
    are kept.  Texts beyond Latin-1 or with control characters or special tokens are
    encoded word by word or whole.
    """

    def __init__(self, path: str):
        self._parts = PartIds(Tokenizer.from_file(path))

    def text(self, text: str) -> bytes:
        """Ids of a text."""
        if _latin(text) and "<|" not in text:
            return b"".join(map(self._parts.__getitem__, _PARTS.findall(text.lower())))
        if "<|" in text or any(mark in text for mark in "\x1c\x1d\x1e\x1f"):  # white space to Python, not to the tokenizer
            return self._parts.encode(text)
        return b"".join([self.text(word) if _latin(word) else self._parts.encode(word) for word in text.split()])


def place(lengths: np.ndarray, capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents with these lengths.

    As few sequences of ``capacity`` are opened as tokens fill; the rest goes to sequences
    whose lengths are different powers of two, which need no padding.
    """
    full, rest = divmod(int(lengths.sum()), capacity)
    room = np.array([capacity] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1], dtype=np.int64)
    sequences = len(room)
    used, cost, pieces = np.zeros(sequences, dtype=np.int64), np.zeros(sequences), []
    waiting = [(-int(n), i, 0) for i, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    while waiting:
        left, document, start = heapq.heappop(waiting)
        length = -left
        fits = np.flatnonzero(room >= length)
        if len(fits):
            sequence = int(fits[np.argmin(cost[fits])])
        else:
            free = np.flatnonzero(room)
            sequence = int(free[np.argmin(cost[free])])
            rest = length - int(room[sequence])
            length = int(room[sequence])
            heapq.heappush(waiting, (-rest, document, start + length))
        pieces.append((document, start, length, sequence, int(used[sequence])))
        room[sequence] -= length
        used[sequence] += length
        cost[sequence] += linear * length + quadratic * length * length
    return pieces


#: One per file and Python worker, so that tasks share the words already looked up.
_TOKENIZERS: dict[str, WordTokenizer] = {}


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = 2048,
    end_id: int = 1,
    linear: float = 1.0,
    quadratic: float = 1 / 2048,
    block_tokens: int = 1_000_000,
) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    A document's tokens are the ids of its text and then ``end_id``; a null or
    empty text has only that one.  Returns a row per piece: doc_id, start and
    length in the document's tokens, ids_crc32 of the piece's ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id, offset in the sequence, and cost of
    the piece.  Each row of ``docs`` counts as a document, so repeated rows and null
    ids are packed as they come.  An empty table gives no rows.

    ``tokenizer`` is a tokenizer file whose words split at white space; without it,
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.  Each block of
    ``block_tokens`` is packed by itself.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _TOKENIZERS:
            _TOKENIZERS[path] = WordTokenizer(path)
        encoder = _TOKENIZERS[path]
        sequence = TaskContext.get().partitionId() << 40
        ids, tokens, size = [], [], 0

        def packed() -> pa.RecordBatch:
            lengths = np.array([len(t) // 4 for t in tokens], dtype=np.int64)
            pieces = place(lengths, capacity, linear, quadratic)
            document, start, length, into, offset = np.array(pieces, dtype=np.int64).reshape(-1, 5).T
            sums = [zlib.crc32(tokens[d][4 * s : 4 * (s + n)]) for d, s, n, _, _ in pieces]
            cost = linear * length + quadratic * length.astype(float) ** 2
            columns = [pa.array([ids[d] for d in document], pa.int64()), start, length, pa.array(sums, pa.int64()), lengths[document], sequence + into, offset, cost]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[f.split()[0] for f in PIECES.split(", ")])

        for batch in blocks(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(doc_id)
                tokens.append(encoder.text(text.as_py() or "") + end)
                size += len(tokens[-1]) // 4
                if size >= block_tokens:
                    yield packed()
                    sequence += size // capacity + capacity.bit_length()
                    ids, tokens, size = [], [], 0
        if ids:
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
