"""Token counts of edited texts without encoding them again.

A byte-pair tokenizer first cuts a text into pre-tokens and encodes each by itself.
Each document keeps its pre-tokens in the leaves of a tree whose nodes hold the
characters and tokens below them.  An edit changes the leaves it touches and one
before them, and goes on to the right only until a pre-token again ends where one
ended before; the sums above those leaves are then updated.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from sales_star.llm.secret_scan import load_vocabulary
from sales_star.llm.text import blocks

#: (start, end, new text) in code points of the original text, in order and apart.
Edit = tuple[int, int, str]

_LEAF = 32
_CACHED = 500_000
_PERSONAL = regex.compile(
    r"(?P<email>[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]))"
    r"|(?P<phone>\+\d{1,3}[ -]?\(?\d{2,4}\)?[ -]?\d{3}[ -]?\d{3,4})"
    r"|(?P<card>(?<!\d)\d{16}(?!\d))"
)


def mask_personal_data(text: str) -> list[Edit]:
    """Edits that put ``[email]``, ``[ip]``, ``[phone]`` or ``[card]`` in place of what they name."""
    if not any(mark in text for mark in "0123456789@"):
        return []
    return [(m.start(), m.end(), f"[{m.lastgroup}]") for m in _PERSONAL.finditer(text)]


class PretokenCounter:
    """Pre-tokens of a text and the number of tokens of each."""

    def __init__(self, encoding: tiktoken.Encoding):
        self._encoding, self._pattern = encoding, regex.compile(encoding._pat_str)
        self._known: dict[str, int] = {}

    def split(self, text: str) -> list[str]:
        return self._pattern.findall(text)

    def tokens(self, pretokens: list[str]) -> int:
        known, total = self._known, 0
        if len(known) > _CACHED:
            known.clear()
        for part in pretokens:
            n = known.get(part)
            if n is None:
                n = known[part] = len(self._encoding.encode_ordinary(part))
            total += n
        return total


class TokenTree:
    """Sums of characters and tokens over the leaves of one text."""

    def __init__(self, text: str, counter: PretokenCounter):
        self._counter = counter
        parts = counter.split(text)
        self.leaves = [parts[i : i + _LEAF] for i in range(0, len(parts), _LEAF)] or [[]]
        self._size = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self._size), [0] * (2 * self._size)
        self.encoded_chars = 0
        for i, leaf in enumerate(self.leaves, self._size):
            self.chars[i], self.tokens[i] = sum(map(len, leaf)), counter.tokens(leaf)
        for i in range(self._size - 1, 0, -1):
            self._add_up(i)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where that leaf begins."""
        node, begin = 1, 0
        position = max(0, min(position, self.chars[1] - 1))
        while node < self._size:
            node *= 2
            if position - begin >= self.chars[node]:
                begin += self.chars[node]
                node += 1
        return node - self._size, begin

    def _set(self, leaf: int, parts: list[str]) -> None:
        self.leaves[leaf] = parts
        node = leaf + self._size
        self.chars[node], self.tokens[node] = sum(map(len, parts)), self._counter.tokens(parts)
        while node > 1:
            node //= 2
            self._add_up(node)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters [start, end)."""
        last, _ = self._leaf_at(max(start, end - 1))
        first, begin = self._leaf_at(start)
        if begin:
            first, begin = self._leaf_at(begin - 1)  # its last pre-token may now go on
        old = "".join(part for leaf in self.leaves[first : last + 1] for part in leaf)
        region = old[: start - begin] + new + old[end - begin :]
        # What follows stays as it is once a pre-token ends at the end of the region.
        while True:
            after = last + 1
            while after < len(self.leaves) and not self.leaves[after]:
                after += 1
            ahead = "".join(self.leaves[after]) if after < len(self.leaves) else ""
            parts, at, size = [], 0, 0
            pretokens = self._counter.split(region + ahead)
            while at < len(pretokens) and size < len(region):
                size += len(pretokens[at])
                at += 1
            if size == len(region):
                parts = pretokens[:at]
                break
            region, last = region + ahead, after
        self.encoded_chars += len(region)
        share = -(-len(parts) // (last - first + 1))
        for i, leaf in enumerate(range(first, last + 1)):
            self._set(leaf, parts[i * share : (i + 1) * share])


def count_after_edits(docs: DataFrame, find_edits: Callable[[str], list[Edit]] = mask_personal_data, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each text before and after its edits.

    Returns doc_id, n_tokens, n_edits, edited_tokens and encoded_chars, how many
    characters had to be encoded again.  A null or empty text has no tokens.  Each row
    is counted by itself, so repeated rows and null ids come back as they are.

    ``find_edits`` names the edits of a text; without it, personal data are masked.
    ``vocabulary`` is a file of byte-pair ranks; without it, ``byte_bpe_50k.tiktoken`` in
    the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    names = ["doc_id", "n_tokens", "n_edits", "edited_tokens", "encoded_chars"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PretokenCounter(load_vocabulary(path))
        for batch in blocks(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                tree, edits = TokenTree(text or "", counter), find_edits(text or "")
                before = tree.tokens[1]
                for edit in reversed(edits):
                    tree.replace(*edit)
                rows.append((before, len(edits), tree.tokens[1], tree.encoded_chars))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*rows))], names=names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(count, ", ".join(f"{n} long" for n in names))
