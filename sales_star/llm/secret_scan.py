"""Find credentials in texts.

Three patterns find assignments (``password=...``), cloud access keys and long
hexadecimal strings.  A token-efficiency test adds random strings that follow no
pattern: a vocabulary learned on ordinary text needs few tokens for words and many
for random characters, so a long string with few characters a token is suspect.
Known kinds of harmless strings are left out of that test: digests, UUIDs, plain
numbers, dotted names and addresses.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sales_star.llm.text import blocks

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_NAMES = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Digests (MD5, SHA-1, SHA-2), UUIDs, numbers with separators.
_HARMLESS = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+)")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> tiktoken.Encoding:
    """A byte-pair vocabulary from a file of base64 tokens and ranks."""
    with open(path) as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of what the three patterns find, in code points."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def random_spans(text: str, vocabulary: tiktoken.Encoding, ratio: float) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of long strings with fewer than ``ratio`` characters a token."""
    found = []
    for m in _LONG.finditer(text):
        word = m[0]
        if _HARMLESS.fullmatch(word):
            continue
        if len(word) < ratio * len(vocabulary.encode_ordinary(word)):
            found.append((m.start(), 3, m.end()))
    return found


def scan_secrets(docs: DataFrame, vocabulary: str | None = None, ratio: float = 2.0, placeholder: str = "[secret]") -> DataFrame:
    """Spans of credentials in each text, and the text without them.

    Returns ``docs`` with spans (start, kind, end; code points, end exclusive; ordered by
    start, then kind as in ``KINDS``) and clean_text, where each run of overlapping
    spans is replaced by ``placeholder``.  A string that the patterns found is not
    listed again as random.  A null text has no spans and stays null; each row is
    scanned by itself, so repeated rows and null ids come back as they are, with all
    other columns but those already named ``spans`` or ``clean_text``.

    ``vocabulary`` is a file of byte-pair ranks; without it, ``byte_bpe_50k.tiktoken``
    in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    kinds = pa.array(KINDS)
    docs = docs.drop("spans", "clean_text")
    names = [*docs.columns, "spans", "clean_text"]
    span = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_vocabulary(path)
        for batch in blocks(batches):
            spans, clean = [], []
            for text in batch.column("text").to_pylist():
                found = pattern_spans(text or "")
                found = sorted(found + [s for s in random_spans(text or "", encoding, ratio) if not any(a < s[2] and s[0] < b for a, _, b in found)])
                spans.append([{"start": a, "kind": kinds[kind].as_py(), "end": b} for a, kind, b in found])
                clean.append(_replaced(text, found, placeholder) if found else text)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, pa.list_(span)), pa.array(clean, pa.string())], names=names)

    added = StructType.fromDDL("spans array<struct<start: long, kind: string, end: long>>, clean_text string")
    return docs.mapInArrow(scan, StructType([*docs.schema.fields, *added.fields]))


def _replaced(text: str, spans: list[tuple[int, int, int]], placeholder: str) -> str:
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], placeholder]
        at = max(at, end)
    return "".join(parts) + text[at:]
