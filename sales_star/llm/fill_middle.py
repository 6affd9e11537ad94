"""Fill-in-the-middle training texts.

A model learns to fill gaps when some documents are stored out of order: their
middle comes last, after the prefix and the suffix, with markers between.

One match of ``(unit)*`` over the whole text keeps the place of every repetition
of the unit, so it gives both the number of units and the two places to cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_star.llm.text import blocks

#: Markers before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKER = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
# A unit is a word with the blanks before it, or the blanks at the end of a text.
_UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")


def rearrange(text: str, doc_id: int | None, seed: int = 42, plain: int = 50, suffix_first: int = 80) -> tuple:
    """(units, form, prefix length, middle length, rearranged text) of one document.

    Lengths are in code points and None where the form is plain.
    """
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, stays, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    ends = _UNITS.fullmatch(text).ends(1)
    if not text or regex.search(_MARKER, text) or stays % 100 >= plain:
        return len(ends), "plain", None, None, text
    low, high = sorted([0, *ends][cut % (len(ends) + 1)] for cut in (one, two))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if order % 100 < suffix_first:
        return len(ends), "spm", low, high - low, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return len(ends), "psm", low, high - low, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 42, plain: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange documents (doc_id, text) for fill-in-the-middle training.

    ``plain`` per cent of the documents stay as they are; of the others,
    ``suffix_first`` per cent put the suffix before the prefix (form spm, otherwise
    psm).  Cuts and forms follow from the seed and the doc_id alone, so a rerun and
    a row that occurs twice give the same text.  Returns doc_id, ``n`` (units),
    ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, one row per row.

    Null text counts as empty, and an empty text stays plain, as does one that holds
    a marker.  A null doc_id counts as an empty one.  Other columns are left out.
    """
    schema = pa.schema({"doc_id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()})

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            ids = batch.column("doc_id").to_pylist()
            rows = [(i, *rearrange(text or "", i, seed, plain, suffix_first)) for i, text in zip(ids, batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        turned, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: Column | str, form: Column | str) -> Column:
    """The original text, from a rearranged text and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, _MARKER)  # empty, then the parts in stored order
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
