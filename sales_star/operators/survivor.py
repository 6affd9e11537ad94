"""One row per key, attributes taken from the key's earliest row.

When a key's rows disagree (drifted e-mail, changed price, ...), the row with
the smallest id wins.  Keys and ids alone show which row that is.  Attributes, which
may be long texts, are shuffled only for those rows and not once per key and task: with
more keys and more tasks, that would grow faster than the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that mark ids.  They take about 100 MB at most in each task's process, however large the table is.
_BITS = 1 << 28


def first_ids(df: DataFrame, keys: list[str], name: str, order_col: str = "id") -> DataFrame:
    """Per distinct ``keys`` (null is a value), the smallest ``order_col`` as ``name``."""
    return df.groupBy(*keys).agg(F.min(order_col).alias(name))


def _place(number: Column) -> tuple[Column, Column]:
    """Word of 64 bits, and bit in it, that mark ``number``; numbers ``_BITS`` apart share theirs."""
    place = number.cast("long").bitwiseAND(F.lit(_BITS - 1))
    return F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")


def _marks(numbers: DataFrame) -> DataFrame:
    """The marks of ``numbers`` (one column): ``_word`` and its ``_bits``."""
    word, bit = _place(F.col(numbers.columns[0]))
    return numbers.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))


def _with_marked(df: DataFrame, marked: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in ``marked`` (one column), and few others, without a shuffle of ``df``."""
    word, bit = _place(F.col(column))
    return df.join(F.broadcast(_marks(marked)), word == F.col("_word")).where(F.getbit("_bits", bit) == 1).drop("_word", "_bits")


def earliest_per_key(
    df: DataFrame,
    keys: list[str],
    attributes: list[str],
    order_col: str = "id",
    first_col: str | None = None,
) -> DataFrame:
    """Group ``df`` by ``keys`` (null is a value) and keep the attributes of
    the row with the smallest ``order_col``, an integer that is unique and never null.

    With ``first_col`` set, the smallest ``order_col`` itself is returned too:
    being unique per key, it makes a stable surrogate id that needs no extra pass.
    """
    candidates = _with_marked(df.select(*{*keys, *attributes, order_col}), first_ids(df, keys, "_first", order_col).select("_first"), order_col)
    earliest = candidates.groupBy(*keys).agg(
        F.min(order_col).alias("_first"), F.min_by(F.struct(*attributes), order_col).alias("_row")
    )
    extra = [F.col("_first").alias(first_col)] if first_col else []
    return earliest.select(*keys, *extra, *[F.col("_row")[c].alias(c) for c in attributes])
