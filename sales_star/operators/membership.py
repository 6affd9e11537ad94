"""Which rows of a large table have a number that is in a given set, without a shuffle of the table.

The set goes to all tasks as one bit per number, of bounded size.  Numbers far apart may
share a bit; those of the table that share one with a member are found and marked in
the same way, so only rows with a doubtful number are shuffled to be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .survivor import _marks, _place, _with_marked


def with_candidates(df: DataFrame, members: DataFrame, column: str, output: str) -> DataFrame:
    """``df`` with boolean ``output``: true where ``column`` is in ``members`` (one column of integers), and for few other numbers."""
    word, bit = _place(F.col(column))
    flagged = df.join(F.broadcast(_marks(members)), word == F.col("_word"), "left")
    return flagged.withColumn(output, F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_word", "_bits")


def with_membership(df: DataFrame, members: DataFrame, column: str, output: str) -> DataFrame:
    """``df`` with boolean ``output``: whether ``column`` is in ``members`` (one column of integers); false for null.

    ``members`` is read several times, so it should be stored.
    """
    known = members.select(F.col(members.columns[0]).alias("_member")).distinct()
    numbers = _with_marked(df.select(F.col(column).alias("_number")), members, "_number").distinct()
    others = numbers.join(known, F.col("_number") == F.col("_member"), "left_anti")
    candidates = with_candidates(df, members, column, output)
    sure = with_candidates(candidates, others, column, "_shared").where(~(F.col(output) & F.col("_shared"))).drop("_shared")
    # Mostly no number shares a bit with a member; then this join is empty and ``df`` is not read again for it.
    doubtful = _with_marked(candidates.where(output).drop(output), others, column)
    compared = doubtful.join(known, F.col(column) == F.col("_member"), "left")
    return sure.unionByName(compared.withColumn(output, F.col("_member").isNotNull()).drop("_member"))
