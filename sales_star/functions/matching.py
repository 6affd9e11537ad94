"""Comparing text that was typed by hand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(column: Column | str) -> Column:
    """Text without white space at both ends and in lower case: equal for spellings of the same value."""
    return F.lower(F.regexp_replace(F.col(column) if isinstance(column, str) else column, r"(?U)\A\s+|\s+\z", ""))
