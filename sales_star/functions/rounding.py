"""Means rounded half up (away from zero) to a fixed number of decimals.

``round(avg(x), 2)`` rounds twice (the average is first held at a fixed number
of places), which can push a value that sits just below a half over it on
large groups.  Here the mean is rounded once, in exact integer arithmetic:
with ``c`` the sum in units of the last kept decimal and ``n`` the count,
the rounded mean is ``sign(c) * floor((2|c| + n) / 2n)`` units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_half_up(total: Column, count: Column, scale: int, result_type: str) -> Column:
    """``total / count`` rounded half up to ``scale`` places, as ``result_type``.

    ``total`` is the (decimal or integral) sum of the non-null values and
    ``count`` their number; a zero count gives null.
    """
    units = (total * F.lit(10**scale)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    top = F.abs(units) * 2 + n
    rounded = (top - F.pmod(top, n * 2)) / (n * 2)
    value = F.signum(units).cast("decimal(1,0)") * rounded.cast("decimal(38,0)")
    return F.when(count > 0, value / F.lit(10**scale)).cast(result_type)


def avg_half_up(value: Column, scale: int, result_type: str) -> Column:
    """Aggregate: mean of the non-null ``value`` rounded half up to ``scale``."""
    return mean_half_up(F.sum(value), F.count(value), scale, result_type)


def duckdb_mean_half_up(total: str, count: str, scale: int, result_type: str) -> str:
    """The same rounding as DuckDB SQL text, for reference queries."""
    units = f"CAST(({total}) * {10**scale} AS HUGEINT)"
    return (
        f"CASE WHEN ({count}) > 0 THEN CAST(sign({units}) * "
        f"((2 * abs({units}) + ({count})) // (2 * ({count}))) AS DECIMAL(38,0)) "
        f"/ {10**scale} END::{result_type}"
    )
