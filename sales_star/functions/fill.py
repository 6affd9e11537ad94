"""Null defaults applied to a report just before it is written.

Report stores downstream do not take nulls: text nulls become empty text and
numeric nulls become zero at the column's own type (an int stays int, a
decimal keeps its scale).  Dates and booleans are left as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def fill_defaults(df: DataFrame) -> DataFrame:
    """Replace null text with ``""`` and null numbers with 0; values kept."""
    return df.na.fill("").na.fill(0)


def _filled_product_sql() -> str:
    from ..plans.star import STAR_CTES_SQL
    from ..schema import DIMENSIONS, WIDE_TYPES

    cols = ["coalesce(product_id, 0) AS product_id"]
    for c in DIMENSIONS["product"]["attributes"]:
        default = "''" if WIDE_TYPES[c] == "string" else "0"
        cols.append(f"coalesce({c}, {default}) AS {c}")
    return STAR_CTES_SQL + f"SELECT {', '.join(cols)} FROM dim_product"


# The product dimension with report defaults in place of nulls, as DuckDB SQL.
FILLED_PRODUCT_DIMENSION_SQL = _filled_product_sql()
