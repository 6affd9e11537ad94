"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalise(rows) -> Counter:
    out = Counter()
    for r in rows:
        out[tuple(_norm(v) for v in r)] += 1
    return out


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same_rows(df, con, sql, columns=None):
    """Spark result and DuckDB result hold the same rows, as multisets."""
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    got = normalise(spark_rows(df))
    want = normalise(duck_rows(con, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}, extra sample {list(extra)[:3]}"
    )
