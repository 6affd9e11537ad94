"""Sale date text to calendar date.

The feed writes sale days as ``M/d/yyyy`` text.  A value parses when month and
day have one or two digits, the year exactly four, the day exists in that
month (leap years count) and nothing else is in the text; every other value,
empty text included, becomes null.  A bad value never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape a sale date must have before its calendar check.
SALE_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_sale_date(text: Column | str) -> Column:
    """Date of an ``M/d/yyyy`` text, null when the text is not a valid date.

    The shape test runs first, so ``try_to_date`` only sees texts it can
    judge by calendar (month 1-12, day within the month); both are built-in
    expressions and stay inside whole-stage codegen.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(
        c.rlike(SALE_DATE_SHAPE), F.try_to_date(c, "M/d/yyyy")
    ).cast("date")


# Calendar date of sale_date for every wide row, as DuckDB SQL.
PARSE_SALE_DATE_SQL = """
SELECT id AS sale_id,
       CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_date
FROM mock_data
"""

# Wide rows whose sale_date text is present but does not parse, as DuckDB SQL.
SALE_DATE_REJECTS_SQL = """
SELECT id AS sale_id, sale_date AS sale_date_text
FROM mock_data
WHERE sale_date IS NOT NULL
  AND (NOT regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       OR try_strptime(sale_date, '%m/%d/%Y') IS NULL)
"""
