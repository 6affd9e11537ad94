"""Feed and star quality checks: counts, profiles, drift, duplicates, key links.

All checks are single-pass aggregations over the wide table (or the star built
from it); per-column results are produced as one aggregated row that is then
unpivoted, so a 50-column profile is one scan, not fifty.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_sale_date
from ..schema import DIMENSIONS, SALE_COLUMNS, WIDE_COLUMNS
from .star import STAR_CTES_SQL, fact_with_natural_keys, store_keys, supplier_keys


def _unpivot(row: DataFrame, names: list[str], value_cols: dict[str, list[str]]) -> DataFrame:
    """Turn a one-row frame with columns ``<field>_<i>`` into one row per name."""
    structs = [
        F.struct(
            F.lit(name).alias("name"),
            *[F.col(f"{field}_{i}").alias(field) for field in value_cols],
        )
        for i, name in enumerate(names)
    ]
    return row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def raw_count(wide: DataFrame) -> DataFrame:
    """Number of rows of the wide table, as a one-row frame."""
    return wide.agg(F.count(F.lit(1)).alias("rows"))


def sale_dates(wide: DataFrame) -> DataFrame:
    """Every wide row's sale date text as a calendar date (null when invalid)."""
    return wide.select(
        F.col("id").cast("bigint").alias("sale_id"),
        parse_sale_date("sale_date").alias("sale_date"),
    )


def sale_date_rejects(wide: DataFrame) -> DataFrame:
    """Rows whose sale date text is present but not a valid ``M/d/yyyy`` date."""
    return wide.where(
        F.col("sale_date").isNotNull() & parse_sale_date("sale_date").isNull()
    ).select(F.col("id").cast("bigint").alias("sale_id"), F.col("sale_date").alias("sale_date_text"))


FACT_KEY_COLUMNS = ["customer_id", "seller_id", "product_id", "store_id", "supplier_id", "sale_date"]


def fact_null_keys(fact: DataFrame) -> DataFrame:
    """Per fact key column (and the date): number of fact rows where it is null."""
    row = fact.agg(
        *[
            F.sum(F.col(c).isNull().cast("long")).alias(f"null_rows_{i}")
            for i, c in enumerate(FACT_KEY_COLUMNS)
        ]
    )
    return _unpivot(row, FACT_KEY_COLUMNS, {"null_rows": []}).select(
        F.col("name").alias("column_name"), F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_rows")
    )


def fact_key_integrity(wide: DataFrame) -> DataFrame:
    """Per surrogate-keyed dimension: fact rows with an id, and rows whose id
    does not lead back to the dimension row of the sale's own natural key.

    The fact is built with its natural keys still attached, and each id is
    looked up in the dimension it came from (one small lookup per dimension),
    so no join of the fact back to the wide table is needed.
    """
    store = store_keys(wide)
    supplier = supplier_keys(wide)
    fact = fact_with_natural_keys(wide, store, supplier)
    parts = []
    for name, dim in (("store", store), ("supplier", supplier)):
        spec = DIMENSIONS[name]
        key_id = spec["id"]
        k1, k2 = spec["wide_key"]
        lookup = dim.select(
            F.col(key_id).alias("_id"),
            F.col(k1).alias("_k1"),
            F.col(k2).alias("_k2"),
            F.lit(True).alias("_found"),
        )
        linked = fact.select(key_id, k1, k2).join(lookup, F.col(key_id) == F.col("_id"), "left")
        bad = F.when(
            F.col(key_id).isNotNull(),
            F.col("_found").isNull()
            | ~F.col("_k1").eqNullSafe(F.col(k1))
            | ~F.col("_k2").eqNullSafe(F.col(k2)),
        ).otherwise(F.col(k1).isNotNull() & F.col(k2).isNotNull())
        parts.append(
            linked.agg(
                F.lit(name).alias("dimension"),
                F.count(key_id).alias("linked"),
                F.sum(bad.cast("long")).cast("bigint").alias("violations"),
            )
        )
    return parts[0].unionByName(parts[1]).select(
        "dimension", "linked", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )


def dim_key_conflicts(wide: DataFrame) -> DataFrame:
    """Per dimension: distinct natural keys, and keys whose rows carry two or
    more distinct attribute tuples.

    A key conflicts when the digests of its attribute tuples (two of 64 bits, nulls
    marked) are not all the same.  Their minimum and maximum have a fixed width,
    so Spark aggregates them by hash, and a hot key costs one partial row per task.
    """
    parts = []
    for name, spec in DIMENSIONS.items():
        marked = [*spec["attributes"], *[F.col(a).isNull() for a in spec["attributes"]]]
        digests = [F.xxhash64(F.lit(seed), *marked) for seed in (1, 2)]
        differ = reduce(or_, [F.min(d) != F.max(d) for d in digests])
        per_key = wide.groupBy(*spec["wide_key"]).agg(differ.alias("_conflict"))
        parts.append(
            per_key.agg(
                F.lit(name).alias("dimension"),
                F.count(F.lit(1)).alias("keys"),
                F.coalesce(F.sum(F.col("_conflict").cast("long")), F.lit(0)).alias("conflicting_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_sale_rows(wide: DataFrame) -> DataFrame:
    """Groups of wide rows equal in all 49 columns but ``id``: smallest id and size.

    Rows are grouped by the SHA-256 digest of their columns as JSON, nulls
    included, so no row is shuffled whole.
    """
    digest = F.sha2(F.to_json(F.struct(*SALE_COLUMNS), {"ignoreNullFields": "false"}), 256)
    return (
        wide.groupBy(F.unhex(digest).alias("_row"))
        .agg(F.min("id").cast("bigint").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_id", "copies")
    )


def wide_null_profile(wide: DataFrame) -> DataFrame:
    """Per wide column: null count and number of distinct non-null values.

    The table is unpivoted to (column, value text) pairs; the first grouping
    collapses repeated values on each task before the shuffle, the second
    counts per column.  Values compare exactly as their text form.
    """
    pairs = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in WIDE_COLUMNS
                ]
            )
        ).alias("p")
    ).select("p.*")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("value").alias("distinct_values"),
    )


def wide_limit_violations(wide: DataFrame, layout: DataFrame) -> DataFrame:
    """Per catalogue column: wide values that break the declared limits.

    The catalogue (``wide_columns``, fixed at 50 rows) is read on the driver
    to build one counting expression per column; the wide table is scanned
    once.
    """
    spec = layout.orderBy("position").collect()
    present = set(wide.columns)
    counts = []
    for i, r in enumerate(spec):
        name = r["column_name"]
        if name not in present:
            counts.append(F.lit(0).cast("bigint").alias(f"violations_{i}"))
            continue
        c = F.col(name)
        bad = F.lit(False)
        if r["not_null"]:
            bad = bad | c.isNull()
        kind = (r["sql_type"] or "").upper()
        if kind == "VARCHAR" and r["max_length"] is not None:
            bad = bad | (F.char_length(c.cast("string")) > F.lit(int(r["max_length"])))
        if kind == "NUMERIC" and r["num_precision"] is not None:
            p, s = int(r["num_precision"]), int(r["num_scale"] or 0)
            d = c.cast("decimal(38,10)")
            bad = bad | (F.abs(d) >= F.lit(10 ** (p - s)).cast("decimal(38,10)")) | (d != F.round(d, s))
        counts.append(F.sum(F.coalesce(bad, F.lit(False)).cast("long")).cast("bigint").alias(f"violations_{i}"))
    row = wide.agg(*counts)
    names = [r["column_name"] for r in spec]
    out = _unpivot(row, names, {"violations": []})
    positions = wide.sparkSession.createDataFrame(
        [(r["column_name"], int(r["position"])) for r in spec], "name string, position int"
    )
    return out.join(positions, "name").select(
        F.col("name").alias("column_name"),
        "position",
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
    )


#: Per mart: the report that shows all its revenue, that column, and the wide columns a sale needs to be in it.
MART_REVENUE: dict[str, tuple[str, str, list[str]]] = {
    "products": ("report_products_revenue_by_category", "category_revenue", ["sale_product_id"]),
    "customers": ("report_customers_by_country", "country_total_spent", ["sale_customer_id"]),
    "time": ("report_time_monthly", "total_revenue", []),
    "stores": ("report_stores_by_location", "location_revenue", ["store_name", "store_city"]),
    "suppliers": ("report_suppliers_by_country", "country_revenue", ["sale_product_id", "supplier_name", "supplier_email"]),
    "quality": ("report_quality_rating", "total_revenue", ["sale_product_id"]),
}


def revenue_reconciliation(wide: DataFrame, reports: dict[str, DataFrame]) -> DataFrame:
    """Per mart, the revenue of all sales, what its written report shows, and what it leaves out by design.

    ``unexplained_revenue`` is the rest: anything but 0 was lost or counted twice.
    The sales are read once for all marts, and only one row of sums is joined.
    """
    price, total = F.col("sale_total_price"), lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(32,2)")
    lacks = lambda needed: reduce(or_, [F.col(c).isNull() for c in needed], F.lit(False))
    source = wide.agg(total(price).alias("source_revenue"), *[total(F.when(lacks(needed), price)).alias(f"_{mart}") for mart, (_, _, needed) in MART_REVENUE.items()])
    shown = reduce(DataFrame.unionByName, [reports[name].agg(F.lit(mart).alias("mart"), total(column).alias("report_revenue")) for mart, (name, column, _) in MART_REVENUE.items()])
    unlinked = F.coalesce(*[F.when(F.col("mart") == mart, F.col(f"_{mart}")) for mart in MART_REVENUE])
    return shown.crossJoin(F.broadcast(source)).select(
        "mart",
        "source_revenue",
        "report_revenue",
        unlinked.alias("unlinked_revenue"),
        (F.col("source_revenue") - F.col("report_revenue") - unlinked).cast("decimal(32,2)").alias("unexplained_revenue"),
    )


# ------------------------------------------------------------ reference SQL

RAW_COUNT_SQL = "SELECT count(*) AS rows FROM mock_data"

FACT_NULL_KEYS_SQL = STAR_CTES_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_rows FROM fact_sales"
    for c in FACT_KEY_COLUMNS
)

FACT_KEY_INTEGRITY_SQL = STAR_CTES_SQL + """
SELECT 'store' AS dimension, count(f.store_id) AS linked,
       count(*) FILTER (WHERE (f.store_id IS NOT NULL AND (d.store_id IS NULL
              OR d.store_name IS DISTINCT FROM m.store_name OR d.store_city IS DISTINCT FROM m.store_city))
              OR (f.store_id IS NULL AND m.store_name IS NOT NULL AND m.store_city IS NOT NULL)) AS violations
FROM fact_sales f JOIN mock_data m ON m.id = f.sale_id LEFT JOIN dim_store d ON d.store_id = f.store_id
UNION ALL
SELECT 'supplier', count(f.supplier_id),
       count(*) FILTER (WHERE (f.supplier_id IS NOT NULL AND (d.supplier_id IS NULL
              OR d.supplier_name IS DISTINCT FROM m.supplier_name OR d.supplier_email IS DISTINCT FROM m.supplier_email))
              OR (f.supplier_id IS NULL AND m.supplier_name IS NOT NULL AND m.supplier_email IS NOT NULL))
FROM fact_sales f JOIN mock_data m ON m.id = f.sale_id LEFT JOIN dim_supplier d ON d.supplier_id = f.supplier_id
"""

DIM_KEY_CONFLICTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dimension, count(*) AS keys, count(*) FILTER (WHERE n > 1) AS conflicting_keys "
    f"FROM (SELECT count(*) AS n FROM "
    f"(SELECT DISTINCT {', '.join(spec['wide_key'] + spec['attributes'])} FROM mock_data) t "
    f"GROUP BY {', '.join(spec['wide_key'])}) g"
    for name, spec in DIMENSIONS.items()
)

DUPLICATE_SALE_ROWS_SQL = f"""
SELECT min(id) AS first_id, count(*) AS copies FROM mock_data
GROUP BY {', '.join(SALE_COLUMNS)} HAVING count(*) >= 2
"""

WIDE_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM mock_data"
    for c in WIDE_COLUMNS
)
