"""Star schema from the wide sales table: five dimensions and one fact.

Every builder is a pure ``DataFrame -> DataFrame`` plan.  Dimensions keep one
row per natural key with the attributes of the key's earliest sale (smallest
``id``).  Store and supplier carry a surrogate id: the smallest ``id`` of the
key's rows.  That id is unique (``id`` is), never null, the same for the same
input, and it never changes when later rows with larger ids are appended, so
incremental loads keep every existing id.  It comes out of the same partial
aggregation that builds the dimension, and a re-evaluation yields the very same
ids the fact joined against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_sale_date
from ..operators.survivor import earliest_per_key, first_ids
from ..schema import DIMENSIONS


def dimension(wide: DataFrame, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dimension ``name`` of ``wide``; columns in ``keep`` come from each key's earliest sale as well."""
    spec = DIMENSIONS[name]
    attributes = [*spec["attributes"], *keep]
    if len(spec["wide_key"]) == 1:
        (wide_key,) = spec["wide_key"]
        return earliest_per_key(wide, [wide_key], attributes).withColumnRenamed(wide_key, spec["id"])
    out = earliest_per_key(wide, spec["wide_key"], attributes, first_col=spec["id"])
    return out.select(spec["id"], *spec["wide_key"], *attributes)


def dim_customer(wide: DataFrame) -> DataFrame:
    """One row per ``sale_customer_id`` (null included) as ``customer_id``."""
    return dimension(wide, "customer")


def dim_seller(wide: DataFrame) -> DataFrame:
    """One row per ``sale_seller_id`` (null included) as ``seller_id``."""
    return dimension(wide, "seller")


def dim_product(wide: DataFrame) -> DataFrame:
    """One row per ``sale_product_id`` (null included) as ``product_id``."""
    return dimension(wide, "product")


def dim_store(wide: DataFrame) -> DataFrame:
    """One row per exact (store_name, store_city), nulls included, with store_id."""
    return dimension(wide, "store")


def dim_supplier(wide: DataFrame) -> DataFrame:
    """One row per exact (supplier_name, supplier_email), nulls included, with supplier_id."""
    return dimension(wide, "supplier")


def store_keys(wide: DataFrame) -> DataFrame:
    """``dim_store`` without attributes: all that the fact looks up."""
    return first_ids(wide, DIMENSIONS["store"]["wide_key"], "store_id")


def supplier_keys(wide: DataFrame) -> DataFrame:
    """``dim_supplier`` without attributes: all that the fact looks up."""
    return first_ids(wide, DIMENSIONS["supplier"]["wide_key"], "supplier_id")


def store_history(wide: DataFrame) -> DataFrame:
    """Each attribute set a store (exact name and city, nulls included) was sold under.

    One row per store and distinct (location, state, country, phone, email),
    with the first and last sale id that carried it and its number of sales.
    The dimension keeps only the earliest set; this shows every later change.
    A plain grouping with min/max/count, so it combines partially on each
    task and a hot store shuffles one row per attribute set and task.
    """
    spec = DIMENSIONS["store"]
    return wide.groupBy(*spec["wide_key"], *spec["attributes"]).agg(
        F.min("id").alias("first_sale_id"),
        F.max("id").alias("last_sale_id"),
        F.count(F.lit(1)).alias("sales"),
    )


def fact_with_natural_keys(
    wide: DataFrame, store: DataFrame | None, supplier: DataFrame | None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The fact rows, still carrying each sale's store and supplier natural key and its columns in ``keep``.

    Store and supplier ids are looked up in the given dimensions by exact,
    null-rejecting equality on the natural key, so a sale with a null key part
    gets a null id; without a dimension all its ids are null.  Only keys are
    read from the dimensions; the planner (with adaptive execution) broadcasts
    them when their measured size is under the broadcast threshold and
    sort-merges otherwise, with skew splitting for hot stores.
    """
    out = wide
    for name, dim in (("store", store), ("supplier", supplier)):
        spec = DIMENSIONS[name]
        if dim is None:
            out = out.withColumn(spec["id"], F.lit(None).cast("bigint"))
        else:
            known = dim.select(spec["id"], *[F.col(k).alias(f"_{k}") for k in spec["wide_key"]])
            out = out.join(known, [F.col(k) == F.col(f"_{k}") for k in spec["wide_key"]], "left")
    return out.select(
        F.col("id").cast("bigint").alias("sale_id"),
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_seller_id").alias("seller_id"),
        F.col("sale_product_id").alias("product_id"),
        "store_id",
        "supplier_id",
        "sale_quantity",
        "sale_total_price",
        parse_sale_date("sale_date").alias("sale_date"),
        "store_name",
        "store_city",
        "supplier_name",
        "supplier_email",
        *keep,
    )


FACT_COLUMNS = [
    "sale_id", "customer_id", "seller_id", "product_id", "store_id",
    "supplier_id", "sale_quantity", "sale_total_price", "sale_date",
]


def fact_sales(
    wide: DataFrame, store: DataFrame | None, supplier: DataFrame | None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per wide row with its five keys, amounts and parsed sale date, and its columns in ``keep``."""
    return fact_with_natural_keys(wide, store, supplier, keep).select(*FACT_COLUMNS, *keep)


def build_star(wide: DataFrame, lookups: tuple[str, ...] = ("store", "supplier")) -> dict[str, DataFrame]:
    """All six star tables as lazy plans over one wide table.

    ``lookups`` names the surrogate keys the fact must carry.  A consumer
    that never reads ``store_id`` or ``supplier_id`` (the product, customer
    and calendar marts) leaves them out: the optimiser cannot drop a left
    join by itself, since it does not know the lookup key is unique, so an
    unneeded lookup would cost a scan, an aggregation and a join.  Left-out
    ids are null.
    """
    store = store_keys(wide) if "store" in lookups else None
    supplier = supplier_keys(wide) if "supplier" in lookups else None
    return {
        "dim_customer": dim_customer(wide),
        "dim_seller": dim_seller(wide),
        "dim_product": dim_product(wide),
        "dim_store": dim_store(wide),
        "dim_supplier": dim_supplier(wide),
        "fact_sales": fact_sales(wide, store, supplier),
    }


def _earliest_sql(table: str, key_sql: str, partition: str, cols: list[str]) -> str:
    return (
        f"{table} AS (SELECT {key_sql}, {', '.join(cols)} FROM mock_data "
        f"QUALIFY row_number() OVER (PARTITION BY {partition} ORDER BY id) = 1)"
    )


_D = DIMENSIONS

# The star built from mock_data, as DuckDB common table expressions; the
# survivor of a key is its smallest-id row and the surrogate id is that id.
STAR_CTES_SQL = "WITH " + ",\n".join(
    [
        _earliest_sql("dim_customer", "sale_customer_id AS customer_id", "sale_customer_id", _D["customer"]["attributes"]),
        _earliest_sql("dim_seller", "sale_seller_id AS seller_id", "sale_seller_id", _D["seller"]["attributes"]),
        _earliest_sql("dim_product", "sale_product_id AS product_id", "sale_product_id", _D["product"]["attributes"]),
        _earliest_sql("dim_store", "id AS store_id, store_name, store_city", "store_name, store_city", _D["store"]["attributes"]),
        _earliest_sql("dim_supplier", "id AS supplier_id, supplier_name, supplier_email", "supplier_name, supplier_email", _D["supplier"]["attributes"]),
        """fact_sales AS (
  SELECT m.id AS sale_id, m.sale_customer_id AS customer_id, m.sale_seller_id AS seller_id,
         m.sale_product_id AS product_id, s.store_id, u.supplier_id,
         m.sale_quantity, m.sale_total_price,
         CASE WHEN regexp_full_match(m.sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(m.sale_date, '%m/%d/%Y') AS DATE) END AS sale_date
  FROM mock_data m
  LEFT JOIN dim_store s ON m.store_name = s.store_name AND m.store_city = s.store_city
  LEFT JOIN dim_supplier u ON m.supplier_name = u.supplier_name AND m.supplier_email = u.supplier_email)""",
    ]
) + "\n"

DIM_CUSTOMER_SQL = STAR_CTES_SQL + "SELECT * FROM dim_customer"
DIM_SELLER_SQL = STAR_CTES_SQL + "SELECT * FROM dim_seller"
DIM_PRODUCT_SQL = STAR_CTES_SQL + "SELECT * FROM dim_product"
DIM_STORE_SQL = STAR_CTES_SQL + "SELECT * FROM dim_store"
DIM_SUPPLIER_SQL = STAR_CTES_SQL + "SELECT * FROM dim_supplier"
FACT_SALES_SQL = STAR_CTES_SQL + "SELECT * FROM fact_sales"

# Every attribute set per exact store key with its first and last sale id, as DuckDB SQL.
STORE_HISTORY_SQL = """
SELECT store_name, store_city, store_location, store_state, store_country, store_phone, store_email,
       min(id) AS first_sale_id, max(id) AS last_sale_id, count(*) AS sales
FROM mock_data GROUP BY ALL
"""
