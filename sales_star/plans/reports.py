"""The eighteen report tables, in six marts of three, over the star schema.

Each mart first aggregates the fact to its own key (product, customer, store,
supplier, calendar month) and only then joins the small dimension: the shuffle
carries one partial row per key and task, never the fact itself.  Reports of
one mart share that aggregate; ``build_reports`` persists it once so that the
three reports of a mart read the fact once.

Ties at a top-k cut are broken by the key ascending, so repeated runs give the
same rows.  Every report gets the null fill (empty text, zero numbers) as the
last step, as report stores take no nulls.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.fill import fill_defaults
from ..operators.ids import consecutive_ids
from ..functions.rounding import avg_half_up, duckdb_mean_half_up, mean_half_up
from .star import STAR_CTES_SQL

# ---------------------------------------------------------------- aggregates


def product_sales(star: dict[str, DataFrame]) -> DataFrame:
    """Per sold product: units, revenue and sales count, with its dim_product row."""
    agg = (
        star["fact_sales"]
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("sale_quantity").alias("total_quantity_sold"),
            F.sum("sale_total_price").alias("total_revenue"),
            F.count(F.lit(1)).alias("num_sales"),
        )
    )
    return agg.join(star["dim_product"], "product_id", "inner")


def customer_sales(star: dict[str, DataFrame]) -> DataFrame:
    """Per buying customer: spend, purchases, average check."""
    agg = (
        star["fact_sales"]
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("sale_total_price").alias("total_spent"),
            F.count(F.lit(1)).alias("num_purchases"),
            avg_half_up(F.col("sale_total_price"), 2, "decimal(13,2)").alias("avg_check"),
        )
    )
    return agg.join(star["dim_customer"], "customer_id", "inner")


def store_sales(star: dict[str, DataFrame]) -> DataFrame:
    """Per selling store: revenue, sales, average check."""
    agg = (
        star["fact_sales"]
        .where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.sum("sale_total_price").alias("total_revenue"),
            F.count(F.lit(1)).alias("num_sales"),
            avg_half_up(F.col("sale_total_price"), 2, "decimal(13,2)").alias("avg_check"),
        )
    )
    return agg.join(star["dim_store"], "store_id", "inner")


def supplier_sales(star: dict[str, DataFrame]) -> DataFrame:
    """Per supplier (sales with a product only): revenue, sales and the mean
    list price of the product of each sale.

    The fact is first reduced to (supplier, product) pairs, so the product
    join sees one row per pair instead of one per sale; the per-sale mean is
    rebuilt exactly as sum(price x sales) / sum(sales) over pairs whose
    product has a price.
    """
    pairs = (
        star["fact_sales"]
        .where(F.col("product_id").isNotNull() & F.col("supplier_id").isNotNull())
        .groupBy("supplier_id", "product_id")
        .agg(
            F.sum("sale_total_price").alias("revenue"),
            F.count(F.lit(1)).alias("sales"),
        )
    )
    prices = star["dim_product"].select("product_id", "product_price")
    priced = pairs.join(prices, "product_id", "inner")
    agg = priced.groupBy("supplier_id").agg(
        F.sum("revenue").cast("decimal(22,2)").alias("total_revenue"),
        F.sum("sales").alias("num_sales"),
        mean_half_up(
            F.sum(F.col("product_price") * F.col("sales")),
            F.sum(F.when(F.col("product_price").isNotNull(), F.col("sales")).otherwise(0)),
            2,
            "decimal(11,2)",
        ).alias("avg_product_price"),
    )
    return agg.join(star["dim_supplier"], "supplier_id", "inner")


def monthly_sales(star: dict[str, DataFrame]) -> DataFrame:
    """Per (year, month) of the sale date, null date as one null group: sums
    and counts from which the monthly, quarterly and average reports derive."""
    fact = star["fact_sales"]
    return fact.groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    ).agg(
        F.sum("sale_total_price").alias("total_revenue"),
        F.count(F.lit(1)).alias("num_orders"),
        F.sum("sale_quantity").alias("total_items_sold"),
        F.count("sale_total_price").alias("priced_orders"),
        F.count("sale_quantity").alias("counted_orders"),
    )


def seller_sales(star: dict[str, DataFrame]) -> DataFrame:
    """Per selling clerk: revenue, sales, average check and customers served, with its dim_seller row."""
    agg = (
        star["fact_sales"]
        .where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.sum("sale_total_price").alias("total_revenue"),
            F.count(F.lit(1)).alias("num_sales"),
            avg_half_up(F.col("sale_total_price"), 2, "decimal(13,2)").alias("avg_check"),
            F.count_distinct("customer_id").alias("num_customers"),
        )
    )
    return agg.join(star["dim_seller"], "seller_id", "inner")


# ---------------------------------------------------------------- reports


def _top(df: DataFrame, measure: str, key: str, n: int) -> DataFrame:
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(n)


def products_top10(ps: DataFrame) -> DataFrame:
    return fill_defaults(
        _top(ps, "total_quantity_sold", "product_id", 10).select(
            "product_id", "product_name", "product_category",
            "total_quantity_sold", "total_revenue", "num_sales",
        )
    )


def products_revenue_by_category(ps: DataFrame) -> DataFrame:
    out = ps.groupBy("product_category").agg(
        F.sum("total_revenue").alias("category_revenue"),
        F.sum("total_quantity_sold").alias("category_quantity"),
        F.count("product_id").alias("num_products"),
    )
    return fill_defaults(out)


def products_avg_rating(ps: DataFrame) -> DataFrame:
    out = ps.select(
        "product_id", "product_name", "product_category", "product_rating",
        "product_reviews", "total_quantity_sold", "total_revenue",
    )
    return fill_defaults(out)


def customers_top10(cs: DataFrame) -> DataFrame:
    return fill_defaults(
        _top(cs, "total_spent", "customer_id", 10).select(
            "customer_id", "customer_first_name", "customer_last_name",
            "customer_email", "total_spent", "num_purchases", "avg_check",
        )
    )


def customers_by_country(cs: DataFrame) -> DataFrame:
    out = cs.groupBy("customer_country").agg(
        F.count("customer_id").alias("num_customers"),
        F.sum("total_spent").alias("country_total_spent"),
        avg_half_up(F.col("avg_check"), 2, "decimal(14,2)").alias("country_avg_check"),
    )
    return fill_defaults(out)


def customers_avg_check(cs: DataFrame) -> DataFrame:
    out = cs.select(
        "customer_id", "customer_first_name", "customer_last_name",
        "avg_check", "num_purchases", "total_spent",
    )
    return fill_defaults(out)


def time_monthly(ms: DataFrame) -> DataFrame:
    out = ms.select("year", "month", "total_revenue", "num_orders", "total_items_sold")
    return fill_defaults(out)


def time_quarterly(ms: DataFrame) -> DataFrame:
    out = ms.groupBy("year", F.ceil(F.col("month") / 3).cast("int").alias("quarter")).agg(
        F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
        F.sum("num_orders").alias("num_orders"),
        F.sum("total_items_sold").alias("total_items_sold"),
    )
    return fill_defaults(out)


def time_avg_order(ms: DataFrame) -> DataFrame:
    out = ms.select(
        "year",
        "month",
        mean_half_up(F.col("total_revenue"), F.col("priced_orders"), 2, "decimal(13,2)").alias("avg_order_size"),
        mean_half_up(F.col("total_items_sold"), F.col("counted_orders"), 2, "double").alias("avg_items_per_order"),
    )
    return fill_defaults(out)


def stores_top5(ss: DataFrame) -> DataFrame:
    return fill_defaults(
        _top(ss, "total_revenue", "store_id", 5).select(
            "store_id", "store_name", "store_city", "store_country",
            "total_revenue", "num_sales", "avg_check",
        )
    )


def stores_by_location(ss: DataFrame) -> DataFrame:
    out = ss.groupBy("store_country", "store_city").agg(
        F.count("store_id").alias("num_stores"),
        F.sum("total_revenue").alias("location_revenue"),
        avg_half_up(F.col("avg_check"), 2, "decimal(14,2)").alias("location_avg_check"),
    )
    return fill_defaults(out)


def stores_avg_check(ss: DataFrame) -> DataFrame:
    out = ss.select("store_id", "store_name", "store_city", "avg_check", "total_revenue", "num_sales")
    return fill_defaults(out)


def suppliers_top5(us: DataFrame) -> DataFrame:
    return fill_defaults(
        _top(us, "total_revenue", "supplier_id", 5).select(
            "supplier_id", "supplier_name", "supplier_country", "total_revenue", "num_sales",
        )
    )


def suppliers_avg_price(us: DataFrame) -> DataFrame:
    out = us.select("supplier_id", "supplier_name", "avg_product_price", "num_sales", "total_revenue")
    return fill_defaults(out)


def suppliers_by_country(us: DataFrame) -> DataFrame:
    out = us.groupBy("supplier_country").agg(
        F.count("supplier_id").alias("num_suppliers"),
        F.sum("total_revenue").alias("country_revenue"),
        avg_half_up(F.col("avg_product_price"), 2, "decimal(12,2)").alias("country_avg_price"),
    )
    return fill_defaults(out)


def quality_rating(ps: DataFrame) -> DataFrame:
    out = ps.select(
        "product_id", "product_name", "product_category", "product_brand",
        "product_rating", "total_revenue",
    )
    return fill_defaults(out)


def quality_rating_vs_sales(ps: DataFrame) -> DataFrame:
    out = ps.select("product_id", "product_name", "product_rating", "total_quantity_sold", "total_revenue")
    return fill_defaults(out)


def quality_most_reviews(ps: DataFrame) -> DataFrame:
    out = ps.select(
        "product_id", "product_name", "product_category", "product_reviews",
        "product_rating", "total_revenue",
    )
    return fill_defaults(out)


def sellers(ss: DataFrame) -> DataFrame:
    """Every seller with its sales; a report of its own, outside the six marts."""
    return fill_defaults(
        ss.select(
            "seller_id", "seller_first_name", "seller_last_name", "seller_country",
            "total_revenue", "num_sales", "avg_check", "num_customers",
        )
    )


# Report name -> (shared aggregate, builder).
REPORTS: dict[str, tuple] = {
    "report_products_top10": (product_sales, products_top10),
    "report_products_revenue_by_category": (product_sales, products_revenue_by_category),
    "report_products_avg_rating": (product_sales, products_avg_rating),
    "report_customers_top10": (customer_sales, customers_top10),
    "report_customers_by_country": (customer_sales, customers_by_country),
    "report_customers_avg_check": (customer_sales, customers_avg_check),
    "report_time_monthly": (monthly_sales, time_monthly),
    "report_time_quarterly": (monthly_sales, time_quarterly),
    "report_time_avg_order": (monthly_sales, time_avg_order),
    "report_stores_top5": (store_sales, stores_top5),
    "report_stores_by_location": (store_sales, stores_by_location),
    "report_stores_avg_check": (store_sales, stores_avg_check),
    "report_suppliers_top5": (supplier_sales, suppliers_top5),
    "report_suppliers_avg_price": (supplier_sales, suppliers_avg_price),
    "report_suppliers_by_country": (supplier_sales, suppliers_by_country),
    "report_quality_rating": (product_sales, quality_rating),
    "report_quality_rating_vs_sales": (product_sales, quality_rating_vs_sales),
    "report_quality_most_reviews": (product_sales, quality_most_reviews),
}


# Surrogate lookups each mart aggregate reads from the fact.
LOOKUPS: dict = {
    product_sales: (),
    customer_sales: (),
    monthly_sales: (),
    store_sales: ("store",),
    supplier_sales: ("supplier",),
}


def lookups_for(name: str) -> tuple[str, ...]:
    """The fact's surrogate lookups report ``name`` needs."""
    return LOOKUPS[REPORTS[name][0]]


# Display order of each report: measure descending (nulls last) or by period,
# with the key as tie-break.  Top-k reports are already cut in this order.
DISPLAY_ORDER: dict[str, list[tuple[str, bool]]] = {
    "report_products_top10": [("total_quantity_sold", True), ("product_id", False)],
    "report_products_revenue_by_category": [("category_revenue", True), ("product_category", False)],
    "report_products_avg_rating": [("product_rating", True), ("product_id", False)],
    "report_customers_top10": [("total_spent", True), ("customer_id", False)],
    "report_customers_by_country": [("country_total_spent", True), ("customer_country", False)],
    "report_customers_avg_check": [("avg_check", True), ("customer_id", False)],
    "report_time_monthly": [("year", False), ("month", False)],
    "report_time_quarterly": [("year", False), ("quarter", False)],
    "report_time_avg_order": [("year", False), ("month", False)],
    "report_stores_top5": [("total_revenue", True), ("store_id", False)],
    "report_stores_by_location": [("location_revenue", True), ("store_country", False), ("store_city", False)],
    "report_stores_avg_check": [("avg_check", True), ("store_id", False)],
    "report_suppliers_top5": [("total_revenue", True), ("supplier_id", False)],
    "report_suppliers_avg_price": [("avg_product_price", True), ("supplier_id", False)],
    "report_suppliers_by_country": [("country_revenue", True), ("supplier_country", False)],
    "report_quality_rating": [("product_rating", True), ("product_id", False)],
    "report_quality_rating_vs_sales": [("total_quantity_sold", True), ("product_id", False)],
    "report_quality_most_reviews": [("product_reviews", True), ("product_id", False)],
}


def display_order_columns(name: str) -> list[Column]:
    """Sort expressions of report ``name``'s display order."""
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc() for c, desc in DISPLAY_ORDER[name]]


def in_display_order(df: DataFrame, name: str) -> DataFrame:
    """``df`` sorted the way report ``name`` is shown."""
    return df.orderBy(*display_order_columns(name))


def with_display_rank(df: DataFrame, name: str) -> DataFrame:
    """Report ``name`` with ``display_rank`` = 1, 2, ... in its display order.

    A stored table keeps no row order, so the order travels as data: readers
    sort by ``display_rank``.  The ranks come from range partitioning, not a
    single-task window, and each partition is written sorted, so the files
    themselves also hold the rows in display order.
    """
    return consecutive_ids(df, display_order_columns(name), 0, "display_rank")


def _precedes(a: str, b: str, name: str) -> Column:
    """Whether row ``a`` strictly comes before row ``b`` in ``name``'s display order.

    Columns of the two rows carry the prefixes ``a`` and ``b``; ascending
    columns put nulls first, descending ones put nulls last, as the sort does.
    """
    before = F.lit(False)
    for c, desc in reversed(DISPLAY_ORDER[name]):
        x, y = F.col(f"{a}{c}"), F.col(f"{b}{c}")
        if desc:
            strictly = (x.isNotNull() & y.isNull()) | F.coalesce(x > y, F.lit(False))
        else:
            strictly = (x.isNull() & y.isNotNull()) | F.coalesce(x < y, F.lit(False))
        before = strictly | (x.eqNullSafe(y) & before)
    return before


def display_order_breaks(ranked: DataFrame, name: str) -> DataFrame:
    """Neighbouring ranks (r, r + 1) whose rows are not in display order.

    Each row is joined with the row ranked just after it, an equi-join on
    the rank that shuffles like any other join, so the check needs no
    single task.  An empty result means the stored order is right.
    """
    cols = [c for c, _ in DISPLAY_ORDER[name]]
    prev = ranked.select(F.col("display_rank").alias("rank"), *[F.col(c).alias(f"p_{c}") for c in cols])
    nxt = ranked.select((F.col("display_rank") - 1).alias("rank"), *[F.col(c).alias(f"n_{c}") for c in cols])
    return prev.join(nxt, "rank").where(~_precedes("p_", "n_", name))


def report(star: dict[str, DataFrame], name: str) -> DataFrame:
    """One report as an independent plan over the star tables, in display order."""
    shared, build = REPORTS[name]
    return in_display_order(build(shared(star)), name)


def build_reports(star: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """All eighteen reports with the five mart aggregates persisted once.

    These are the rows to store; a table keeps no row order, so they are
    not sorted (``in_display_order`` sorts one for display).

    Returns the reports and the persisted aggregates; the caller unpersists
    them after the writes.  The aggregates hold one row per product,
    customer, store, supplier or month, so they are far smaller than the fact.
    """
    shared: dict = {}
    for fn, _ in REPORTS.values():
        if fn not in shared:
            shared[fn] = fn(star).persist(StorageLevel.MEMORY_AND_DISK)
    reports = {name: build(shared[fn]) for name, (fn, build) in REPORTS.items()}
    return reports, list(shared.values())


# ------------------------------------------------------------ reference SQL

_S = STAR_CTES_SQL
_HALF_UP_CHECK = duckdb_mean_half_up("sum(sale_total_price)", "count(sale_total_price)", 2, "DECIMAL(13,2)")

_PRODUCT_SALES_CTE = """, product_sales AS (
  SELECT a.*, p.* EXCLUDE (product_id) FROM (
    SELECT product_id, CAST(sum(sale_quantity) AS BIGINT) AS total_quantity_sold,
           CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_revenue, count(*) AS num_sales
    FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id) a
  JOIN dim_product p USING (product_id))
"""

_CUSTOMER_SALES_CTE = f""", customer_sales AS (
  SELECT a.*, c.* EXCLUDE (customer_id) FROM (
    SELECT customer_id, CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_spent,
           count(*) AS num_purchases, {_HALF_UP_CHECK} AS avg_check
    FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id) a
  JOIN dim_customer c USING (customer_id))
"""

_STORE_SALES_CTE = f""", store_sales AS (
  SELECT a.*, s.* EXCLUDE (store_id) FROM (
    SELECT store_id, CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_revenue,
           count(*) AS num_sales, {_HALF_UP_CHECK} AS avg_check
    FROM fact_sales WHERE store_id IS NOT NULL GROUP BY store_id) a
  JOIN dim_store s USING (store_id))
"""

_SUPPLIER_SALES_CTE = f""", supplier_sales AS (
  SELECT a.*, u.* EXCLUDE (supplier_id) FROM (
    SELECT f.supplier_id, CAST(sum(f.sale_total_price) AS DECIMAL(22,2)) AS total_revenue,
           count(*) AS num_sales,
           {duckdb_mean_half_up("sum(p.product_price)", "count(p.product_price)", 2, "DECIMAL(11,2)")} AS avg_product_price
    FROM fact_sales f JOIN dim_product p USING (product_id)
    WHERE f.supplier_id IS NOT NULL GROUP BY f.supplier_id) a
  JOIN dim_supplier u USING (supplier_id))
"""

_MONTHLY_CTE = """, monthly AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
         CAST(quarter(sale_date) AS INTEGER) AS quarter, sale_total_price, sale_quantity
  FROM fact_sales)
"""

REPORT_PRODUCTS_TOP10_SQL = _S + _PRODUCT_SALES_CTE + """
SELECT product_id, coalesce(product_name, '') AS product_name, coalesce(product_category, '') AS product_category,
       coalesce(total_quantity_sold, 0) AS total_quantity_sold, coalesce(total_revenue, 0) AS total_revenue, num_sales
FROM product_sales ORDER BY product_sales.total_quantity_sold DESC NULLS LAST, product_id LIMIT 10
"""

REPORT_PRODUCTS_REVENUE_BY_CATEGORY_SQL = _S + _PRODUCT_SALES_CTE + """
SELECT coalesce(product_category, '') AS product_category,
       coalesce(CAST(sum(total_revenue) AS DECIMAL(32,2)), 0) AS category_revenue,
       coalesce(CAST(sum(total_quantity_sold) AS BIGINT), 0) AS category_quantity,
       count(product_id) AS num_products
FROM product_sales GROUP BY product_sales.product_category
"""

REPORT_PRODUCTS_AVG_RATING_SQL = _S + _PRODUCT_SALES_CTE + """
SELECT product_id, coalesce(product_name, '') AS product_name, coalesce(product_category, '') AS product_category,
       coalesce(product_rating, 0) AS product_rating, coalesce(product_reviews, 0) AS product_reviews,
       coalesce(total_quantity_sold, 0) AS total_quantity_sold, coalesce(total_revenue, 0) AS total_revenue
FROM product_sales
"""

REPORT_CUSTOMERS_TOP10_SQL = _S + _CUSTOMER_SALES_CTE + """
SELECT customer_id, coalesce(customer_first_name, '') AS customer_first_name,
       coalesce(customer_last_name, '') AS customer_last_name, coalesce(customer_email, '') AS customer_email,
       coalesce(total_spent, 0) AS total_spent, num_purchases, coalesce(avg_check, 0) AS avg_check
FROM customer_sales ORDER BY customer_sales.total_spent DESC NULLS LAST, customer_id LIMIT 10
"""

REPORT_CUSTOMERS_BY_COUNTRY_SQL = _S + _CUSTOMER_SALES_CTE + f"""
SELECT coalesce(customer_country, '') AS customer_country, count(customer_id) AS num_customers,
       coalesce(CAST(sum(total_spent) AS DECIMAL(32,2)), 0) AS country_total_spent,
       coalesce({duckdb_mean_half_up("sum(avg_check)", "count(avg_check)", 2, "DECIMAL(14,2)")}, 0) AS country_avg_check
FROM customer_sales GROUP BY customer_sales.customer_country
"""

REPORT_CUSTOMERS_AVG_CHECK_SQL = _S + _CUSTOMER_SALES_CTE + """
SELECT customer_id, coalesce(customer_first_name, '') AS customer_first_name,
       coalesce(customer_last_name, '') AS customer_last_name, coalesce(avg_check, 0) AS avg_check,
       num_purchases, coalesce(total_spent, 0) AS total_spent
FROM customer_sales
"""

REPORT_TIME_MONTHLY_SQL = _S + _MONTHLY_CTE + """
SELECT coalesce(year, 0) AS year, coalesce(month, 0) AS month,
       coalesce(CAST(sum(sale_total_price) AS DECIMAL(22,2)), 0) AS total_revenue,
       count(*) AS num_orders, coalesce(CAST(sum(sale_quantity) AS BIGINT), 0) AS total_items_sold
FROM monthly GROUP BY monthly.year, monthly.month
"""

REPORT_TIME_QUARTERLY_SQL = _S + _MONTHLY_CTE + """
SELECT coalesce(year, 0) AS year, coalesce(quarter, 0) AS quarter,
       coalesce(CAST(sum(sale_total_price) AS DECIMAL(22,2)), 0) AS total_revenue,
       count(*) AS num_orders, coalesce(CAST(sum(sale_quantity) AS BIGINT), 0) AS total_items_sold
FROM monthly GROUP BY monthly.year, monthly.quarter
"""

REPORT_TIME_AVG_ORDER_SQL = _S + _MONTHLY_CTE + f"""
SELECT coalesce(year, 0) AS year, coalesce(month, 0) AS month,
       coalesce({_HALF_UP_CHECK}, 0) AS avg_order_size,
       coalesce({duckdb_mean_half_up("sum(sale_quantity)", "count(sale_quantity)", 2, "DOUBLE")}, 0) AS avg_items_per_order
FROM monthly GROUP BY monthly.year, monthly.month
"""

REPORT_STORES_TOP5_SQL = _S + _STORE_SALES_CTE + """
SELECT store_id, coalesce(store_name, '') AS store_name, coalesce(store_city, '') AS store_city,
       coalesce(store_country, '') AS store_country, coalesce(total_revenue, 0) AS total_revenue,
       num_sales, coalesce(avg_check, 0) AS avg_check
FROM store_sales ORDER BY store_sales.total_revenue DESC NULLS LAST, store_id LIMIT 5
"""

REPORT_STORES_BY_LOCATION_SQL = _S + _STORE_SALES_CTE + f"""
SELECT coalesce(store_country, '') AS store_country, coalesce(store_city, '') AS store_city,
       count(store_id) AS num_stores,
       coalesce(CAST(sum(total_revenue) AS DECIMAL(32,2)), 0) AS location_revenue,
       coalesce({duckdb_mean_half_up("sum(avg_check)", "count(avg_check)", 2, "DECIMAL(14,2)")}, 0) AS location_avg_check
FROM store_sales GROUP BY store_sales.store_country, store_sales.store_city
"""

REPORT_STORES_AVG_CHECK_SQL = _S + _STORE_SALES_CTE + """
SELECT store_id, coalesce(store_name, '') AS store_name, coalesce(store_city, '') AS store_city,
       coalesce(avg_check, 0) AS avg_check, coalesce(total_revenue, 0) AS total_revenue, num_sales
FROM store_sales
"""

REPORT_SUPPLIERS_TOP5_SQL = _S + _SUPPLIER_SALES_CTE + """
SELECT supplier_id, coalesce(supplier_name, '') AS supplier_name, coalesce(supplier_country, '') AS supplier_country,
       coalesce(total_revenue, 0) AS total_revenue, num_sales
FROM supplier_sales ORDER BY supplier_sales.total_revenue DESC NULLS LAST, supplier_id LIMIT 5
"""

REPORT_SUPPLIERS_AVG_PRICE_SQL = _S + _SUPPLIER_SALES_CTE + """
SELECT supplier_id, coalesce(supplier_name, '') AS supplier_name, coalesce(avg_product_price, 0) AS avg_product_price,
       num_sales, coalesce(total_revenue, 0) AS total_revenue
FROM supplier_sales
"""

REPORT_SUPPLIERS_BY_COUNTRY_SQL = _S + _SUPPLIER_SALES_CTE + f"""
SELECT coalesce(supplier_country, '') AS supplier_country, count(supplier_id) AS num_suppliers,
       coalesce(CAST(sum(total_revenue) AS DECIMAL(32,2)), 0) AS country_revenue,
       coalesce({duckdb_mean_half_up("sum(avg_product_price)", "count(avg_product_price)", 2, "DECIMAL(12,2)")}, 0) AS country_avg_price
FROM supplier_sales GROUP BY supplier_sales.supplier_country
"""

REPORT_QUALITY_RATING_SQL = _S + _PRODUCT_SALES_CTE + """
SELECT product_id, coalesce(product_name, '') AS product_name, coalesce(product_category, '') AS product_category,
       coalesce(product_brand, '') AS product_brand, coalesce(product_rating, 0) AS product_rating,
       coalesce(total_revenue, 0) AS total_revenue
FROM product_sales
"""

REPORT_QUALITY_RATING_VS_SALES_SQL = _S + _PRODUCT_SALES_CTE + """
SELECT product_id, coalesce(product_name, '') AS product_name, coalesce(product_rating, 0) AS product_rating,
       coalesce(total_quantity_sold, 0) AS total_quantity_sold, coalesce(total_revenue, 0) AS total_revenue
FROM product_sales
"""

REPORT_QUALITY_MOST_REVIEWS_SQL = _S + _PRODUCT_SALES_CTE + """
SELECT product_id, coalesce(product_name, '') AS product_name, coalesce(product_category, '') AS product_category,
       coalesce(product_reviews, 0) AS product_reviews, coalesce(product_rating, 0) AS product_rating,
       coalesce(total_revenue, 0) AS total_revenue
FROM product_sales
"""

REPORT_SELLERS_SQL = _S + f"""
, seller_sales AS (
  SELECT seller_id, CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_revenue, count(*) AS num_sales,
         {_HALF_UP_CHECK} AS avg_check, count(DISTINCT customer_id) AS num_customers
  FROM fact_sales WHERE seller_id IS NOT NULL GROUP BY seller_id)
SELECT seller_id, coalesce(seller_first_name, '') AS seller_first_name, coalesce(seller_last_name, '') AS seller_last_name,
       coalesce(seller_country, '') AS seller_country, coalesce(total_revenue, 0) AS total_revenue, num_sales,
       coalesce(avg_check, 0) AS avg_check, num_customers
FROM seller_sales JOIN dim_seller USING (seller_id)
"""
