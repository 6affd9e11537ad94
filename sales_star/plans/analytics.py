"""Further sales analytics over the star: trends, spans, rankings, sketches.

Each query aggregates the fact to its grouping key before joining any
dimension (the join then sees one row per key, not per sale), and rankings
are computed in two steps so that no single country or month has to be
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .reports import product_sales
from .star import STAR_CTES_SQL

# Calendar period of a sale; a sale without a valid date falls into year 0, month 0.
def _year():
    return F.coalesce(F.year("sale_date"), F.lit(0)).alias("year")


def _month():
    return F.coalesce(F.month("sale_date"), F.lit(0)).alias("month")


def store_monthly_revenue(star: dict[str, DataFrame]) -> DataFrame:
    """Revenue, sales and units per store and calendar month."""
    agg = (
        star["fact_sales"]
        .where(F.col("store_id").isNotNull())
        .groupBy("store_id", _year(), _month())
        .agg(
            F.sum("sale_total_price").alias("total_revenue"),
            F.count(F.lit(1)).alias("num_sales"),
            F.sum("sale_quantity").alias("total_items_sold"),
        )
    )
    names = star["dim_store"].select("store_id", "store_name", "store_city")
    return agg.join(names, "store_id", "inner").select(
        "store_id", "store_name", "store_city", "year", "month",
        "total_revenue", "num_sales", "total_items_sold",
    )


def category_monthly_revenue(star: dict[str, DataFrame]) -> DataFrame:
    """Revenue, units and sales per product category and calendar month.

    Sales are first summed per (product, month); only those partial rows meet
    the product dimension, and are then rolled up to the category.
    """
    per_product = (
        star["fact_sales"]
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id", _year(), _month())
        .agg(
            F.sum("sale_total_price").alias("revenue"),
            F.sum("sale_quantity").alias("units"),
            F.count(F.lit(1)).alias("sales"),
        )
    )
    cats = star["dim_product"].select("product_id", "product_category")
    return (
        per_product.join(cats, "product_id", "inner")
        .groupBy("product_category", "year", "month")
        .agg(
            F.sum("revenue").cast("decimal(22,2)").alias("category_revenue"),
            F.sum("units").alias("category_quantity"),
            F.sum("sales").alias("num_sales"),
        )
    )


def monthly_distinct_counts(star: dict[str, DataFrame]) -> DataFrame:
    """Exact distinct customers, products and stores with sales per month."""
    return (
        star["fact_sales"]
        .groupBy(_year(), _month())
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("product_id").alias("products"),
            F.count_distinct("store_id").alias("stores"),
            F.count(F.lit(1)).alias("num_sales"),
        )
    )


def approx_customers_by_month(star: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per month (HyperLogLog++).

    Sketches merge across tasks in fixed memory, whatever the month's size; at
    ``rsd`` 0.01 the standard error is about 1 %.
    """
    return (
        star["fact_sales"]
        .groupBy(_year(), _month())
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
    )


def approx_sale_amount_quantiles(star: dict[str, DataFrame], accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of the amount per sale line, per month.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with
    ``accuracy`` 1000 the rank error is at most 0.1 % of the month's values.
    """
    return (
        star["fact_sales"]
        .groupBy(_year(), _month())
        .agg(
            F.percentile_approx("sale_total_price", [0.5, 0.9], accuracy).alias("_q"),
            F.count("sale_total_price").alias("num_values"),
        )
        .select(
            "year",
            "month",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            "num_values",
        )
    )


def heavy_products(star: dict[str, DataFrame], share: float = 0.01) -> DataFrame:
    """Products whose units sold are at least ``share`` of all units.

    Units per product are summed with map-side combining (one partial row per
    product and task), so the result is exact at the cost of an ordinary
    aggregation; the grand total is a one-row aggregate joined to every row.
    """
    per_product = (
        star["fact_sales"]
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("sale_quantity").alias("est_quantity"))
    )
    total = per_product.agg(F.sum("est_quantity").alias("_total"))
    return (
        per_product.crossJoin(F.broadcast(total))
        .where(F.col("est_quantity").cast("decimal(38,6)") >= F.col("_total").cast("decimal(38,6)") * F.lit(share))
        .select("product_id", F.col("est_quantity").cast("bigint").alias("est_quantity"))
    )


def stores_top5_per_country(star: dict[str, DataFrame], n: int = 5, buckets: int = 32) -> DataFrame:
    """The ``n`` highest-revenue stores within each store country.

    Ranking runs in two steps: first within (country, store bucket), keeping
    the top ``n`` of each bucket, then within the country over at most
    ``buckets * n`` candidates.  A country that holds most stores is thus
    spread over ``buckets`` tasks instead of one; the result equals a direct
    ranking because every country's top ``n`` is among the bucket winners.
    """
    totals = (
        star["fact_sales"]
        .where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.sum("sale_total_price").alias("total_revenue"), F.count(F.lit(1)).alias("num_sales"))
        .join(star["dim_store"].select("store_id", "store_name", "store_city", "store_country"), "store_id")
    )
    order = [F.col("total_revenue").desc_nulls_last(), F.col("store_id").asc()]
    bucket = F.pmod(F.xxhash64("store_id"), F.lit(buckets))
    first = totals.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("store_country", "_b").orderBy(*order))
    ).where(F.col("_r") <= n)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("store_country").orderBy(*order)))
    return ranked.where(F.col("rank") <= n).select(
        "store_country", F.col("rank").cast("int").alias("rank"), "store_id", "store_name",
        "store_city", "total_revenue", "num_sales",
    )


def customer_purchase_span(star: dict[str, DataFrame]) -> DataFrame:
    """First and last purchase day, active months, purchases and spend per customer."""
    f = star["fact_sales"].where(F.col("customer_id").isNotNull())
    return f.groupBy("customer_id").agg(
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        F.count_distinct(F.date_trunc("month", "sale_date")).alias("active_months"),
        F.count(F.lit(1)).alias("num_purchases"),
        F.sum("sale_total_price").alias("total_spent"),
    )


def cohort_retention(star: dict[str, DataFrame]) -> DataFrame:
    """Customers by the month of their first purchase: how many buy in each later month, and for how much.

    Sales are first reduced to one row per customer and month, so a customer with very
    many sales weighs no more than another in the two joins and groupings that follow.
    ``month_number`` is 0 for the first month, in which every customer is active.
    """
    f = star["fact_sales"].where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    months = f.groupBy("customer_id", F.trunc("sale_date", "month").alias("month")).agg(F.sum("sale_total_price").alias("spent"))
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_start"))
    per_month = months.join(cohorts, "customer_id").groupBy("cohort_start", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("spent").cast("decimal(22,2)").alias("revenue")
    )
    # All customers of a cohort buy in its first month.
    sizes = per_month.where("month = cohort_start").select("cohort_start", F.col("active_customers").alias("cohort_size"))
    return per_month.join(sizes, "cohort_start").select(
        "cohort_start",
        F.months_between("month", "cohort_start").cast("int").alias("month_number"),
        "active_customers",
        "cohort_size",
        "revenue",
    )


def rating_sales_correlation(star: dict[str, DataFrame]) -> DataFrame:
    """Pearson correlation of product rating with units sold and with revenue."""
    ps = product_sales(star)
    rating = F.col("product_rating").cast("double")

    def corr(other: str):
        """Null when either side does not vary over the products that have both."""
        value = F.col(other).cast("double")
        spread = F.stddev_pop(F.when(value.isNotNull(), rating)) * F.stddev_pop(F.when(rating.isNotNull(), value))
        return F.try_divide(F.covar_pop(rating, value), spread)

    return ps.agg(
        corr("total_quantity_sold").alias("corr_rating_quantity"),
        corr("total_revenue").alias("corr_rating_revenue"),
    )


def rating_best_worst(star: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """The ``n`` best and ``n`` worst rated sold products, with revenue."""
    ps = product_sales(star).where(F.col("product_rating").isNotNull())
    cols = ["product_id", "product_name", "product_rating", "total_revenue"]
    best = ps.orderBy(F.col("product_rating").desc(), "product_id").limit(n).select(F.lit("best").alias("side"), *cols)
    worst = ps.orderBy(F.col("product_rating").asc(), "product_id").limit(n).select(F.lit("worst").alias("side"), *cols)
    return best.unionByName(worst)


def quarter_change(star: dict[str, DataFrame]) -> DataFrame:
    """Quarterly revenue beside the calendar quarter before it, and the change.

    The previous quarter is found by joining each quarter to its calendar
    predecessor (year * 4 + quarter - 1), not by row order, so a quarter with
    no sales before it gets a null.
    """
    q = (
        star["fact_sales"]
        .where(F.col("sale_date").isNotNull())
        .groupBy(F.year("sale_date").alias("year"), F.quarter("sale_date").alias("quarter"))
        .agg(F.sum("sale_total_price").alias("total_revenue"))
        .withColumn("_idx", F.col("year") * 4 + F.col("quarter") - 1)
    )
    prev = q.select((F.col("_idx") + 1).alias("_idx"), F.col("total_revenue").alias("prev_revenue"))
    return q.join(prev, "_idx", "left").select(
        "year",
        "quarter",
        "total_revenue",
        "prev_revenue",
        (F.col("total_revenue") - F.col("prev_revenue")).cast("decimal(23,2)").alias("revenue_change"),
    )


# ------------------------------------------------------------ reference SQL

_FACT_PERIOD = """, fp AS (
  SELECT *, coalesce(CAST(year(sale_date) AS INTEGER), 0) AS year,
         coalesce(CAST(month(sale_date) AS INTEGER), 0) AS month FROM fact_sales)
"""

STORE_MONTHLY_REVENUE_SQL = STAR_CTES_SQL + _FACT_PERIOD + """
SELECT f.store_id, s.store_name, s.store_city, f.year, f.month,
       CAST(sum(f.sale_total_price) AS DECIMAL(22,2)) AS total_revenue, count(*) AS num_sales,
       CAST(sum(f.sale_quantity) AS BIGINT) AS total_items_sold
FROM fp f JOIN dim_store s USING (store_id)
GROUP BY f.store_id, s.store_name, s.store_city, f.year, f.month
"""

CATEGORY_MONTHLY_REVENUE_SQL = STAR_CTES_SQL + _FACT_PERIOD + """
SELECT p.product_category, f.year, f.month,
       CAST(sum(f.sale_total_price) AS DECIMAL(22,2)) AS category_revenue,
       CAST(sum(f.sale_quantity) AS BIGINT) AS category_quantity, count(*) AS num_sales
FROM fp f JOIN dim_product p USING (product_id)
GROUP BY p.product_category, f.year, f.month
"""

MONTHLY_DISTINCT_COUNTS_SQL = STAR_CTES_SQL + _FACT_PERIOD + """
SELECT year, month, count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
       count(DISTINCT store_id) AS stores, count(*) AS num_sales
FROM fp GROUP BY year, month
"""

HEAVY_PRODUCTS_SQL = STAR_CTES_SQL + """
, pq AS (SELECT product_id, sum(sale_quantity) AS q FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT product_id, CAST(q AS BIGINT) AS est_quantity FROM pq
WHERE q * 100 >= (SELECT sum(q) FROM pq)
"""

STORES_TOP5_PER_COUNTRY_SQL = STAR_CTES_SQL + """
, t AS (
  SELECT f.store_id, s.store_name, s.store_city, s.store_country,
         CAST(sum(f.sale_total_price) AS DECIMAL(22,2)) AS total_revenue, count(*) AS num_sales
  FROM fact_sales f JOIN dim_store s USING (store_id) GROUP BY ALL)
SELECT store_country, CAST(rank AS INTEGER) AS rank, store_id, store_name, store_city, total_revenue, num_sales
FROM (SELECT *, row_number() OVER (PARTITION BY store_country ORDER BY total_revenue DESC NULLS LAST, store_id) AS rank FROM t)
WHERE rank <= 5
"""

CUSTOMER_PURCHASE_SPAN_SQL = STAR_CTES_SQL + """
SELECT customer_id, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       count(DISTINCT date_trunc('month', sale_date)) AS active_months, count(*) AS num_purchases,
       CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_spent
FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

# Active customers and revenue per cohort of first purchase month and later month, as DuckDB SQL.
COHORT_RETENTION_SQL = STAR_CTES_SQL + """
, f AS (SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, sale_total_price,
               min(CAST(date_trunc('month', sale_date) AS DATE)) OVER (PARTITION BY customer_id) AS cohort_start
        FROM fact_sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
s AS (SELECT cohort_start, count(DISTINCT customer_id) AS cohort_size FROM f GROUP BY cohort_start)
SELECT cohort_start, CAST(date_diff('month', cohort_start, month) AS INTEGER) AS month_number,
       count(DISTINCT customer_id) AS active_customers, cohort_size, CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS revenue
FROM f JOIN s USING (cohort_start) GROUP BY cohort_start, month, cohort_size
"""

QUARTER_CHANGE_SQL = STAR_CTES_SQL + """
, q AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(quarter(sale_date) AS INTEGER) AS quarter,
               CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_revenue
        FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT a.year, a.quarter, a.total_revenue, b.total_revenue AS prev_revenue,
       CAST(a.total_revenue - b.total_revenue AS DECIMAL(23,2)) AS revenue_change
FROM q a LEFT JOIN q b ON b.year * 4 + b.quarter = a.year * 4 + a.quarter - 1
"""
