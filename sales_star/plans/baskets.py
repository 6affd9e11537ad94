"""What customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.pairs import shared_owners
from .star import STAR_CTES_SQL


def bought_together(star: dict[str, DataFrame], partners: int = 5, slice_items: int = 512) -> DataFrame:
    """Per product, the ``partners`` other products that most of its customers bought too.

    ``both_customers`` counts the customers of both products, ties go to the smaller id,
    and ``lift`` says how many times more they are than if purchases were independent.
    Sales without a customer or product are left out.
    """
    fact = star["fact_sales"].where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    held = fact.select("customer_id", "product_id").distinct()
    pairs = shared_owners(held, "customer_id", "product_id", slice_items)
    sides = pairs.select("owners", F.explode(F.array(F.struct("item_a", "item_b"), F.struct(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b")))).alias("p"))
    best = Window.partitionBy("product_id").orderBy(F.desc("both_customers"), "other_product_id")
    ranked = (
        sides.select(F.col("p.item_a").alias("product_id"), F.col("p.item_b").alias("other_product_id"), F.col("owners").alias("both_customers"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= partners)
    )
    buyers = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    everyone = fact.agg(F.count_distinct("customer_id").alias("customers"))
    others = buyers.select(F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers"))
    return (
        ranked.join(buyers, "product_id")
        .join(others, "other_product_id")
        .crossJoin(F.broadcast(everyone))
        .select(
            "product_id",
            "rank",
            "other_product_id",
            "both_customers",
            (F.col("both_customers").cast("double") * F.col("customers") / (F.col("buyers").cast("double") * F.col("other_buyers"))).alias("lift"),
        )
    )


# The five products most often bought by the same customers, as DuckDB SQL.
BOUGHT_TOGETHER_SQL = STAR_CTES_SQL + """
, held AS (SELECT DISTINCT customer_id, product_id FROM fact_sales WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS both_customers
          FROM held a JOIN held b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY both_customers DESC, other_product_id) AS rank FROM pairs)
SELECT r.product_id, CAST(rank AS INTEGER) AS rank, other_product_id, both_customers,
       both_customers * CAST((SELECT count(DISTINCT customer_id) FROM held) AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM ranked r JOIN buyers a ON a.product_id = r.product_id JOIN buyers b ON b.product_id = r.other_product_id
WHERE rank <= 5
"""
