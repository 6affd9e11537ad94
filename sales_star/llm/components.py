"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_star.session import fresh_dir


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _rewired(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    ``larger`` rewires neighbours above the node; otherwise those below it and the
    node.  Only the minimum of a node is gathered, never its list of neighbours.
    """
    around = _both_ways(links) if larger else links
    lowest = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = around.join(lowest, "a")
    if larger:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b")))
    return moved.where(F.col("a") > F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches, as ``node`` and ``component``.

    ``links`` has integer columns a and b; direction and repeats do not matter.
    Nodes without a link to another node are not listed.  Alternates two rewirings
    that keep components and turn each into a star around its smallest node.  Every
    round is written to the shared checkpoint folder.
    """
    spark = links.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "components")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    def mark(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = stored(links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, after = None, mark(now)
    while after != before and after[0]:
        now = stored(_rewired(_rewired(now, larger=True), larger=False))
        before, after = after, mark(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
