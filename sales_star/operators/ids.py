"""Consecutive row ids in a stated order, without a single-task window.

A global ``row_number()`` sorts every row in one task.  Here rows are range
partitioned by the order columns and numbered inside each partition; the
per-partition row counts (one number per partition) are summed into
offsets, which a broadcast join adds back.  The numbered rows are
checkpointed to the shared checkpoint folder first, so the counts and the
row numbers come from one and the same evaluation even if executors are
lost and tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def consecutive_ids(
    df: DataFrame, order: list[str | Column], start: Column | int, id_col: str = "id"
) -> DataFrame:
    """``df`` with ``id_col`` = start + 1, start + 2, ... following ``order``.

    ``order`` holds column names (ascending) or sort expressions such as
    ``F.col("x").desc_nulls_last()``; it must identify rows uniquely,
    otherwise ids among equal rows are arbitrary.  ``start`` may be a one-value column expression (for example a
    scalar subquery result joined in) or a plain integer.
    """
    numbered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), 33)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    base = F.lit(start) if isinstance(start, int) else start
    return (
        numbered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(
            id_col,
            (base + F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("bigint"),
        )
        .drop("_part", "_offset", "_mid")
    )


def running_offsets(df: DataFrame, order: list[str], weight: str, output: str) -> DataFrame:
    """``df`` with the sum of ``weight`` over all earlier rows in ``output``, following ``order``.

    Sums run inside range partitions and are moved by the partitions' totals.  Rows should
    be short: they are kept while they are sampled and dealt, so ``df``, which may be costly,
    is worked out once.  The result is checkpointed, so every later use only reads it.
    """
    rows = df.persist()
    parted = (
        rows.repartitionByRange(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    rows.unpersist()
    earlier = (Window.unboundedPreceding, -1)
    totals = parted.groupBy("_part").agg(F.sum(weight).alias("_n"))
    moves = totals.select("_part", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(*earlier)), F.lit(0)).alias("_move"))
    inside = F.coalesce(F.sum(weight).over(Window.partitionBy("_part").orderBy(*order).rowsBetween(*earlier)), F.lit(0))
    summed = parted.withColumn("_inside", inside).join(F.broadcast(moves), "_part").withColumn(output, F.col("_inside") + F.col("_move"))
    return summed.drop("_part", "_inside", "_move").checkpoint(eager=True)
