"""How many owners hold both of two items, exactly, also for owners of very many items.

An owner's items are dealt into slices of bounded size, and every two slices of an
owner meet in a small group of their own.  An owner of a million items is so spread
over many tasks, and no group ever holds more than two slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_owners(held: DataFrame, owner: str, item: str, slice_items: int = 512) -> DataFrame:
    """Per two different items with a common owner: ``item_a`` < ``item_b`` and the number of ``owners``.

    ``held`` has one row per owner and item, without nulls.  ``slice_items`` is how many
    items of one owner lie in a slice on average.
    """
    # An owner of one item has no pairs.
    sizes = held.groupBy(owner).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(owner, F.ceil(F.col("_n") / slice_items).alias("_slices"))
    own, other = F.col("_slice"), F.col("_other")
    dealt = held.join(sizes, owner).withColumn("_slice", F.pmod(F.xxhash64(item), "_slices"))
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_slices") - 1)))
    groups = met.groupBy(owner, F.least(own, other).alias("_low"), F.greatest(own, other).alias("_high")).agg(
        F.collect_list(F.when(own <= other, F.col(item))).alias("_left"),
        F.collect_list(F.when(own >= other, F.col(item))).alias("_right"),
    )
    # Within one slice both lists are the same, so each pair is taken in one order only.
    pairs = groups.select(F.explode("_left").alias("a"), "_right", (F.col("_low") == F.col("_high")).alias("_same")).select(
        "a", F.explode(F.filter("_right", lambda b: ~F.col("_same") | (b > F.col("a")))).alias("b")
    )
    return pairs.groupBy(F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b")).agg(F.count(F.lit(1)).alias("owners"))
