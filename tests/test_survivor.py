"""Dimensions from each key's earliest sale."""

from __future__ import annotations

from sales_star.operators import survivor
from sales_star.operators.survivor import earliest_per_key
from sales_star.plans import star as S
from sales_star.sources.tables import read_wide


def test_earliest_row_wins_whole(spark):
    # Rows made up for the test: the earliest row of a key holds a null that later ones do not fill.
    rows = spark.createDataFrame([(3, "a", "x", 1), (1, "a", None, 2), (2, None, "y", 3), (4, None, "z", 4)], "id long, k string, v string, n int")
    found = earliest_per_key(rows.repartition(3), ["k"], ["v", "n"], first_col="first").collect()
    assert {tuple(r) for r in found} == {("a", 1, None, 2), (None, 2, "y", 3)}


def test_dimensions_reduce_rows_before_they_are_shuffled(spark, sf0001):
    wide = read_wide(spark, sf0001)
    for build in (S.dim_customer, S.dim_seller, S.dim_product, S.dim_store, S.dim_supplier):
        steps = build(wide)._jdf.queryExecution().sparkPlan().toString()
        joins = [line for line in steps.splitlines() if "Join" in line]
        assert joins and all("BroadcastHashJoin" in line for line in joins)  # sales are never shuffled for a join
        assert "partial_min_by" in steps and steps.index("partial_min_by") < steps.index("BroadcastHashJoin")


def test_only_earliest_rows_carry_attributes_into_the_shuffle(spark):
    # Rows made up for the test: each of 5 keys lies in every partition.
    rows = spark.range(0, 1000, numPartitions=20).selectExpr("id", "id % 5 as k", "concat('text ', id) as v")
    kept = survivor._with_marked(rows, survivor.first_ids(rows, ["k"], "first").select("first"), "id")
    assert sorted(r.id for r in kept.collect()) == [0, 1, 2, 3, 4]


def test_ids_that_share_a_mark_change_nothing(spark):
    far = survivor._BITS
    rows = spark.createDataFrame([(5, "a", "first"), (5 + far, "a", "later"), (5 + 2 * far, "b", "first"), (7, "b", "x"), (-3, "c", "first")], "id long, k string, v string")
    found = earliest_per_key(rows, ["k"], ["v"], first_col="first").collect()
    assert {tuple(r) for r in found} == {("a", 5, "first"), ("b", 7, "x"), ("c", -3, "first")}
