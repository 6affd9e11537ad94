"""Rows whose number is in a given set."""

from __future__ import annotations

from pyspark.sql import functions as F

from sales_star.operators import survivor
from sales_star.operators.membership import with_membership
from sales_star.session import fresh_dir

from .conftest import files_read


def test_membership_is_exact_for_numbers_that_share_a_mark(spark):
    far = survivor._BITS
    # Numbers made up for the test: some lie so far apart that they share a mark.
    rows = spark.createDataFrame([(n,) for n in (1, 1 + far, 1 + 2 * far, 2, 3, 3, -4, None)], "n long").repartition(3)
    members = spark.createDataFrame([(1,), (1 + far,), (3,), (-4,), (9,), (3,)], "n long")
    found = with_membership(rows, members, "n", "known").collect()
    assert sorted((r.n or 0, r.known) for r in found) == [(-4, True), (0, False), (1, True), (2, False), (3, True), (3, True), (1 + far, True), (1 + 2 * far, False)]


def test_rows_stay_where_they_are(spark):
    rows = spark.range(0, 1000, numPartitions=7).withColumn("place", F.spark_partition_id())
    found = with_membership(rows, spark.range(0, 1000, 3), "id", "known").withColumn("now", F.spark_partition_id())
    assert found.where("place = now and known = (id % 3 = 0)").count() == 1000


def test_rows_are_read_again_only_for_numbers_that_share_a_mark(spark):
    path = fresh_dir(spark, "numbers")
    spark.range(0, 1000).write.parquet(path)
    rows = spark.read.parquet(path)
    far = survivor._BITS
    for members, again in ((spark.range(0), False), (spark.range(0, 1000, 3), False), (spark.range(far, far + 3), True)):
        found = with_membership(rows, members, "id", "known")
        assert sum(r.known for r in found.collect()) == members.where("id < 1000").count()
        assert (files_read(found) > 1) == again
