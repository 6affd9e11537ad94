"""Running sums over the rows of a table that is costly to work out."""

from __future__ import annotations

from sales_star.operators.ids import running_offsets


def test_rows_are_worked_out_once_and_sums_are_stored(spark):
    made = spark.sparkContext.accumulator(0)

    def counted(row):
        made.add(1)
        return row

    rows = [(f"{n:03}", None if n % 10 == 0 else n) for n in range(100)]
    costly = spark.createDataFrame(spark.sparkContext.parallelize(rows, 5).map(counted), "name string, size long")
    found = running_offsets(costly, ["name"], "size", "offset")
    want, total = [], 0
    for name, size in rows:
        want.append((name, size, total))
        total += size or 0
    for _ in range(2):
        assert sorted(map(tuple, found.collect())) == want
    assert made.value == len(rows)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_repeated_names_and_no_rows(spark):
    twice = spark.createDataFrame([("a", 2), ("a", 2), (None, 1)], "name string, size long")
    assert sorted(r.offset for r in running_offsets(twice, ["name"], "size", "offset").collect()) == [0, 1, 3]
    assert running_offsets(twice.where("false"), ["name"], "size", "offset").isEmpty()
