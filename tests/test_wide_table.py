"""The wide table: appends by batch and stream, stops part way, repair of repeated sales."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sales_star.plans import jobs as J
from sales_star.plans import reports as R
from sales_star.schema import WIDE_COLUMNS
from sales_star.session import fresh_dir
from sales_star.sinks import wide_table as W
from sales_star.sinks.tables import read_committed
from sales_star.sources import landing as L
from sales_star.sources.tables import read_landing, read_layout, read_wide
from sales_star.streaming import landing_stream as LS

from .compare import normalise
from .conftest import delivery


class Stopped(Exception):
    pass


def stop(*_):
    raise Stopped


def check_table(spark, path, wide, files, layout):
    """The table holds the first rows unchanged and each loadable line once, under fresh ids from separate ranges."""
    out = W.read(spark, path)
    loaded = L.loaded_rows(files, layout)
    assert normalise(W.landed_rows(spark, path).collect()) == normalise(loaded.collect())
    old = out.join(wide.select("id"), "id", "left_semi").select(*WIDE_COLUMNS)
    assert normalise(old.collect()) == normalise(wide.select(*WIDE_COLUMNS).collect())
    assert out.select("id").distinct().count() == out.count() == wide.count() + loaded.count()
    ranges = [(r.first_id, r.last_id) for r in W.loads(spark, path) if r.rows]
    assert all(last < first for (_, last), (first, _) in zip(ranges, ranges[1:]))


@pytest.mark.parametrize("source", ["sf0001", "odd"])
def test_append_survives_a_stop(spark, source, request, monkeypatch):
    folder = request.getfixturevalue(source)
    files, layout, wide = read_landing(spark, folder), read_layout(spark, folder), read_wide(spark, folder)
    wide = wide.dropDuplicates(["id"])
    path = fresh_dir(spark, "wide")
    with monkeypatch.context() as patch:
        patch.setattr(W, "write_once", stop)
        with pytest.raises(Stopped):
            W.create(spark, path, wide.limit(3))
    W.create(spark, path, wide)
    W.append_landing(spark, path, files.where(F.crc32("path") % 3 == 0), layout)
    with monkeypatch.context() as patch:
        patch.setattr(W, "write_once", stop)
        with pytest.raises(Stopped):
            W.append_landing(spark, path, files, layout)
    W.append_landing(spark, path, files, layout)
    assert W.append_landing(spark, path, files, layout) is None
    check_table(spark, path, wide, files, layout)
    held = {(r.folder, r.file_number): r.rows_in_table for r in J.rows_per_file(spark, path, files).collect()}
    status = {(r.folder, r.file_number): r for r in L.file_status(files, layout).collect()}
    assert held == {k: r.rows for k, r in status.items()}
    for r in W.file_reports(spark, path).collect():
        known = status[r.folder, r.file_number]
        assert (r.status, r.rows, r.error) == (known.status, known.rows, known.error)


def test_two_loads_at_once_never_share_ids(spark, sf0001, monkeypatch):
    wide, layout, path = read_wide(spark, sf0001), read_layout(spark, sf0001), fresh_dir(spark, "wide")
    W.create(spark, path, wide)
    before = W.loads(spark, path)
    W.append_landing(spark, path, delivery(spark, wide, [("a", 1)]), layout)
    with monkeypatch.context() as patch:
        patch.setattr(W, "loads", lambda *_: before)  # as seen by a job that began earlier
        with pytest.raises(FileExistsError):
            W.append_landing(spark, path, delivery(spark, wide, [("b", 1)]), layout)
    assert W.read(spark, path).count() == wide.count() + 5


def test_stream_appends_and_a_replayed_batch_adds_nothing(spark, sf0001, monkeypatch):
    files, layout, wide = read_landing(spark, sf0001), read_layout(spark, sf0001), read_wide(spark, sf0001)
    path, source = fresh_dir(spark, "wide"), fresh_dir(spark, "source")
    W.create(spark, path, wide)
    files.repartitionByRange(2, "landed_at").write.parquet(source)
    append = W.append_landing

    def stopped_after(*args):
        append(*args)
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(W, "append_landing", stopped_after)
        with pytest.raises(Exception, match="Stopped"):
            LS.ingest(spark, source, layout, path, f"{source}-checkpoint")
    LS.ingest(spark, source, layout, path, f"{source}-checkpoint")
    check_table(spark, path, wide, files, layout)


def test_repair_keeps_the_first_of_equal_sales(spark, sf0001, monkeypatch):
    wide, layout, path = read_wide(spark, sf0001), read_layout(spark, sf0001), fresh_dir(spark, "wide")
    top = wide.agg(F.max("id")).first()[0]
    # Copies made up for the test: one sale many times, and one that differs by a blank.
    one = wide.orderBy("id").limit(1)
    wide = wide.unionByName(one.withColumn("id", F.explode(F.sequence(F.lit(top + 1).cast("bigint"), F.lit(top + 200).cast("bigint")))))
    wide = wide.unionByName(one.withColumn("id", F.lit(top + 201).cast("bigint")).withColumn("pet_category", F.concat(F.coalesce("pet_category", F.lit("")), F.lit(" "))))
    W.create(spark, path, wide)
    with monkeypatch.context() as patch:
        patch.setattr(W, "write_once", stop)
        with pytest.raises(Stopped):
            W.remove_duplicates(spark, path)
    assert W.read(spark, path).count() == wide.count()

    first, gone = {}, {}
    for row in wide.select(*WIDE_COLUMNS).orderBy("id").collect():
        kept = first.setdefault(tuple(row)[1:], row.id)
        if kept != row.id:
            gone[row.id] = kept
    star, reports = fresh_dir(spark, "star"), fresh_dir(spark, "reports")
    assert J.repair_duplicates(spark, path, star, reports) == len(gone) >= 200
    assert {r.id: r.kept_id for r in W.removed_rows(spark, path).collect()} == gone
    stayed = wide.where(~F.col("id").isin(list(gone))).select(*WIDE_COLUMNS)
    assert normalise(W.read(spark, path).collect()) == normalise(stayed.collect())
    assert J.read_star(spark, star)["fact_sales"].count() == stayed.count()
    assert read_committed(spark, reports, list(R.REPORTS))["report_time_monthly"].agg(F.sum("num_orders")).first()[0] == stayed.count()
    assert W.remove_duplicates(spark, path) == 0
    W.append_landing(spark, path, delivery(spark, wide, [("a", 1)]), layout)
    assert W.read(spark, path).where(F.col("id") > top + 201).count() == 5


def test_a_stopped_monthly_merge_counts_once(spark, sf0001, monkeypatch):
    wide, layout, root = read_wide(spark, sf0001), read_layout(spark, sf0001), fresh_dir(spark, "monthly")
    files = delivery(spark, wide, [("a", 1), ("a", 2)])
    J.start_monthly_report(spark, root, wide)
    with monkeypatch.context() as patch:
        patch.setattr(J, "write_once", stop)
        with pytest.raises(Stopped):
            J.upsert_monthly_report(spark, root, files, layout)
    assert J.upsert_monthly_report(spark, root, files, layout)
    assert not J.upsert_monthly_report(spark, root, files, layout)
    assert J.current_monthly_report(spark, root).agg(F.sum("num_orders")).first()[0] == wide.count() + 10


def test_recalled_files_leave_and_never_return(spark, sf0001, monkeypatch):
    wide, layout, path = read_wide(spark, sf0001), read_layout(spark, sf0001), fresh_dir(spark, "wide")
    W.create(spark, path, wide)
    files = delivery(spark, wide, [("a", 1), ("a", 2), ("b", 1), ("b", 2)])
    W.append_landing(spark, path, files.where("path != 'landing/b/mock_data_2.csv'"), layout)
    before = W.read_with_lineage(spark, path).drop("load").collect()
    # One file that was loaded, and one that has not arrived yet.
    recalled = spark.createDataFrame([("landing/a/mock_data_2.csv",), ("landing/b/mock_data_2.csv",), (None,)], "path string")
    with monkeypatch.context() as patch:
        patch.setattr(W, "write_once", stop)
        with pytest.raises(Stopped):
            W.recall(spark, path, recalled)
    assert normalise(W.read_with_lineage(spark, path).drop("load").collect()) == normalise(before)
    assert W.recall(spark, path, recalled) == 5
    left = [r for r in before if (r.source_folder, r.source_file_number) != ("landing/a", 2)]
    for _ in range(2):
        assert normalise(W.read_with_lineage(spark, path).drop("load").collect()) == normalise(left)
        assert W.recall(spark, path, recalled) == 0
        assert W.append_landing(spark, path, files, layout) is None
    assert W.removed_rows(spark, path).count() == 5
    W.append_landing(spark, path, delivery(spark, wide, [("c", 1)]), layout)
    assert W.read(spark, path).select("id").distinct().count() == len(left) + 5


def test_notices_of_recalled_files_are_worked_out_once(spark, sf0001):
    wide, path, made = read_wide(spark, sf0001), fresh_dir(spark, "wide"), spark.sparkContext.accumulator(0)
    W.create(spark, path, wide)
    W.append_landing(spark, path, delivery(spark, wide, [("a", 1), ("a", 2)]), read_layout(spark, sf0001))

    def counted(row):
        made.add(1)
        return row

    # Notices made up for the test: one comes twice, one names no file.
    notices = [("landing/a/mock_data_2.csv",), ("landing/a/mock_data_2.csv",), (None,)]
    assert W.recall(spark, path, spark.createDataFrame(spark.sparkContext.parallelize(notices, 1).map(counted), "path string")) == 5
    assert made.value == len(notices)
    assert sorted(r.status for r in W.file_reports(spark, path).collect()) == ["Imported", "Recalled"]


def test_texts_are_shuffled_only_to_be_parsed(spark, sf0001, monkeypatch):
    """No file's text travels to find out whether the file is new; only the step that parses it deals it out."""
    path, plans, write = fresh_dir(spark, "wide"), [], W._write_rows
    W.create(spark, path, read_wide(spark, sf0001))

    def noted(rows, folder):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(rows, folder)

    monkeypatch.setattr(W, "_write_rows", noted)
    W.append_landing(spark, path, read_landing(spark, sf0001), read_layout(spark, sf0001))
    (plan,) = plans
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(path#" in line]
    assert len(shuffles) == 1 and "REPARTITION_BY_NUM" in shuffles[0]
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("change", ["recall", "repair", "fill", "erase"])
def test_rows_that_stay_are_not_shuffled(spark, sf0001, change):
    """A new version keeps unchanged rows together as they were stored, however many rows are taken out or changed."""
    wide, path = read_wide(spark, sf0001), fresh_dir(spark, "wide")
    # Copies made up for the test.
    copies = wide.where("id % 5 = 0").withColumn("id", F.col("id") + 1_000_000)
    W.create(spark, path, wide.unionByName(copies).repartition(4))
    W.append_landing(spark, path, delivery(spark, wide, [("a", 1), ("a", 2)]), read_layout(spark, sf0001))

    def places():
        return {r.id: r.file for r in W.read_with_lineage(spark, path).select("id", F.input_file_name().alias("file")).collect()}

    before, changed = places(), set()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if each side of a join were large
    try:
        if change == "recall":
            assert W.recall(spark, path, spark.createDataFrame([("landing/a/mock_data_2.csv",)], "path string")) == 5
        elif change == "repair":
            assert W.remove_duplicates(spark, path) >= copies.count()
        elif change == "fill":
            cells = wide.where("store_city is null").select("id", F.lit("store_city").alias("column_name"), F.lit("x").alias("value"))
            changed = {r.id for r in cells.collect()}
            assert W.fill(spark, path, cells) == len(changed) > 0
        else:
            owners = wide.where("sale_customer_id % 2 = 0").select("sale_customer_id").distinct()
            assert W.erase(spark, path, owners, ["customer_email"]) > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    sources = {}
    for row, file in places().items():
        if row not in changed:
            sources.setdefault(file, set()).add(before[row])
    assert len(sources) > 1 and all(len(files) == 1 for files in sources.values())


@pytest.mark.parametrize("text", ["", "\n", "a\r\nb\n\rc\r\r\n", "é\r\n\"x\ny\",z"])
def test_line_ends(spark, text):
    found = spark.createDataFrame([(text,)], "body string").select(L.line_ends("body")).first()[0]
    assert found == len(re.findall(r"\r\n|\n|\r", text))


def test_streamed_texts_are_dealt_to_all_slots(spark, sf0001, monkeypatch):
    """Files that arrive together in one stored file do not wait for a single task."""
    source, seen = fresh_dir(spark, "source"), []
    delivery(spark, read_wide(spark, sf0001), [("a", 1), ("a", 2)]).coalesce(1).write.parquet(source)
    monkeypatch.setattr(W, "append_landing", lambda spark, path, files, layout: seen.append(files.rdd.getNumPartitions()))
    LS.ingest(spark, source, read_layout(spark, sf0001), fresh_dir(spark, "wide"), fresh_dir(spark, "progress"))
    assert seen == [spark.sparkContext.defaultParallelism]
