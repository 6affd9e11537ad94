"""End-to-end jobs: writes, commits, restarts, merges and round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sales_star.operators.ids import consecutive_ids
from sales_star.plans import analytics
from sales_star.plans import jobs as J
from sales_star.plans import quality as Q
from sales_star.plans import reports as R
from sales_star.plans import star as S
from sales_star.schema import SALE_COLUMNS, STAR_TABLES, WIDE_COLUMNS
from sales_star.session import fresh_dir
from sales_star.sinks import tables as T
from sales_star.sinks import wide_table as W
from sales_star.sinks.tables import read_committed
from sales_star.sources import landing as L
from sales_star.sources.tables import read_landing, read_layout, read_table, read_wide

from .compare import assert_same_rows, normalise
from .conftest import delivery, duck_for


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_consecutive_ids_follow_order(spark):
    # Rows made up for the test, with a null key and unordered input.
    df = spark.createDataFrame([("b", 2), ("a", 1), (None, 7), ("a", 3), ("c", 0)], "k string, n int")
    out = consecutive_ids(df.repartition(3), ["k", "n"], 100).orderBy("id").collect()
    assert [r.id for r in out] == [101, 102, 103, 104, 105]
    assert [(r.k, r.n) for r in out] == [(None, 7), ("a", 1), ("a", 3), ("b", 2), ("c", 0)]


def test_consecutive_ids_follow_descending_order(spark):
    # Rows made up for the test: repeated and null measures, unique keys.
    import random

    rng = random.Random(7)
    rows = [(f"k{i:03d}", rng.choice([None, 1.5, 2.0, 2.0, 3.25, -1.0])) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, m double").repartition(5)
    order = [F.col("m").desc_nulls_last(), F.col("k").asc()]
    out = consecutive_ids(df, order, 0, "rank").orderBy("rank").collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    assert [r["rank"] for r in out] == list(range(1, 201))
    assert [(r.k, r.m) for r in out] == expected


def test_star_build_commits_consistent_tables(spark, folder):
    root = fresh_dir(spark, "star")
    counts = J.star_build(spark, read_wide(spark, folder), root)
    assert_same_rows(counts, duck_for(folder), J.STAR_TABLE_COUNTS_SQL)
    star = J.read_star(spark, root)
    fact, store = star["fact_sales"], star["dim_store"]
    orphans = fact.where(F.col("store_id").isNotNull()).join(store, "store_id", "left_anti").count()
    assert orphans == 0


def test_stopped_star_run_stays_invisible(spark, folder):
    root = fresh_dir(spark, "star")
    wide = read_wide(spark, folder)
    first = J.star_build(spark, wide, root)
    J.build_star_tables(spark, wide, root, tables=["dim_customer"])
    seen = read_committed(spark, root, STAR_TABLES)
    assert seen["dim_customer"].count() == {r.table_name: r.rows for r in first.collect()}["dim_customer"]
    again = J.star_build(spark, wide, root)
    assert normalise(again.collect()) == normalise(first.collect())


def test_cleanup_keeps_the_newest_run_and_the_unfinished_one(spark):
    root = fresh_dir(spark, "runs")

    def write(run_id, rows, tables=("a", "b")):
        return {t: T.write_table(spark.range(rows), T.table_version_path(root, t, run_id)) for t in tables}

    old, new, begun, foreign = (f"{i}" for i in (1, 3, 4, 2))
    for run_id, rows in ((old, 5), (foreign, 6), (new, 7)):
        T.commit_run(spark, root, run_id, write(run_id, rows))
    del T._FINISHED[root, foreign]  # as if another process had made it
    part = write(begun, 8, ["a"])
    assert T.remove_superseded(spark, root) == [old]
    assert T.remove_superseded(spark, root) == []
    assert T.finished_runs(spark, root, "a") == T.finished_runs(spark, root, "b") == [foreign, new]
    assert [t.count() for t in read_committed(spark, root, ["a", "b"]).values()] == [7, 7]
    T.commit_run(spark, root, begun, part | write(begun, 8, ["b"]))
    assert [t.count() for t in read_committed(spark, root, ["a", "b"]).values()] == [8, 8]


def test_report_build_counts(spark, folder):
    star_root, report_root = fresh_dir(spark, "star"), fresh_dir(spark, "reports")
    J.star_build(spark, read_wide(spark, folder), star_root)
    counts = J.report_build(spark, star_root, report_root)
    assert_same_rows(counts, duck_for(folder), J.REPORT_COUNTS_SQL)
    written = read_committed(spark, report_root, list(R.REPORTS))
    monthly = written["report_time_monthly"]
    assert monthly.where(F.col("year").isNull()).count() == 0


def test_sellers_report_is_replaced(spark, folder):
    root, wide = fresh_dir(spark, "sellers"), read_wide(spark, folder)
    J.seller_report_build(spark, S.build_star(wide.limit(10), ()), root)
    assert_same_rows(J.seller_report_build(spark, S.build_star(wide, ()), root), duck_for(folder), R.REPORT_SELLERS_SQL)


def test_reconciliation_explains_all_revenue_but_what_was_lost(spark, folder):
    wide = read_wide(spark, folder)
    star = S.build_star(wide)
    reports = {name: R.report(star, name) for name, _, _ in Q.MART_REVENUE.values()}
    found = {r.mart: r for r in Q.revenue_reconciliation(wide, reports).collect()}
    sales = [r for r in wide.collect() if r.sale_total_price is not None]
    for mart, (_, _, needed) in Q.MART_REVENUE.items():
        row = found[mart]
        assert row.source_revenue == sum(r.sale_total_price for r in sales)
        assert row.unlinked_revenue == sum(r.sale_total_price for r in sales if any(r[c] is None for c in needed))
        assert row.unexplained_revenue == 0
    # A month that went missing from the stored report.
    month = reports["report_time_monthly"].where("year > 0").first()
    lost = reports | {"report_time_monthly": reports["report_time_monthly"].where(f"not (year = {month.year} and month = {month.month})")}
    found = {r.mart: r.unexplained_revenue for r in Q.revenue_reconciliation(wide, lost).collect()}
    assert found == dict.fromkeys(Q.MART_REVENUE, 0) | {"time": month.total_revenue}
    nothing = Q.revenue_reconciliation(wide.limit(0), {name: df.limit(0) for name, df in reports.items()})
    assert {tuple(r)[1:] for r in nothing.collect()} == {(0, 0, 0, 0)}


def test_monthly_revisions_follow_the_folders(spark, folder):
    files, layout, wide = read_landing(spark, folder), read_layout(spark, folder), read_wide(spark, folder)
    report = {(r.year, r.month): r.total_revenue or 0 for r in J.monthly_totals(wide).collect()}
    expected = []
    for name in [r.folder for r in L.folder_summary(files, layout).orderBy("last_landed_at", "folder").collect()]:
        arrived = L.with_file_parts(files).where(F.col("folder") == name).select(*files.columns)
        for r in J.monthly_totals(L.loaded_rows(arrived, layout)).collect():
            before = report.get((r.year, r.month))
            report[r.year, r.month] = (before or 0) + (r.total_revenue or 0)
            expected.append((name, r.year, r.month, r.num_orders, before, report[r.year, r.month]))
    assert expected and normalise(J.monthly_revisions(wide, files, layout).collect()) == normalise(expected)


def test_ranked_reports_keep_display_order(spark, folder):
    star_root, report_root = fresh_dir(spark, "star"), fresh_dir(spark, "reports")
    J.star_build(spark, read_wide(spark, folder), star_root)
    J.report_build(spark, star_root, report_root, ranked=True)
    summary = J.display_order_summary(spark, report_root)
    assert_same_rows(summary, duck_for(folder), J.DISPLAY_ORDER_SUMMARY_SQL)
    written = read_committed(spark, report_root, list(R.REPORTS))
    star = J.read_star(spark, star_root)
    for name in ("report_customers_avg_check", "report_stores_by_location", "report_time_monthly"):
        stored = written[name].orderBy("display_rank").drop("display_rank").collect()
        expected = R.report(star, name).collect()
        assert stored == expected, name


def test_reports_replace_relational_tables(spark, sf0001):
    import uuid

    url = f"jdbc:derby:memory:r{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    star_root = fresh_dir(spark, "star")
    J.star_build(spark, read_wide(spark, sf0001), star_root)
    J.report_build_jdbc(spark, star_root, url, props, ranked=True)
    names = J.report_build_jdbc(spark, star_root, url, props, ranked=True)
    assert names == list(R.REPORTS)
    star = J.read_star(spark, star_root)
    for name in ("report_stores_top5", "report_time_quarterly"):
        back = spark.read.jdbc(url, name, properties=props).orderBy("display_rank").drop("display_rank")
        expected = R.report(star, name)
        assert [tuple(r) for r in back.collect()] == [tuple(r) for r in expected.collect()], name


def test_order_breaks_find_swapped_neighbours(spark):
    # Rows made up for the test: ranks 2 and 3 are swapped, and a null
    # measure sorts last.
    rows = [(1, "a", 9.0), (2, "c", 5.0), (3, "b", 7.0), (4, "d", None)]
    df = spark.createDataFrame(rows, "display_rank long, product_id string, product_rating double")
    breaks = R.display_order_breaks(df, "report_products_avg_rating").collect()
    assert [(r["rank"], r.p_product_id, r.n_product_id) for r in breaks] == [(2, "c", "b")]
    fixed = df.withColumn(
        "display_rank",
        F.when(F.col("display_rank") == 2, 3).when(F.col("display_rank") == 3, 2).otherwise(F.col("display_rank")),
    )
    assert R.display_order_breaks(fixed, "report_products_avg_rating").count() == 0


def test_fact_by_month_rerun_replaces(spark, folder):
    path = fresh_dir(spark, "fact")
    fact = S.build_star(read_wide(spark, folder))["fact_sales"]
    J.write_fact_by_month(fact, path)
    J.write_fact_by_month(fact, path)
    assert_same_rows(J.fact_month_counts(spark, path), duck_for(folder), J.FACT_MONTH_COUNTS_SQL)
    back = spark.read.parquet(path).select(*fact.columns)
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0


def test_incremental_merge_equals_full_build(spark, folder):
    files, layout = read_landing(spark, folder), read_layout(spark, folder)
    wide = read_wide(spark, folder)
    star_root, wide_path = fresh_dir(spark, "star"), fresh_dir(spark, "wide")
    J.start_incremental_star(spark, wide, star_root)
    before = spark.read.parquet(f"{star_root}/dim_store").collect()
    W.create(spark, wide_path, wide)
    folders = J.load_landing(spark, wide_path, files, layout)
    table = W.read_with_lineage(spark, wide_path)
    for f in folders + folders:
        J.merge_into_star(spark, star_root, table.where(F.col("source_folder") == f).select(*WIDE_COLUMNS), f"landing:{f}")
    full = S.build_star(W.read(spark, wide_path))
    for name in STAR_TABLES:
        got = spark.read.parquet(f"{star_root}/{name}").select(*full[name].columns)
        assert normalise(got.collect()) == normalise(full[name].collect()), name
    after = {r.store_id: r for r in spark.read.parquet(f"{star_root}/dim_store").collect()}
    assert all(after[r.store_id] == r for r in before)


def test_monthly_upsert_equals_recompute(spark, folder):
    files, layout = read_landing(spark, folder), read_layout(spark, folder)
    wide = read_wide(spark, folder)
    root = fresh_dir(spark, "monthly")
    J.start_monthly_report(spark, root, wide)
    parts = L.with_file_parts(files)
    folders = [r.folder for r in parts.select("folder").distinct().collect()]
    for f in folders + folders:
        # One file of each folder arrives after the others.
        arrived = parts.where(F.col("folder") == f)
        J.upsert_monthly_report(spark, root, arrived.where("file_number != 2").select(*files.columns), layout)
        J.upsert_monthly_report(spark, root, arrived.select(*files.columns), layout)
    allrows = wide.select(*SALE_COLUMNS).unionByName(L.loaded_rows(files, layout).select(*SALE_COLUMNS))
    want = J.merge_monthly(J.monthly_totals(allrows).limit(0), J.monthly_totals(allrows))
    assert normalise(J.current_monthly_report(spark, root).collect()) == normalise(want.collect())


def test_merge_follows_ids_when_folders_disagree(spark, sf0001):
    wide, layout = read_wide(spark, sf0001), read_layout(spark, sf0001)
    star_root, path = fresh_dir(spark, "star"), fresh_dir(spark, "wide")
    J.start_incremental_star(spark, wide, star_root)
    W.create(spark, path, wide)
    folders = J.load_landing(spark, path, delivery(spark, wide, [(f, 1) for f in "cadb"]), layout)
    table = W.read_with_lineage(spark, path)
    for f in folders:
        J.merge_into_star(spark, star_root, table.where(F.col("source_folder") == f).select(*WIDE_COLUMNS), f"landing:{f}")
    full = S.build_star(W.read(spark, path))["dim_seller"]
    merged = spark.read.parquet(f"{star_root}/dim_seller").select(*full.columns)
    assert normalise(merged.collect()) == normalise(full.collect())


def test_many_loads_merge_in_few_jobs(spark, sf0001):
    wide, layout = read_wide(spark, sf0001), read_layout(spark, sf0001)
    star_root, path = fresh_dir(spark, "star"), fresh_dir(spark, "wide")
    J.start_incremental_star(spark, wide, star_root)
    W.create(spark, path, wide)
    folders = J.load_landing(spark, path, delivery(spark, wide, [(f, 1) for f in "hgfedcba"]), layout)
    rows = W.read_with_lineage(spark, path).where("source_folder is not null").select(*WIDE_COLUMNS, F.col("source_folder").alias("load"))
    rows = rows.withColumn("sale_customer_id", (F.crc32("load") % 1_000_000 + 1_000_000).cast("int"))  # so that every load brings a new customer

    def jobs_for(loads):
        group = fresh_dir(spark, "jobs")
        spark.sparkContext.addJobTag(tag := group.rsplit("/", 1)[1])
        J.merge_loads(spark, star_root, rows.where(F.col("load").isin(loads)))
        spark.sparkContext.removeJobTag(tag)
        return len(spark.sparkContext._jsc.sc().statusTracker().getJobIdsForTag(tag))

    one, rest, again = jobs_for(folders[:1]), jobs_for(folders), jobs_for(folders)
    assert 0 < again < rest <= one + 2
    full = S.build_star(wide.unionByName(rows.select(*WIDE_COLUMNS)))
    for name in STAR_TABLES:
        got = spark.read.parquet(f"{star_root}/{name}").select(*full[name].columns)
        assert normalise(got.collect()) == normalise(full[name].collect()), name


def test_tables_are_found_with_and_without_suffix(spark):
    root = fresh_dir(spark, "tables")
    spark.range(2).write.parquet(f"{root}/plain")
    spark.range(3).write.parquet(f"{root}/named.parquet")
    for folder in (root, f"file://{root.removeprefix('file://')}"):
        assert (read_table(spark, folder, "plain").count(), read_table(spark, folder, "named").count()) == (2, 3)


def test_correlation_is_null_without_variance(spark, monkeypatch):
    # Products made up for the test: rating, units, revenue.
    schema = "product_rating double, total_quantity_sold long, total_revenue double"
    for rows, expected in (
        ([(4.0, 1, 1.0), (4.0, 2, 5.0)], (None, None)),
        ([(1.0, 3, 1.0), (2.0, 3, 2.0), (3.0, 3, None)], (None, 1.0)),
        ([(1.0, 3, 1.0)], (None, None)),
        ([], (None, None)),
    ):
        monkeypatch.setattr(analytics, "product_sales", lambda star, rows=rows: spark.createDataFrame(rows, schema))
        found = tuple(analytics.rating_sales_correlation({}).first())
        assert found == tuple(e if e is None else pytest.approx(e) for e in expected)
