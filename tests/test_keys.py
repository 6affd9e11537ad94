"""Missing and differently spelled keys, and erasure of personal data, against plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sales_star import entrypoints as q
from sales_star.functions.dates import parse_sale_date
from sales_star.plans import jobs as J
from sales_star.plans import keys as K
from sales_star.plans import reports as R
from sales_star.schema import CUSTOMER_PERSONAL, DIMENSIONS, STAR_TABLES, WIDE_COLUMNS, WIDE_TYPES
from sales_star.session import fresh_dir, list_dirs
from sales_star.sinks import wide_table as W
from sales_star.sinks.tables import read_committed
from sales_star.sources.tables import read_wide

from .compare import normalise
from .conftest import files_read


def same(value):
    return value.strip().lower() if isinstance(value, str) else value


def expected_fills(rows):
    out = {}
    for name, evidence in K.EVIDENCE.items():
        key = DIMENSIONS[name]["wide_key"]
        groups = defaultdict(list)
        for r in rows:
            if all(r[k] is not None for k in key):
                groups[tuple(same(r[c]) for c in evidence)].append(r)
        for r in rows:
            if all(r[k] is not None for k in key) or any(r[c] is None for c in evidence):
                continue
            donors = [d for d in groups[tuple(same(r[c]) for c in evidence)] if all(r[k] is None or same(r[k]) == same(d[k]) for k in key)]
            if len({tuple(same(d[k]) for k in key) for d in donors}) == 1:
                first = min(donors, key=lambda d: d["id"])
                out |= {(r["id"], k): str(first[k]) for k in key if r[k] is None}
    return out


def sales(spark, rows):
    """Wide rows made up for the test from a few columns; the rest is null."""
    return spark.createDataFrame([tuple(r.get(c) for c in WIDE_COLUMNS) for r in rows], ", ".join(f"{c} {t}" for c, t in WIDE_TYPES.items()))


def test_missing_keys_match_plain_python(spark, sf0001):
    found = q.missing_keys_recovery(spark, sf0001)
    assert found.columns == ["id", "column_name", "value"]
    want = expected_fills([r.asDict() for r in read_wide(spark, sf0001).collect()])
    rows = found.collect()
    assert {(r.id, r.column_name): r.value for r in rows} == want and len(rows) == len(want) > 0


def test_keys_are_filled_only_where_donors_agree(spark):
    rows = [
        {"id": 1, "store_name": "Paws ", "store_city": "Rome", "store_email": "A@x"},
        {"id": 2, "store_name": "PAWS", "store_city": "Oslo", "store_email": "a@x"},
        {"id": 3, "store_city": " rome", "store_email": " a@X"},
        {"id": 4, "store_name": "paws", "store_email": "a@x"},
        {"id": 5, "store_email": "a@x"},
        {"id": 6, "store_city": "Bonn", "store_email": "a@x"},
        {"id": 7, "store_city": "Rome"},
        {"id": 8, "sale_customer_id": 5, "customer_email": "c@x"},
        {"id": 9, "customer_email": "C@x "},
        {"id": 10, "sale_product_id": 4, "product_name": "Toy"},
        {"id": 11, "product_name": "Toy"},
    ]
    path, wide = fresh_dir(spark, "wide"), sales(spark, rows)
    W.create(spark, path, wide)
    roots = fresh_dir(spark, "star"), fresh_dir(spark, "reports")
    assert J.recover_keys(spark, path, *roots) == 2
    assert {tuple(r) for r in W.filled_cells(spark, path).collect()} == {(3, "store_name", "Paws "), (9, "sale_customer_id", "5")}
    # A filled key lends nothing, even if its own donor is gone.
    W._replace(spark, path, W.loads(spark, path), "later", W.read_with_lineage(spark, path).where("id != 8").unionByName(sales(spark, [{"id": 12, "customer_email": "c@x"}]), allowMissingColumns=True), W.file_reports(spark, path))
    assert J.recover_keys(spark, path, *roots) == 0
    table = {r.id: r for r in W.read(spark, path).collect()}
    assert (table[9].sale_customer_id, table[3].store_name, table[12].sale_customer_id) == (5, "Paws ", None)
    assert J.read_star(spark, roots[0])["fact_sales"].count() == len(table) == 11
    assert K.missing_keys(wide.where("false"), W.filled_cells(spark, path)).count() == 0


def test_sales_are_read_twice_per_dimension_and_once_for_values(spark, sf0001, monkeypatch):
    """Once for the sales that lend a key and once for those that lack it, however many key parts there are."""
    wide, run = read_wide(spark, sf0001), []
    checkpoint = type(wide).checkpoint
    monkeypatch.setattr(type(wide), "checkpoint", lambda self, eager=True: run.append(self) or checkpoint(self, eager))
    found = K.missing_keys(wide, spark.createDataFrame([], "id long, column_name string"))
    assert found.collect()
    assert sum(files_read(df) for df in [*run, found]) <= 2 * len(K.EVIDENCE) + 1


def test_blank_texts_and_repeated_ids_lend_as_any_other(spark):
    rows = [
        {"id": 1, "sale_seller_id": 7, "seller_email": ""},
        {"id": 1, "sale_seller_id": 7, "seller_email": " "},
        {"id": 2, "seller_email": ""},
        {"id": 2, "seller_email": ""},
        {"id": 3, "seller_email": None},
        {"id": 4, "supplier_name": "", "supplier_email": "s@x", "supplier_phone": "1"},
        {"id": 5, "supplier_name": " ", "supplier_phone": "1"},
        {"id": 6, "supplier_phone": "1"},
    ]
    found = K.missing_keys(sales(spark, rows), spark.createDataFrame([], "id long, column_name string"))
    assert sorted(map(tuple, found.collect())) == [
        *[(2, "sale_seller_id", "7")] * 4,
        (5, "supplier_email", "s@x"),
        (6, "supplier_email", "s@x"),
        (6, "supplier_name", ""),
    ]


def test_keys_are_not_filled_after_another_load(spark):
    path = fresh_dir(spark, "wide")
    W.create(spark, path, sales(spark, [{"id": 1, "customer_email": "c@x"}]))
    before = W.loads(spark, path)
    W._replace(spark, path, before, "later", W.read_with_lineage(spark, path), W.file_reports(spark, path))
    with pytest.raises(FileExistsError):
        W.fill(spark, path, spark.createDataFrame([(1, "sale_customer_id", "5")], "id long, column_name string, value string"), before)
    assert W.read(spark, path).first().sale_customer_id is None


@pytest.mark.parametrize("source", ["sf0001"])
def test_one_store_and_supplier_per_real_key(spark, source, request):
    wide = read_wide(spark, request.getfixturevalue(source))
    star_root, report_root = fresh_dir(spark, "star"), fresh_dir(spark, "reports")
    found = J.conformed_build(spark, wide, star_root, report_root)
    star, rows, want = J.read_star(spark, star_root), wide.orderBy("id").collect(), []
    for name in ("store", "supplier"):
        spec = DIMENSIONS[name]
        groups = defaultdict(list)
        for r in rows:
            groups[tuple(same(r[k]) for k in spec["wide_key"])].append(r)
        assert star[spec["table"]].count() == len(groups)
        first = {g[0].id: tuple(g[0][c] for c in spec["wide_key"] + spec["attributes"]) for g in groups.values()}
        assert {r[0]: tuple(r)[1:] for r in star[spec["table"]].collect()} == first
        for key, group in groups.items():
            if None not in key:
                paid = [r.sale_total_price for r in group if r.sale_total_price is not None]
                want.append((name, *[group[0][k] for k in spec["wide_key"]], len({tuple(r[k] for k in spec["wide_key"]) for r in group}), len(group), sum(paid) if paid else None))
    assert normalise(found.collect()) == normalise(want)
    assert any(spellings > 1 for _, _, _, spellings, _, _ in want)
    assert star["fact_sales"].count() == len(rows)
    assert read_committed(spark, report_root, list(R.REPORTS))["report_stores_avg_check"].count() == sum(w[0] == "store" for w in want)


def test_expired_customers_are_erased_everywhere(spark, sf0001):
    wide = read_wide(spark, sf0001)
    path, star_root, report_root = (fresh_dir(spark, x) for x in ("wide", "star", "reports"))
    W.create(spark, path, wide)
    W.remove_duplicates(spark, path)
    J.star_build(spark, W.read(spark, path), star_root)
    J.report_build(spark, star_root, report_root)
    monthly = read_committed(spark, report_root, ["report_time_monthly"])["report_time_monthly"].collect()
    before, taken_out = W.read(spark, path).collect(), W.removed_rows(spark, path).count()

    dates = {r.id: r.d for r in wide.select("id", parse_sale_date("sale_date").alias("d")).collect()}
    last = defaultdict(list)
    for r in before:
        if dates[r.id]:
            last[r.sale_customer_id].append(dates[r.id])
    end = max(max(d) for d in last.values())
    limit = end.replace(year=end.year - 2, day=min(end.day, 28) if end.month == 2 else end.day)
    gone = {c for c, d in last.items() if c is not None and max(d) < limit}
    assert gone
    want = [tuple(None if r.sale_customer_id in gone and c in CUSTOMER_PERSONAL else r[c] for c in WIDE_COLUMNS) for r in before]

    for _ in range(2):
        assert J.erase_expired_customers(spark, path, star_root, report_root) == []
        assert normalise(W.read(spark, path).collect()) == normalise(want)
        assert len(W.loads(spark, path)) == 3
    assert normalise(read_committed(spark, report_root, ["report_time_monthly"])["report_time_monthly"].collect()) == normalise(monthly)
    removed = W.removed_rows(spark, path)
    assert removed.count() == taken_out
    held = F.coalesce(*[F.col(c).cast("string") for c in CUSTOMER_PERSONAL]).isNotNull()
    # Everything stored, whatever version it belongs to.
    for part in ("rows", "removed"):
        assert spark.read.parquet(f"{path}/{part}").where(F.col("sale_customer_id").isin(gone) & held).count() == 0
    assert spark.read.parquet(f"{star_root}/dim_customer").where(F.col("customer_id").isin(gone) & held).count() == 0
    assert all(len(list_dirs(spark, f"{star_root}/{t}")) == 1 for t in STAR_TABLES)
