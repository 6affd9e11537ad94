"""Quality checks and analytics against reference SQL or brute-force answers."""

from __future__ import annotations

import pytest

from sales_star.functions import dates as D
from sales_star.plans import analytics as A
from sales_star.plans import quality as Q
from sales_star.plans.star import build_star
from sales_star.sources.tables import read_layout, read_wide

from .compare import assert_same_rows
from .conftest import duck_for


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


WIDE_CASES = {
    "raw_count": (Q.raw_count, Q.RAW_COUNT_SQL),
    "parse_sale_date": (Q.sale_dates, D.PARSE_SALE_DATE_SQL),
    "sale_date_rejects": (Q.sale_date_rejects, D.SALE_DATE_REJECTS_SQL),
    "fact_key_integrity": (Q.fact_key_integrity, Q.FACT_KEY_INTEGRITY_SQL),
    "dim_key_conflicts": (Q.dim_key_conflicts, Q.DIM_KEY_CONFLICTS_SQL),
    "duplicate_sale_rows": (Q.duplicate_sale_rows, Q.DUPLICATE_SALE_ROWS_SQL),
    "wide_null_profile": (Q.wide_null_profile, Q.WIDE_NULL_PROFILE_SQL),
}

STAR_CASES = {
    "fact_null_keys": (lambda star: Q.fact_null_keys(star["fact_sales"]), Q.FACT_NULL_KEYS_SQL),
    "store_monthly_revenue": (A.store_monthly_revenue, A.STORE_MONTHLY_REVENUE_SQL),
    "category_monthly_revenue": (A.category_monthly_revenue, A.CATEGORY_MONTHLY_REVENUE_SQL),
    "monthly_distinct_counts": (A.monthly_distinct_counts, A.MONTHLY_DISTINCT_COUNTS_SQL),
    "approx_top_products": (A.heavy_products, A.HEAVY_PRODUCTS_SQL),
    "stores_top5_per_country": (A.stores_top5_per_country, A.STORES_TOP5_PER_COUNTRY_SQL),
    "customer_purchase_span": (A.customer_purchase_span, A.CUSTOMER_PURCHASE_SPAN_SQL),
    "customer_cohort_retention": (A.cohort_retention, A.COHORT_RETENTION_SQL),
    "time_quarter_change": (A.quarter_change, A.QUARTER_CHANGE_SQL),
}


@pytest.mark.parametrize("name", list(WIDE_CASES))
def test_wide_query(spark, folder, name):
    fn, sql = WIDE_CASES[name]
    assert_same_rows(fn(read_wide(spark, folder)), duck_for(folder), sql)


@pytest.mark.parametrize("name", list(STAR_CASES))
def test_star_query(spark, folder, name):
    fn, sql = STAR_CASES[name]
    star = build_star(read_wide(spark, folder))
    assert_same_rows(fn(star), duck_for(folder), sql)


def test_fact_key_integrity_is_clean(spark, folder):
    rows = {r.dimension: r for r in Q.fact_key_integrity(read_wide(spark, folder)).collect()}
    assert rows["store"].violations == 0 and rows["supplier"].violations == 0
    assert rows["store"].linked > 0


def test_wide_limit_violations_brute_force(spark, folder):
    wide = read_wide(spark, folder)
    layout = read_layout(spark, folder)
    got = {r.column_name: r.violations for r in Q.wide_limit_violations(wide, layout).collect()}
    pdf = wide.toPandas()
    for r in layout.collect():
        col = pdf[r.column_name]
        bad = 0
        for v in col:
            if v is None or (isinstance(v, float) and v != v):
                bad += bool(r.not_null)
            elif r.sql_type == "VARCHAR" and len(str(v)) > r.max_length:
                bad += 1
            elif r.sql_type == "NUMERIC":
                p, s = int(r.num_precision), int(r.num_scale)
                if abs(v) >= 10 ** (p - s) or v != round(v, s):
                    bad += 1
        assert got[r.column_name] == bad, r.column_name


def test_approx_customers_within_five_percent(spark, folder):
    star = build_star(read_wide(spark, folder))
    exact = {(r.year, r.month): r.customers for r in A.monthly_distinct_counts(star).collect()}
    approx = {(r.year, r.month): r.customers for r in A.approx_customers_by_month(star).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, (k, v, approx[k])


def test_quantiles_within_rank_error(spark, folder):
    star = build_star(read_wide(spark, folder))
    fact = star["fact_sales"].toPandas()
    fact["ym"] = [(d.year, d.month) if d is not None else (0, 0) for d in fact["sale_date"]]
    got = {(r.year, r.month): r for r in A.approx_sale_amount_quantiles(star).collect()}
    for ym, grp in fact.groupby("ym"):
        vals = sorted(float(v) for v in grp["sale_total_price"] if v is not None)
        row = got[ym]
        assert row.num_values == len(vals)
        if not vals:
            assert row.p50 is None and row.p90 is None
            continue
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            def exact(qq):
                import math
                k = max(1, math.ceil(qq * len(vals) - 1e-12))
                return vals[min(k, len(vals)) - 1]
            assert exact(max(q - 0.01, 0)) <= est <= exact(min(q + 0.01, 1)), (ym, q, est)


def test_correlation_matches_pandas(spark, folder):
    star = build_star(read_wide(spark, folder))
    from sales_star.plans.reports import product_sales

    pdf = product_sales(star).select("product_rating", "total_quantity_sold", "total_revenue").toPandas().astype(float)
    row = A.rating_sales_correlation(star).collect()[0]
    want_q = pdf[["product_rating", "total_quantity_sold"]].dropna().corr().iloc[0, 1]
    assert row.corr_rating_quantity == pytest.approx(want_q, rel=1e-9)


def test_best_worst_sides(spark, folder):
    star = build_star(read_wide(spark, folder))
    rows = A.rating_best_worst(star).collect()
    best = [r.product_rating for r in rows if r.side == "best"]
    worst = [r.product_rating for r in rows if r.side == "worst"]
    assert len(best) == 10 and len(worst) == 10
    assert min(best) >= max(worst)
