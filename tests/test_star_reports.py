"""Star tables and the eighteen reports against their reference SQL."""

from __future__ import annotations

import pytest

from sales_star.plans import reports as R
from sales_star.plans import star as S
from sales_star.sources.tables import read_wide

from .compare import assert_same_rows
from .conftest import duck_for

STAR_SQL = {
    "dim_customer": S.DIM_CUSTOMER_SQL,
    "dim_seller": S.DIM_SELLER_SQL,
    "dim_product": S.DIM_PRODUCT_SQL,
    "dim_store": S.DIM_STORE_SQL,
    "dim_supplier": S.DIM_SUPPLIER_SQL,
    "fact_sales": S.FACT_SALES_SQL,
}



def report_sql(name: str) -> str:
    return getattr(R, name.upper() + "_SQL")


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("table", list(STAR_SQL))
def test_star_table(spark, folder, table):
    star = S.build_star(read_wide(spark, folder))
    assert_same_rows(star[table], duck_for(folder), STAR_SQL[table])


@pytest.mark.parametrize("name", list(R.REPORTS))
def test_report(spark, folder, name):
    star = S.build_star(read_wide(spark, folder))
    assert_same_rows(R.report(star, name), duck_for(folder), report_sql(name))


def test_store_history(spark, folder):
    history = S.store_history(read_wide(spark, folder))
    assert_same_rows(history, duck_for(folder), S.STORE_HISTORY_SQL)
