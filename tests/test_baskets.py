"""Products bought by the same customers, against reference SQL and a count of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from sales_star.operators.pairs import shared_owners
from sales_star.plans import baskets
from sales_star.plans.star import build_star
from sales_star.sources.tables import read_wide

from .compare import assert_same_rows, normalise
from .conftest import duck_for


@pytest.mark.parametrize("source", ["sf0001", "odd"])
@pytest.mark.parametrize("slice_items", [4, 512])
def test_bought_together(spark, source, slice_items, request):
    folder = request.getfixturevalue(source)
    found = baskets.bought_together(build_star(read_wide(spark, folder), ()), slice_items=slice_items)
    assert_same_rows(found, duck_for(folder), baskets.BOUGHT_TOGETHER_SQL, ["product_id", "rank", "other_product_id", "both_customers", "lift"])


def test_one_customer_who_bought_every_product(spark):
    draw = random.Random(3)
    held = {0: set(range(120)), 1: {5}} | {c: set(draw.sample(range(120), draw.randint(1, 9))) for c in range(2, 60)}
    expected = Counter(pair for items in held.values() for pair in combinations(sorted(items), 2))
    rows = spark.createDataFrame([(c, i) for c, items in held.items() for i in items], "customer int, product int")
    for slice_items in (1, 7, 1000):
        found = shared_owners(rows, "customer", "product", slice_items)
        assert normalise(found.collect()) == normalise((a, b, n) for (a, b), n in expected.items())
    assert shared_owners(rows.where("false"), "customer", "product").count() == 0
