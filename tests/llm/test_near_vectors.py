import numpy as np
from pyspark.sql import functions as F

from sales_star.llm.near_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, id string, v int"


def exact(vectors: dict, query: int, k: int) -> list:
    away = sorted((float(np.sqrt(((np.array(v) - np.array(vectors[query])) ** 2).sum())), i) for i, v in vectors.items() if i != query)
    return away[:k]


def test_finds_the_nearest_of_clustered_vectors(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(20, 32))
    made = (centres[draw.integers(0, 20, 1500)] + 0.3 * draw.normal(size=(1500, 32))).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), "a", 1) for i, v in enumerate(made)], SCHEMA)
    found = nearest_vectors(table, F.col("id") % 50 == 0, k=10).toPandas()
    vectors = dict(enumerate(made.astype(float)))
    assert found.groupby("query_id").size().eq(10).all() and found["query_id"].nunique() == 30
    hits = 0
    for query, rows in found.groupby("query_id"):
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, 11))
        assert list(zip(rows["score"], rows["vec_id"])) == sorted(zip(rows["score"], rows["vec_id"]))
        np.testing.assert_allclose(rows["score"], [np.linalg.norm(vectors[query] - vectors[i]) for i in rows["vec_id"]])
        hits += len(set(rows["vec_id"]) & {i for _, i in exact(vectors, query, 10)})
    assert hits / len(found) >= 0.9


def test_few_odd_vectors_are_all_returned_in_order(spark):
    good = {0: [1.0, 0.0], 1: [0.0, 1.0], 2: [0.0, 1.0], 3: [3.0, 0.0]}
    odd = [(4, None), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (None, [1.0, 1.0]), (9, []), (3, [3.0, 0.0])]
    table = spark.createDataFrame([(i, v, None, None) for i, v in [*good.items(), *odd]], SCHEMA)
    found = nearest_vectors(table, F.col("id") == 0, k=10).orderBy("rank").collect()
    assert [(r["score"], r["vec_id"]) for r in found] == exact(good, 0, 10)
    assert nearest_vectors(table.where("false"), F.lit(True)).count() == 0
