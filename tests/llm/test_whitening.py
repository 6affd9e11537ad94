import numpy as np
import pytest

from sales_star.llm import queries
from sales_star.llm.whitening import fit_whitening, identity_error, refine, usable, whiten


def spectrum(values, seed=1):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0]
    return (turn * np.array(values)) @ turn.T


@pytest.mark.parametrize(
    "values",
    [
        np.geomspace(100, 1e-3, 40),
        [5, 5 - 1e-9, 5 - 2e-9, 3, 3 - 1e-11, 1, 0.5, 0.5 - 1e-8],
        [2.0] * 6 + [1.0] * 6,
        [7.0, 0, 0, 0],
    ],
)
def test_refined_vectors_are_eigenvectors_in_double_precision(values):
    matrix = spectrum(values)
    found, axes = refine(matrix, np.linalg.eigh(matrix.astype(np.float32))[1])
    axes = axes.astype(float)
    assert np.allclose(found.astype(float), np.sort(values)[::-1], rtol=0, atol=1e-14 * np.max(values) * len(values))
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ axes - axes * found.astype(float)).max() < 1e-14 * np.max(values) * len(values)


def test_close_eigenvalues_get_their_own_vectors():
    values = [5, 5 - 1e-7, 5 - 3e-7, 1, 1 - 1e-7]
    matrix = spectrum(values)
    _, axes = refine(matrix, np.linalg.eigh(matrix.astype(np.float32))[1])
    true = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))[0]
    assert np.abs(np.abs((axes.T @ true).astype(float)) - np.eye(5)).max() < 1e-7


def test_query_equals_a_plain_solve(spark, tmp_path):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(700, 40)) @ np.diag(np.linspace(2, 0.1, 40)) + 0.3).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(7, vectors[0].tolist(), "x"), (None, vectors[1].tolist(), "x")]
    odd = [(900, None, "x"), (901, [float("nan")] * 40, "x"), (902, [None] * 40, "x"), (903, [float("-inf")] + [0.0] * 39, "x")]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, whitened string").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_vectors(spark, str(tmp_path)).toPandas()

    x = np.floor(64 * np.array([r[1] for r in rows], dtype=np.float32).astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    y = x - sums / n
    values, axes = np.linalg.eigh(y.T @ y / n)
    values, axes = values[::-1][:32], axes[:, ::-1][:, :32]
    expected = y @ axes / np.sqrt(values)

    assert len(found) == 32 * n and set(found["component"]) == set(range(1, 33)) and set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-10 and found["identity_error"].nunique() == 1
    first = found[found["vec_id"].between(8, 699)].sort_values(["vec_id", "component"])
    got, want = first["whitened"].to_numpy().reshape(-1, 32), expected[8:700]
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-8
    assert np.allclose(first["explained"].to_numpy()[:32], values / np.trace(y.T @ y / n), rtol=1e-10)
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for i, row in enumerate(x)}
    assert all(exact[i] == d for i, d in zip(first["vec_id"], first["deviation"]))


def test_vectors_without_variance_and_empty_tables(spark):
    flat = spark.createDataFrame([(i, [3.0, 4.0]) for i in range(5)], "id long, v array<double>")
    model = fit_whitening(flat, "v")
    assert model.count == 5 and model.axes.shape == (2, 0)
    assert [r["whitened"] for r in whiten(flat, "v", model).collect()] == [[]] * 5
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], "id long, v array<double>")
    model = fit_whitening(line, "v")
    assert model.axes.shape == (2, 1) and np.allclose(model.explained, 1) and identity_error(whiten(line, "v", model)) < 1e-12
    none = flat.where("false")
    assert fit_whitening(none, "v").count == 0 and whiten(none, "v", fit_whitening(none, "v")).count() == 0
    mixed = spark.createDataFrame([(1, [1.0]), (2, None), (3, [None]), (4, [float("inf")]), (5, [])], "id long, v array<double>")
    assert {r["id"] for r in mixed.where(usable("v")).collect()} == {1, 5}
