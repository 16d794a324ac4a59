import numpy as np
import pytest

from postlake.llm.embedding_whitening import leading_components, whiten


@pytest.mark.parametrize("kind", ["spread", "one direction", "equal", "decaying", "zero"])
@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_components_are_eigenvectors(kind, size):
    x = np.random.default_rng(size).standard_normal((100, size))
    if kind == "one direction":
        x = np.repeat(x[:, :1], size, 1)
    if kind == "decaying":
        x *= np.logspace(0, -4, size)
    matrix = {"equal": 3 * np.eye(size), "zero": np.zeros((size, size))}.get(kind, x.T @ x)
    values, vectors = leading_components(matrix, 8)
    want = np.linalg.eigvalsh(matrix)[::-1][:8]
    scale = max(want[0], 1e-300)
    assert np.abs(values - want).max() <= 1e-13 * scale
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() <= 1e-12 * scale
    real = vectors[want > 1e-9 * scale]
    assert np.abs(real @ real.T - np.eye(len(real))).max(initial=0) < 1e-11


def test_whole_numbers_far_from_zero(spark):
    rng = np.random.default_rng(1)
    x = (rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12)) * 50 + 1e6).astype(int)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(None, x[0].tolist())]
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [1, 2])]
    got = whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>")).toPandas()
    x = np.vstack([x, x[:1]])
    n, sums = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - sums / n) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert len(got) == 8 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    by_row = got[got.vec_id.notna()].sort_values(["vec_id", "component"])
    assert np.abs(np.abs(by_row.whitened.to_numpy().reshape(-1, 8)) - np.abs(want[:-1])).max() < 1e-8
    assert by_row.deviation.tolist() == np.repeat(((n * x - sums) ** 2).sum(1)[:-1], 8).tolist()
    assert np.allclose(by_row.explained[:8], values[::-1][:8] / values.sum())


def test_fractions_equal_rows_and_empty_table(spark):
    rows = [("a", [0.5, float(i), float(-i)]) for i in range(5)] + [("b", [float("nan"), 1.0, 2.0]), ("c", [float("inf"), 1.0, 2.0])]
    df = spark.createDataFrame(rows, "n string, deviation array<double>")  # names like those of the results
    df = df.withColumnRenamed("n", "key").withColumnRenamed("deviation", "vector")
    got = whiten(df, "key", "vector").collect()
    assert [r.component for r in got] == [1] * 5 and abs(got[0].explained - 1) < 1e-12
    assert np.allclose(sorted(abs(r.whitened) for r in got), [0, 0.5**0.5, 0.5**0.5, 2**0.5, 2**0.5])
    assert whiten(df.where("vector[1] = 2"), "key", "vector").count() == 0  # no variance, no component
    assert whiten(df.limit(0), "key", "vector").count() == 0


def test_deviation_beyond_long_is_null(spark):
    df = spark.createDataFrame([(1, [0]), (2, [1 << 40])], "vec_id long, embedding array<long>")
    assert [r.deviation for r in whiten(df).collect()] == [None, None]
