import numpy as np

from cornerman.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, label int, component string, n int, vector int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "x", 1, 2) for i, v in enumerate(vectors)], SCHEMA)


def test_equals_full_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    made_up = (rng.standard_normal((700, 40)) * np.linspace(1, 0.5, 40)) @ np.linalg.qr(rng.standard_normal((40, 40)))[0] + 3
    odd = [None, [None] * 40, [float("nan")] * 40, [float("inf")] * 40]
    rows = [*made_up.tolist(), made_up[0].tolist(), *odd]
    found = whiten(table(spark, rows)).toPandas().sort_values(["vec_id", "component"])

    x = np.floor(np.vstack([made_up, made_up[:1]]) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    whitened = found.whitened.to_numpy().reshape(n, 8)
    signs = np.sign((whitened * expected).sum(axis=0))
    assert np.abs(whitened * signs - expected).max() < 1e-9
    assert found.n.unique().tolist() == [n] and found.identity_error.max() < 1e-9
    assert np.allclose(found.explained.to_numpy()[:8], values[::-1][:8] / values.sum(), rtol=1e-12)
    assert [int(d) for d in found.deviation[::8]] == ((n * x - sums)**2).sum(axis=1).tolist()


def test_components_without_variance_are_left_out(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [[1.0, 2.0]] * 5)).count() == 0
    found = whiten(table(spark, [[0.0, 1.0], [2.0, 1.0], [4.0]])).collect()
    assert {r.component for r in found} == {1, 2} and len(found) == 6
    line = whiten(table(spark, [[float(i), 2.0 * i, 7.0] for i in range(9)])).collect()
    assert [r.component for r in line] == [1] * 9 and abs(line[0].explained - 1) < 1e-12


def test_deviation_beyond_64_bits_is_exact(spark):
    found = whiten(table(spark, [[1e4], *[[0.0]] * 999])).collect()
    x = [10_240_000] + [0] * 999
    assert sorted(int(r.deviation) for r in found) == sorted((1000 * v - sum(x))**2 for v in x)
