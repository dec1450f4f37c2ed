from fractions import Fraction

import numpy as np
import pytest

from fleetlens.llm import whitening as wh

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_counts_and_eigenpairs_match_a_full_decomposition():
    draw = np.random.default_rng(3)
    for size in (1, 2, 7, 40):
        x = draw.standard_normal((2 * size + 3, size)) * np.linspace(1, 3, size)
        matrix = x.T @ x / len(x)
        exact = np.linalg.eigvalsh(matrix)[::-1]
        for shift in (-1.0, 0.5, float(exact.mean()), 100.0):
            assert wh.count_above(matrix, shift) == (exact > shift).sum()
        values, vectors = wh.leading_eigenpairs(matrix, 16)
        np.testing.assert_allclose(values, exact[:16], rtol=1e-12)
        np.testing.assert_allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-11)


@pytest.mark.parametrize("diagonal, expected", [([2, 2, 1, 0], [2, 2, 1]), ([0, 0], []), ([5, 5, 5], [5, 5, 5])])
def test_equal_and_zero_eigenvalues(diagonal, expected):
    values, vectors = wh.leading_eigenpairs(np.diag(np.array(diagonal, dtype=float)), 16)
    np.testing.assert_allclose(values, expected)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(expected)), atol=1e-12)


def test_two_rows_as_pivot():
    assert wh.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_whitened_rows_match_exact_arithmetic(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.standard_normal((300, 20)) * np.linspace(0.2, 1, 20)).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(900 + i, vectors[0].tolist(), 1) for i in range(200)]
    odd = [(-1, None, 0), (-2, [], 0), (-3, [float("nan")] * 20, 0), (-4, [None] + [0.0] * 19, 0), (-5, [float("inf")] * 20, 0), (-6, [1.0], 0)]
    out = wh.whitened_embeddings(spark.createDataFrame(rows + odd, SCHEMA)).toPandas()
    assert len(out) == 500 * 16 and set(out.n) == {len({tuple(np.floor(64.0 * v)) for v in vectors})} and out.identity_error.max() < 1e-9

    x = np.floor(64 * vectors.astype(float)).astype(int) + wh.SHIFT
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), [int(s) for s in distinct.sum(axis=0)]
    covariance = np.cov(distinct.T.astype(float), bias=True)
    values, axes = np.linalg.eigh(covariance)
    expected = (x - distinct.mean(axis=0)) @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    table = out.pivot(index="vec_id", columns="component", values="whitened")
    actual = table.loc[range(300)].to_numpy()
    actual *= np.sign((actual * expected).sum(axis=0))
    np.testing.assert_allclose(actual, expected, atol=1e-8)
    assert (table.loc[range(900, 1100)].to_numpy() == table.loc[0].to_numpy()).all()
    for i in (0, 7):
        assert out[out.vec_id == i].deviation.unique().tolist() == [sum(int((Fraction(n) * int(a) - s) ** 2) for a, s in zip(x[i], sums))]
    np.testing.assert_allclose(out[out.vec_id == 0].sort_values("component").explained, values[::-1][:16] / values.sum(), rtol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]])
def test_nothing_to_whiten(spark, rows):
    assert wh.whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_fewer_directions_than_dimensions(spark):
    rows = [(i, [float(i), 2.0 * i, 1.0], 0) for i in range(5)]
    out = wh.whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component for r in out} == {1} and abs(out[0].explained - 1) < 1e-9
