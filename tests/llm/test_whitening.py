"""Whitening against numpy's eigenvectors, with small variances around a large mean."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm.whitening import exact_deviation, pivoted_cholesky, rotate_to_orthogonal, whiten


def table(spark, points, extra=()):
    rows = [(k, p) for k, p in enumerate(np.asarray(points).tolist())] + list(extra)
    return spark.createDataFrame([(k, p, "x", k) for k, p in rows], "vec_id long, embedding array<long>, component string, n long")


def test_components_and_coordinates(spark):
    rng = np.random.default_rng(2)
    points = np.floor(rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * 300).astype(np.int64) + 10**9
    bad = [(1000, None), (1001, []), (1002, [1, None] + [3] * 10), (1003, [5, 6])]
    found = whiten(table(spark, points, bad).repartition(5)).toPandas().sort_values(["vec_id", "component"])
    assert found["vec_id"].tolist() == [k for k in range(400) for _ in range(8)]
    assert found["component"].tolist() == list(range(1, 9)) * 400
    assert set(found["n"]) == {400} and found["identity_error"].max() < 1e-9
    centre = points - points.mean(axis=0)
    values, vectors = np.linalg.eigh(centre.T @ centre / 400)
    expected = (centre @ vectors[:, ::-1] / np.sqrt(values[::-1]))[:, :8]
    got = found["whitened"].to_numpy().reshape(-1, 8)
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)
    assert np.allclose(found["explained"][:8], values[::-1][:8] / values.sum(), rtol=1e-9)
    sums = points.sum(axis=0).tolist()
    exact = [sum((400 * x - s) ** 2 for x, s in zip(point, sums)) for point in points.tolist()]
    assert [int(d) for d in found["deviation"][::8]] == exact


def test_vectors_that_vary_in_few_directions(spark):
    points = [[k, 2 * k, 7, -k] for k in range(9)] + [[4, 8, 7, -4]] * 20
    found = whiten(table(spark, points)).toPandas()
    assert set(found["component"]) == {1} and len(found) == 29
    assert found["explained"].iloc[0] == pytest.approx(1) and found["identity_error"].iloc[0] < 1e-12


@pytest.mark.parametrize("points", [[], [[1, 2, 3]], [[1, 2, 3]] * 5])
def test_no_variance_gives_no_rows(spark, points):
    found = whiten(table(spark, points))
    assert found.count() == 0 and found.columns[:3] == ["vec_id", "component", "n"]


def test_factor_and_rotation_of_a_matrix_without_full_rank():
    half = np.random.default_rng(3).normal(size=(9, 5)) * [1e6, 1, 1, 1e-3, 1]
    matrix = half @ half.T
    factor = pivoted_cholesky(matrix)
    assert np.allclose(factor @ factor.T, matrix, atol=1e-12 * np.abs(matrix).max())
    columns = rotate_to_orthogonal(factor)
    lengths = np.sort((columns**2).sum(axis=0))[::-1][:4]
    assert np.allclose(lengths, np.linalg.eigvalsh(matrix)[::-1][:4], rtol=1e-9, atol=1e-3)


def test_deviation_beyond_a_long_stays_exact():
    points = np.array([[3 * 10**12, 0], [0, 10**12]])
    rows, sums = 10**6, [5 * 10**17, 1]
    expected = [sum((rows * x - s) ** 2 for x, s in zip(point, sums)) for point in points.tolist()]
    assert [int(d.as_py()) if d.as_py() is not None else None for d in exact_deviation(points, rows, sums)] == expected
