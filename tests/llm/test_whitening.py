"""Whitening against a dense eigendecomposition, on small vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from mensa.llm.whitening import fit_whitening, identity_error, whiten


def fitted(spark, x, components=8):
    rows = spark.createDataFrame([(i, v if v is None else [*map(int, v)], i % 3) for i, v in enumerate(x)], "id long, vector array<long>, row int")
    model = fit_whitening(rows.repartition(3), components=components)
    return rows, model


@pytest.mark.parametrize("shape", ["spread", "equal variances", "few directions"])
def test_matches_a_dense_solution(spark, shape):
    random = np.random.default_rng(3)
    x = random.normal(size=(300, 12)) * np.linspace(50, 400, 12)
    if shape == "few directions":
        x = random.integers(-9, 9, (300, 3)) @ random.integers(-9, 9, (3, 12))
    x = np.round(x) + 100_000
    if shape == "equal variances":
        x = np.concatenate([np.eye(12), -np.eye(12)]) * 500 + 100_000
    rows, model = fitted(spark, x)
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1], vectors[:, ::-1]
    n = 3 if shape == "few directions" else 8
    assert len(model.variances) == n and np.allclose(model.variances, values[:n], rtol=1e-11)
    assert np.allclose(model.explained(), values[:n] / values.sum())
    got = whiten(rows, model).orderBy("id").toPandas()
    assert list(got.columns) == ["id", "vector", "row", "whitened", "squared_distance"]
    if shape != "equal variances":
        want = centred @ vectors[:, :n] / np.sqrt(values[:n])
        found = np.stack(got.whitened)
        assert np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-9)
    exact = [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(0))) for row in x]
    assert [int(d) for d in got.squared_distance] == exact
    assert identity_error(whiten(rows, model)) < 1e-9


def test_odd_vectors(spark):
    good = [[1, 2], [3, 5], [4, 4], [1, 2]]
    rows, model = fitted(spark, good)
    more = rows.unionByName(spark.createDataFrame([(9, None, 0), (10, [1, None], 0), (11, [1], 0), (12, [], 0)], rows.schema))
    again = fit_whitening(more)
    assert again.n == 4 and again.sums == [9, 13] and np.allclose(again.variances, model.variances)
    assert {r.id for r in whiten(more, again).collect() if r.whitened is None and r.squared_distance is None} == {9, 10, 11, 12}
    for x in ([], [None], [[7, 7]] * 5):
        rows, model = fitted(spark, x)
        assert len(model.variances) == 0 and whiten(rows, model).count() == len(x)
        assert identity_error(whiten(rows, model)) == 0
