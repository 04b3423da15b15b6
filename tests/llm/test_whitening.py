"""Whitening against plain linear algebra.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from coinfold.llm import whitening

VECTORS = "label int, vec_id long, vector array<double>"


def test_whitening_equals_plain_linear_algebra(spark):
    numbers = np.random.default_rng(1)
    vectors = numbers.normal(size=(300, 12)) * np.linspace(1, 3, 12)
    vectors[:40] = vectors[0]
    bad = [None, [], [float("nan")] * 12, [float("inf")] + [0.0] * 11, [None] + [0.0] * 11, [1.0] * 5, [1e300] * 12]
    rows = [(0, k, v.tolist()) for k, v in enumerate(vectors)] + [(0, 900 + k, v) for k, v in enumerate(bad)] + [(1, None, vectors[9].tolist())]
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS)).toPandas()
    assert len(found) == 4 * 301 and found.vec_id.isna().sum() == 4 and found.identity_error.max() < 1e-9
    whole = np.floor(vectors * 256).astype(int)
    fit = np.unique(whole, axis=0)
    assert (found.n == len(fit)).all()
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    for k in range(4):
        own = found[(found.component == k + 1) & found.vec_id.notna()].sort_values("vec_id")
        expected = (whole - fit.mean(axis=0)) @ directions[:, -1 - k] / values[-1 - k] ** 0.5
        assert np.abs(np.abs(own.whitened) - np.abs(expected)).max() < 1e-9
        assert own.explained.iloc[0] == pytest.approx(values[-1 - k] / values.sum(), rel=1e-12)
        assert own.deviation.tolist() == ((len(fit) * whole - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_equal_variances_and_few_dimensions(spark):
    cube = [(0, k, [float(k & 1), float(k >> 1 & 1), float(k >> 2)]) for k in range(8)]
    found = whitening.whiten(spark.createDataFrame(cube, VECTORS)).toPandas()
    assert len(found) == 24 and found.identity_error.max() < 1e-9 and found.explained.round(9).eq(round(1 / 3, 9)).all()


def test_tables_without_variance_have_no_components(spark):
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(0, 1, [1.0, 2.0])] * 3, VECTORS)).count() == 0


def test_characteristic_polynomial_is_exact(spark):
    diagonal = np.diag([0, 3, 3, 10**20]).astype(object)
    turn = np.array([[1, 0, 0, 0], [2, 1, 0, 0], [0, 5, 1, 0], [1, 1, 4, 1]], object)
    back = np.array([[1, 0, 0, 0], [-2, 1, 0, 0], [10, -5, 1, 0], [-39, 19, -4, 1]], object)
    found = whitening.characteristic_polynomial(spark, turn @ diagonal @ back)
    assert found == [1, -6 - 10**20, 9 + 6 * 10**20, -9 * 10**20, 0]
    assert whitening.largest_roots(found, 4, 10**20 + 6) == [10**20, 3, 3, 0]
