"""Whitened vectors against a dense eigendecomposition of made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from astrolabe.llm.whitening import bidiagonalise, fixed_point, whiten


def points(kind: str, n: int = 400) -> np.ndarray:
    draw = np.random.default_rng(5)
    if kind == "equal variances":
        return np.concatenate([np.eye(6), -np.eye(6)]) * 100
    spread = {"falling": 10.0 ** -np.arange(6), "two flat": np.array([3.0, 2, 1, 1, 0, 0])}[kind]
    turn, _ = np.linalg.qr(draw.standard_normal((6, 6)))
    return np.floor(draw.standard_normal((n, 6)) * spread * 1e6) if kind == "two flat" else np.floor(draw.standard_normal((n, 6)) * spread * 1e6 @ turn)


@pytest.mark.parametrize("kind", ["falling", "two flat", "equal variances"])
def test_components_are_those_of_the_covariance(spark, kind):
    x = points(kind)
    rows = [(i, [int(v) for v in row]) for i, row in enumerate(x)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<long>").repartition(5), components=4).collect()
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1], vectors[:, ::-1]
    table = {(r.vec_id, r.component): r for r in found}
    assert len(table) == 4 * len(x)
    white = np.array([[table[i, k].whitened for k in range(1, 5)] for i in range(len(x))])
    assert np.allclose(white.T @ white / len(x), np.eye(4), atol=1e-9) and all(r.identity_error < 1e-9 for r in found)
    assert np.allclose([table[0, k].explained for k in range(1, 5)], values[:4] / values.sum(), rtol=1e-9)
    if kind == "falling":
        plain = centred @ vectors[:, :4] / np.sqrt(values[:4])
        assert np.allclose(np.abs(white), np.abs(plain), atol=1e-7)
    total = [int(v) for v in x.sum(axis=0)]
    assert all(table[i, 1].deviation == sum((len(x) * int(v) - t) ** 2 for v, t in zip(row, total)) for i, row in enumerate(x))


def test_bidiagonal_values_are_singular_values():
    x = np.random.default_rng(1).standard_normal((50, 9)) @ np.diag([5, 5, 3, 1, 1, 1, 1e-4, 0, 0])
    values, vectors = bidiagonalise(lambda w: (x.T @ (x @ w), float((x @ w) @ (x @ w))), 9)
    assert np.allclose(values, np.linalg.svd(x)[1], atol=1e-9)
    assert np.allclose(np.linalg.norm(x @ vectors, axis=0), values, atol=1e-9)


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, [0.5, 1.0]), (2, None), (3, [None, 1.0]), (4, [nan, 1.0]), (5, [float("inf"), 0.0]), (None, [0.25, 2.0]), (7, [1.0]), (1, [0.5, 1.0]), (8, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", fixed_point(F.col("embedding")).alias("embedding"), F.lit(1).alias("n"))
    found = whiten(table).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (8, 1), (8, 2)]
    assert {r.n for r in found} == {4}
    assert whiten(table.where("vec_id = 8")).count() == whiten(table.where("vec_id = 2")).count() == whiten(table.limit(0)).count() == 0
