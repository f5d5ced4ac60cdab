"""Sums over the keys around each key, against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from astrolabe.operators import proximity

TOLERANCES = {"ra": 0.2, "dec": 0.2, "freq": 0.2}


def _keys(spark, rows):
    return spark.createDataFrame(rows, "ra double, dec double, freq double, n_signals long, first_t double, last_t double")


def _made_up_rows(count, seed):
    """A crowded source, a thin band across several sky blocks, and keys exactly a tolerance apart."""
    draw = np.random.default_rng(seed)
    crowd = np.round(draw.normal([10.0, -5.0, 500.0], 0.15, (count, 3)), 3)
    band = np.round(draw.uniform([0.0, 0.0, 450.0], [20.0, 0.3, 450.3], (count, 3)), 3)
    edge = np.array([[30 + 0.2 * i, 1.0, 400.0] for i in range(20)])
    points = np.unique(np.concatenate([crowd, band, edge]), axis=0).tolist()
    times = [None if i % 7 == 0 else float("nan") if i % 31 == 0 else draw.normal() * 100 for i in range(len(points))]
    return [(*point, int(draw.integers(1, 5)), t, t) for point, t in zip(points, times)]


def _expected(heads, keys):
    rank = lambda t: (t != t, t)
    found = {}
    for head in heads:
        near = [k for k in keys if all(abs(a - b) < 0.2 for a, b in zip(head[:3], k[:3]))]
        times = sorted((k[4] for k in near if k[4] is not None), key=rank)
        if near:
            found[head[:3]] = (head[3], sum(k[3] for k in near), repr(times[0]) if times else None, repr(times[-1]) if times else None)
    return found


def test_a_crowded_source_makes_no_row_for_each_pair(spark):
    keys = spark.range(300_000).selectExpr("10 + id * 1e-7 ra", "5D dec", "500D freq", "1L n_signals", "double(id) first_t", "double(id) last_t")
    stats = proximity.source_statistics(None, TOLERANCES, keys=keys)
    assert "Join" not in stats._jdf.queryExecution().executedPlan().toString()
    assert stats.selectExpr("count(*)", "min(match_count)", "min(first_t)", "max(last_t)").first()[:] == (300_000, 300_000, 0.0, 299_999.0)
