"""Grid smoothing and gap filling against a whole-grid NumPy iteration."""

from __future__ import annotations

import numpy as np
import pytest

from astrolabe.operators import grid
from astrolabe.plans import grids


def golden(spark):
    """4 x 4: row 0 and column 0 at 0, the rest of row 3 and column 3 at 100, interior gaps."""
    rows = []
    for i in range(4):
        for j in range(4):
            if i == 0 or j == 0:
                v = 0.0
            elif i == 3 or j == 3:
                v = 100.0
            else:
                v = None
            rows.append((1, i, j, v))
    return spark.createDataFrame(rows, "grid_id long, i int, j int, value double")


def test_golden_gap_fill(spark):
    filled, summary = grid.fill_gaps(golden(spark), tol=0.01)
    vals = {(r["i"], r["j"]): r["value"] for r in filled.collect() if r["filled"]}
    rep = summary.collect()[0]
    assert rep["sweeps"] == 13 and rep["converged"]
    assert vals[(1, 1)] == pytest.approx(25, abs=0.01)
    assert vals[(2, 2)] == pytest.approx(75, abs=0.01)


def test_golden_sweeps(spark):
    # The first sweep changes a gap by 50, the second by 12.5.
    for tol, sweeps, expected in ((60.0, 1, (0, 25, 25, 50)), (20.0, 2, (12.5, 37.5, 37.5, 62.5))):
        filled, summary = grid.fill_gaps(golden(spark), tol=tol)
        vals = {(r["i"], r["j"]): r["value"] for r in filled.collect()}
        assert summary.collect()[0]["sweeps"] == sweeps
        assert (vals[(1, 1)], vals[(1, 2)], vals[(2, 1)], vals[(2, 2)]) == pytest.approx(expected)


def test_golden_harmonic(spark):
    vals = {(r["i"], r["j"]): r["value"] for r in grid.harmonic_fill(golden(spark)).collect()}
    assert (vals[(1, 1)], vals[(1, 2)], vals[(2, 1)], vals[(2, 2)]) == pytest.approx((25, 50, 50, 75))


def numpy_fill(cells, tol=0.01, cap=100_000):
    """Whole-grid Jacobi over a dict (i, j) -> value|None, gaps from 0; returns (values, sweeps)."""
    gaps = [k for k, v in cells.items() if v is None]
    cur = {k: (0.0 if v is None else v) for k, v in cells.items()}
    if not gaps:
        return cur, 0
    for sweep in range(1, cap + 1):
        new = dict(cur)
        change = 0.0
        for i, j in gaps:
            nbrs = [cur[n] for n in ((i + 1, j), (i - 1, j), (i, j + 1), (i, j - 1)) if n in cur]
            new[(i, j)] = sum(nbrs) / len(nbrs) if nbrs else 0.0
            change = max(change, abs(new[(i, j)] - cur[(i, j)]))
        cur = new
        if change <= tol:
            return cur, sweep
    return cur, cap


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_gap_fill_matches_whole_grid_iteration(spark, request, which):
    tiny = request.getfixturevalue(which)
    table = grids.cells(spark, tiny).collect()
    by_grid = {}
    for r in table:
        by_grid.setdefault(r["grid_id"], {})[(r["i"], r["j"])] = r["value"]
    got = grids.grid_fill_gaps(spark, tiny).collect()
    for g, cells in by_grid.items():
        expected, sweeps = numpy_fill(cells)
        rows = [r for r in got if r["grid_id"] == g]
        assert len(rows) == len(cells)
        for r in rows:
            assert r["sweeps"] == sweeps
            assert r["filled"] == (cells[(r["i"], r["j"])] is None)
            assert r["value"] == pytest.approx(expected[(r["i"], r["j"])], rel=1e-6, abs=1e-9)


def test_harmonic_fill_is_steady(spark, tiny):
    table = grids.cells(spark, tiny).collect()
    values = {(r["grid_id"], r["i"], r["j"]): r["value"] for r in table}
    for r in grids.grid_harmonic_fill(spark, tiny).collect():
        values[(r["grid_id"], r["i"], r["j"])] = r["value"]
    for r in grids.grid_harmonic_fill(spark, tiny).collect():
        g, i, j = r["grid_id"], r["i"], r["j"]
        nbrs = [values[(g, a, b)] for a, b in ((i + 1, j), (i - 1, j), (i, j + 1), (i, j - 1)) if (g, a, b) in values]
        if nbrs:
            assert r["value"] == pytest.approx(np.mean(nbrs), abs=1e-6)
