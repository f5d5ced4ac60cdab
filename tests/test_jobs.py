"""The longer jobs on the smallest tables, against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from astrolabe.plans import grids, shapes


@pytest.fixture(scope="module")
def clusters(spark, tiny):
    rows = shapes.labelled_points(spark, tiny).collect()
    return {c: np.array([r.x for r in rows if r.cluster == c]) for c in {r.cluster for r in rows}}


def test_profiles_measure_every_cluster(spark, tiny, clusters, tmp_path):
    found = {r.cluster: r for r in shapes.cluster_profiles(spark, tiny).collect()}
    assert found.keys() == clusters.keys()
    for cluster, x in clusters.items():
        row, distance = found[cluster], np.linalg.norm(x - x.mean(axis=0), axis=1)
        values = np.linalg.eigvalsh(np.cov(x.T))[::-1]
        assert row.n == len(x) and np.allclose(row.centroid, x.mean(axis=0)) and np.allclose(row.variances, x.var(axis=0, ddof=1))
        assert np.allclose([row.mean_distance, row.std_distance], [distance.mean(), distance.std()])
        assert np.allclose(row.shares, values / values.sum(), atol=1e-9)
        assert row.dimension == 1 + int((np.cumsum(values) < 0.95 * values.sum()).sum())
    written = {r.cluster: r for r in shapes.write_cluster_profiles(spark, tiny, str(tmp_path / "profiles")).collect()}
    assert {c: r.n for c, r in written.items()} == {c: r.n for c, r in found.items()}
    assert all(np.allclose(r.shares, found[c].shares) for c, r in written.items())


def test_lines_span_the_first_axis(spark, tiny, clusters):
    for row in shapes.line_fit(spark, tiny).collect():
        length, direction = [row[name] for name in row.asDict() if name not in ("cluster", "direction")][0], np.array(row.direction)
        scores = clusters[row.cluster] @ direction
        assert np.isclose(np.linalg.norm(direction), 1) and np.isclose(length, scores.max() - scores.min())
        assert np.isclose(scores.var(ddof=1), np.linalg.eigvalsh(np.cov(clusters[row.cluster].T))[-1])


def test_filled_plates_have_no_gaps_and_keep_their_readings(spark, tiny, tmp_path):
    report = grids.plate_gap_fill(spark, tiny, str(tmp_path)).collect()
    cells = {(r.grid_id, r.i, r.j): r.value for r in spark.read.parquet(str(tmp_path / "cells")).collect()}
    before = {(r.grid_id, r.i, r.j): r.value for r in spark.read.parquet(f"{tiny}/plate_cells.parquet").collect()}
    assert cells.keys() == before.keys() and None not in cells.values()
    assert all(cells[key] == value for key, value in before.items() if value is not None)
    assert sum(r.n_cells for r in report) == len(cells) and sum(r.n_gaps for r in report) == sum(v is None for v in before.values())
