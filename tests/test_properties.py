"""Properties that must hold whatever the data: symmetry, partitioning, rigid motions."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from astrolabe.operators import geometry, proximity

coordinate = st.floats(min_value=-2.0, max_value=2.0, allow_nan=False).map(lambda v: round(v, 2))
signal = st.tuples(coordinate, coordinate, st.floats(0, 10).map(lambda v: round(v, 1)), coordinate)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(signal, min_size=1, max_size=40))
def test_pairs_are_symmetric_and_reflexive(spark, rows):
    df = spark.createDataFrame(rows, "ra double, dec double, t double, freq double")
    pairs = {
        (r["ra_l"], r["dec_l"], r["freq_l"], r["ra_r"], r["dec_r"], r["freq_r"]): (r["n_left"], r["n_right"])
        for r in proximity.tolerance_pairs(df).collect()
    }
    for (a, b, c, d, e, f), (nl, nr) in pairs.items():
        assert pairs[(d, e, f, a, b, c)] == (nr, nl)
    for ra, dec, _, freq in rows:
        assert (ra, dec, freq, ra, dec, freq) in pairs


def test_a_band_join_copies_few_rows_and_takes_any_finite_value(spark):
    rng = np.random.default_rng(3)
    rows = [(*map(float, rng.uniform(-50, 50, 3)),) for _ in range(2000)]
    tolerances = {"ra": 0.2, "dec": 0.2, "freq": 0.2}
    df = spark.createDataFrame(rows, "ra double, dec double, freq double")
    copies = proximity.reached_cells(df, tolerances, {a: a for a in tolerances}, ["a", "b", "c"])
    assert len(rows) <= copies.count() < 5 * len(rows)
    far = spark.createDataFrame([(1e300, -1e300, 0.0, 5.0), (1e300, -1e300, 1.0, 5.1)], "ra double, dec double, t double, freq double")
    assert proximity.tolerance_pairs(far).count() == 4


def test_statistics_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(5)
    rows = [(float(np.round(rng.uniform(0, 3), 2)), float(np.round(rng.uniform(0, 1), 2)), float(i),
             float(np.round(rng.uniform(0, 1), 2))) for i in range(400)]
    df = spark.createDataFrame(rows, "ra double, dec double, t double, freq double")
    baseline = sorted(tuple(r) for r in proximity.source_statistics(df).collect())
    for parts in (1, 3, 17):
        again = sorted(tuple(r) for r in proximity.source_statistics(df.repartition(parts)).collect())
        assert again == baseline


def _random_rotation(rng, dim):
    q, r = np.linalg.qr(rng.standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def test_extents_survive_rotation_and_translation(spark):
    rng = np.random.default_rng(11)
    base = rng.uniform(-1, 1, size=(300, 6)) * np.array([5.0, 3.0, 1.0, 0.2, 0.1, 0.05])
    moved = base @ _random_rotation(rng, 6).T + rng.uniform(-50, 50, size=6)

    def extents(points):
        df = spark.createDataFrame([(i, 0, p.tolist()) for i, p in enumerate(points)],
                                   "point_id long, cluster int, x array<double>")
        pca = geometry.group_pca(geometry.group_covariance(df))
        scored = geometry.pca_scores(df, geometry.basis_wide(pca))
        out = {r["pc"]: r["extent"] for r in geometry.principal_extents(scored, 3).collect()}
        shares = [r["share"] for r in geometry.explained_variance(pca).collect()]
        assert sum(shares) == pytest.approx(1.0)
        return [out[1], out[2], out[3]]

    assert extents(moved) == pytest.approx(extents(base), rel=1e-6)
