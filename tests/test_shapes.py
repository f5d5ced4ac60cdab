"""Cluster geometry on a hand-built box and NumPy oracles for the decompositions."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from astrolabe.operators import clustering, geometry
from astrolabe.plans import shapes

BOX = [
    [10.0 + a, 10.0 + b, 10.0 + c, 10.0, 10.0, 10.0]
    for a, b, c in itertools.product((-3.0, 3.0), (-2.0, 2.0), (-1.0, 1.0))
]


@pytest.fixture()
def box(spark):
    rows = [(i, 0, x) for i, x in enumerate(BOX)]
    return spark.createDataFrame(rows, "point_id long, cluster int, x array<double>")


def test_box_moments(box):
    m = geometry.cluster_moments(box).collect()[0]
    assert m["centroid"] == pytest.approx([10.0] * 6)
    assert m["variances"] == pytest.approx([72 / 7, 32 / 7, 8 / 7, 0, 0, 0])


def test_box_pca_measurements(box):
    pca = geometry.group_pca(geometry.group_covariance(box))
    rows = sorted(pca.collect(), key=lambda r: r["pc"])
    assert [r["eigenvalue"] for r in rows] == pytest.approx([72 / 7, 32 / 7, 8 / 7, 0, 0, 0], abs=1e-9)
    for axis in range(3):
        assert abs(rows[axis]["loading"][axis]) == pytest.approx(1.0)
    svd = sorted(geometry.group_svd(pca).collect(), key=lambda r: r["k"])
    assert [r["singular_value"] ** 2 for r in svd] == pytest.approx([72, 32, 8, 0, 0, 0], abs=1e-9)
    shares = sorted(geometry.explained_variance(pca).collect(), key=lambda r: r["pc"])
    assert [r["share"] for r in shares] == pytest.approx([9 / 14, 4 / 14, 1 / 14, 0, 0, 0], abs=1e-12)
    assert geometry.intrinsic_dimension(pca, 0.95).collect()[0]["dimension"] == 3
    scored = geometry.pca_scores(box, geometry.basis_wide(pca))
    ext = {r["pc"]: r["extent"] for r in geometry.principal_extents(scored, 3).collect()}
    assert [ext[1], ext[2], ext[3]] == pytest.approx([6, 4, 2])
    angles = {(r["axis"], r["pc"]): r["angle_deg"] for r in geometry.orientation_angles(pca, 3).collect()}
    for axis in range(6):
        for pc in (1, 2, 3):
            assert angles[(axis, pc)] == pytest.approx(0.0 if axis == pc - 1 else 90.0, abs=1e-6)
    vol = geometry.ellipsoid_volume(geometry.basis_wide(pca)).collect()[0]
    assert vol["volume_raw"] == pytest.approx(568.689, abs=1e-3)


def test_box_distances(box):
    dist = geometry.with_centroid_distance(box)
    stats = geometry.radial_stats(dist).collect()[0]
    assert stats["mean_distance"] == pytest.approx(math.sqrt(14))
    assert stats["std_distance"] == pytest.approx(0.0, abs=1e-9)
    assert geometry.hypersphere_radius(dist).collect()[0]["radius"] == pytest.approx(math.sqrt(14))
    hist = {r["bin"]: r["count"] for r in geometry.radial_histogram(dist, 30).collect()}
    assert len(hist) == 30 and hist[1] == 8 and sum(hist.values()) == 8


def test_quantiles_take_the_closer_neighbour(spark):
    rows = [(0, float(i)) for i in range(1, 50)] + [(1, 7.0)]
    found = geometry.radial_quantiles(spark.createDataFrame(rows, "cluster int, d double"), (0.5, 0.9)).collect()
    by_cluster = {r["cluster"]: (r["p50"], r["p90"]) for r in found}
    assert by_cluster[0][0] in (24.0, 25.0) and by_cluster[0][1] == 44.0
    assert by_cluster[1] == (7.0, 7.0)


def test_points_are_not_shuffled_by_cluster(spark, box):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for joined in (geometry.with_centroid_distance(box), geometry.center_by_group(box, geometry.cluster_moments(box))):
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "hashpartitioning(cluster" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_box_cost_at_one_centre(box):
    assert clustering.total_squared_deviation(box, 6).collect()[0]["cost"] == pytest.approx(112.0)
    centre = clustering.mean_centre(box, 6)
    assert clustering.kmeans_cost(box, [centre]).collect()[0]["cost"] == pytest.approx(112.0)


def test_pca_matches_numpy_on_tables(spark, tiny):
    pts = shapes.labelled_points(spark, tiny)
    rows = pts.select("cluster", "x").collect()
    pca = shapes.group_pca(spark, tiny).collect()
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault(r["cluster"], []).append(r["x"])
    for c, xs in by_cluster.items():
        a = np.asarray(xs)
        if len(a) < 2:
            continue
        expected = np.sort(np.clip(np.linalg.eigvalsh(np.cov(a, rowvar=False)), 0, None))[::-1]
        got = [r["eigenvalue"] for r in sorted((r for r in pca if r["cluster"] == c), key=lambda r: r["pc"])]
        assert got == pytest.approx(expected.tolist(), rel=1e-6, abs=1e-9 * expected[0])
        loadings = np.asarray([r["loading"] for r in sorted((r for r in pca if r["cluster"] == c), key=lambda r: r["pc"])])
        assert loadings @ loadings.T == pytest.approx(np.eye(6), abs=1e-9)


def test_kmeans_from_first_points_is_lloyd(spark, tiny):
    pts = shapes.points(spark, tiny)
    rows = pts.orderBy("point_id").collect()
    init, seen = [], set()
    for r in rows:
        key = tuple(r["x"])
        if key not in seen:
            seen.add(key)
            init.append(list(key))
        if len(init) == 6:
            break
    xs = np.asarray([r["x"] for r in rows])
    centres = np.asarray(init)
    for rounds in range(1, 101):
        labels = np.argmin(((xs[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
        new = np.asarray([xs[labels == c].mean(axis=0) if np.any(labels == c) else centres[c] for c in range(6)])
        moved = np.max(np.sqrt(((new - centres) ** 2).sum(axis=1)))
        centres = new
        if moved <= 1e-4:
            break
    got = sorted(shapes.kmeans_fit_from_init(spark, tiny).collect(), key=lambda r: r["cluster"])
    assert [r["rounds"] for r in got] == [rounds] * 6
    for r in got:
        assert r["center"] == pytest.approx(centres[r["cluster"]].tolist(), rel=1e-9, abs=1e-9)
        assert r["size"] == int(np.sum(labels == r["cluster"]))


def test_kmeans_fit_centres_are_means_of_their_points(spark, tiny):
    got = shapes.kmeans_fit(spark, tiny).collect()
    centres = [r["center"] for r in sorted(got, key=lambda r: r["cluster"])]
    assert centres == sorted(centres)
    xs = np.asarray([r["x"] for r in shapes.points(spark, tiny).collect()])
    labels = np.argmin(((xs[:, None, :] - np.asarray(centres)[None]) ** 2).sum(axis=2), axis=1)
    assert sum(r["size"] for r in got) == len(xs)
    for r in got:
        members = xs[labels == r["cluster"]]
        assert len(members) == r["size"] > 0
        assert np.max(np.abs(members.mean(axis=0) - np.asarray(r["center"]))) <= 1e-3


def test_fits_that_share_their_rounds_end_like_single_ones(spark, tiny):
    pts = shapes.points(spark, tiny).cache()
    starts = [clustering.first_distinct_points(pts, k) for k in (2, 5)]
    together = clustering.lloyd_together(pts, starts, 1e-9, 100)
    for start, centres in zip(starts, together):
        np.testing.assert_allclose(centres, clustering.lloyd(pts, start, 1e-9, 100)[0], rtol=1e-9, atol=1e-9)
    assert [len(centres) for centres in clustering.kmeans_fits(pts, [2, 3])] == [2, 3]
    pts.unpersist()


def test_left_singular_vectors_give_back_the_centred_points(spark):
    draw = np.random.default_rng(8)
    x = draw.standard_normal((80, 6)) * [9, 5, 3, 1, 0.5, 0]
    rows = [(i, 0, [float(v) for v in p]) for i, p in enumerate(x)] + [(100, 1, [1.0] * 6)]
    points = spark.createDataFrame(rows, "point_id long, cluster int, x array<double>")
    summary = geometry.cluster_summary(points)
    pca = geometry.group_pca(geometry.covariance_from_summary(summary))
    found = {r.point_id: r.u for r in geometry.left_singular_vectors(points, summary, pca).collect()}
    assert found.pop(100) == [None] * 6
    assert all(u[5] is None for u in found.values())
    u = np.array([found[i][:5] for i in range(80)])
    svd = {r.k: r for r in geometry.group_svd(pca).where("cluster = 0").collect()}
    back = u @ np.diag([svd[k].singular_value for k in range(1, 6)]) @ np.array([svd[k].v for k in range(1, 6)])
    assert np.allclose(u.T @ u, np.eye(5), atol=1e-9) and np.allclose(back, x - x.mean(axis=0), atol=1e-9)
