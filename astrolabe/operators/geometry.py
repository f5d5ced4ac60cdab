"""Per-cluster geometry: moments, distances to the centroid, covariance and PCA.

Every statistic is a grouped aggregate over all clusters at once, with partial
aggregation on each task, so a cluster holding a third of all points never lands in
one task. Principal axes come from the d x d covariance of each cluster: the points
are reduced to d(d+1)/2 ``covar_samp`` values per cluster by Spark, and only those
tiny matrices are eigen-decomposed, one cluster per group of ``applyInPandas``.

Centroids, bases and other per-cluster rows join back to the points. They are written
once, counted and broadcast, so that the points are not shuffled to a few cluster ids.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from astrolabe.functions.vectors import dot, elements, subtract, total
from astrolabe.operators.proximity import materialise
from astrolabe.session import ship_package

DIM = 6
# Most clusters whose rows are broadcast to the points; more are joined by a shuffle.
BROADCAST_CLUSTERS = 100_000
# Share of the largest variance up to which an axis counts as having none.
FLAT_SHARE = 1e-8


def _beside_points(clusters: DataFrame) -> DataFrame:
    """Per-cluster rows, ready to join to the points."""
    clusters = materialise(clusters)
    return F.broadcast(clusters) if clusters.count() <= BROADCAST_CLUSTERS else clusters


def cluster_moments(points: DataFrame, dim: int = DIM, by: str = "cluster", vec: str = "x") -> DataFrame:
    """Per cluster: n, centroid (axis means) and sample variances per axis."""
    v = F.col(vec)
    return points.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(v[i]) for i in range(dim)]).alias("centroid"),
        F.array(*[F.var_samp(v[i]) for i in range(dim)]).alias("variances"),
    )


def cluster_sizes(points: DataFrame, by: str = "cluster") -> DataFrame:
    return points.groupBy(by).agg(F.count(F.lit(1)).alias("n"))


def center_by_group(
    points: DataFrame, centroids: DataFrame, dim: int = DIM, by: str = "cluster", vec: str = "x"
) -> DataFrame:
    """Adds ``centered``: the point minus its cluster's centroid."""
    joined = points.join(_beside_points(centroids.select(by, "centroid")), on=by, how="inner")
    diff = F.array(*[a - b for a, b in zip(elements(vec, dim), elements("centroid", dim))])
    return joined.withColumn("centered", diff).drop("centroid")


def with_centroid_distance(
    points: DataFrame, dim: int = DIM, by: str = "cluster", vec: str = "x", centroids: DataFrame | None = None
) -> DataFrame:
    """Adds ``d``, the Euclidean distance of each point to its cluster's centroid.

    ``centroids`` may pass per-cluster rows already computed (any table with ``by`` and
    ``centroid``); otherwise they are aggregated here.
    """
    if centroids is None:
        centroids = cluster_moments(points, dim, by, vec)
    joined = points.join(_beside_points(centroids.select(by, "centroid")), on=by, how="inner")
    sq = total([(a - b) * (a - b) for a, b in zip(elements(vec, dim), elements("centroid", dim))])
    return joined.withColumn("d", F.sqrt(sq)).drop("centroid")


def radial_stats(distances: DataFrame, by: str = "cluster") -> DataFrame:
    """Mean and population standard deviation of the centroid distances."""
    return distances.groupBy(by).agg(
        F.avg("d").alias("mean_distance"), F.stddev_pop("d").alias("std_distance")
    )


def hypersphere_radius(distances: DataFrame, by: str = "cluster") -> DataFrame:
    """Mean of the strictly positive distances; null when none is positive."""
    return distances.groupBy(by).agg(F.avg(F.when(F.col("d") > 0, F.col("d"))).alias("radius"))


def radial_histogram(distances: DataFrame, bins: int = 30, by: str = "cluster") -> DataFrame:
    """Equal-width histogram of the distances per cluster; empty bins are kept.

    The last bin includes the maximum; when all distances are equal every point is
    in bin 1.
    """
    distances = materialise(distances.select(by, "d"))
    w = _beside_points(distances.groupBy(by).agg(F.min("d").alias("lo"), F.max("d").alias("hi")))
    nb = F.lit(bins)
    binned = distances.join(w, on=by, how="inner").select(
        by,
        F.when(
            F.col("hi") == F.col("lo"), F.lit(1)
        ).otherwise(
            F.least(nb, F.lit(1) + F.floor(nb * (F.col("d") - F.col("lo")) / (F.col("hi") - F.col("lo"))).cast("int"))
        ).alias("bin"),
    )
    counts = binned.groupBy(by, "bin").agg(F.count(F.lit(1)).alias("count"))
    frame = w.select(by, "lo", "hi", F.explode(F.sequence(F.lit(1), nb)).alias("bin"))
    return frame.join(counts, on=[by, "bin"], how="left").select(
        by, F.col("bin").cast("int").alias("bin"), "lo", "hi",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def radial_quantiles(
    distances: DataFrame, probabilities=(0.5, 0.9), accuracy: int = 10_000, by: str = "cluster"
) -> DataFrame:
    """Approximate quantiles of the distances; rank error at most 1/accuracy.

    In a small cluster neighbouring distances are far apart in rank. Of an approximate quantile
    and the distance below it, the one whose measured share is closer is returned.
    """
    distances = materialise(distances.select(by, "d"))
    near = distances.groupBy(by).agg(F.percentile_approx("d", list(probabilities), accuracy).alias("_q"))
    d, n = F.col("d"), F.count(F.lit(1))

    def closer(i: int, p: float):
        q = F.col("_q")[i]
        below, upto = F.count_if(d < q) / n, F.count_if(d <= q) / n
        lower = F.max(F.when(d < q, d))
        return F.when(F.abs(below - p) < F.abs(upto - p), F.coalesce(lower, F.max(q))).otherwise(F.max(q))

    return distances.join(_beside_points(near), on=by).groupBy(by).agg(
        *[closer(i, p).alias(f"p{int(round(p * 100))}") for i, p in enumerate(probabilities)]
    )


def cluster_summary(points: DataFrame, dim: int = DIM, by: str = "cluster", vec: str = "x") -> DataFrame:
    """Every first- and second-moment statistic of each cluster in one aggregate.

    Columns: ``n``, ``centroid``, ``variances`` and ``c<a>_<b>``, the sample covariance
    of axes a <= b. One pass over the points serves centroids, variances and PCA.
    """
    v = F.col(vec)
    pairs = [(a, b) for a in range(dim) for b in range(a, dim)]
    return points.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(v[i]) for i in range(dim)]).alias("centroid"),
        F.array(*[F.var_samp(v[i]) for i in range(dim)]).alias("variances"),
        *[F.covar_samp(v[a], v[b]).alias(f"c{a}_{b}") for a, b in pairs],
    )


def covariance_from_summary(summary: DataFrame, dim: int = DIM, by: str = "cluster") -> DataFrame:
    """The full d x d covariance per cluster as (by, a, b, n, covariance) rows."""
    cells = []
    for a in range(dim):
        for b in range(dim):
            lo, hi = min(a, b), max(a, b)
            cells.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"c{lo}_{hi}").alias("covariance")))
    return summary.select(by, "n", F.inline(F.array(*cells))).select(by, "a", "b", "n", "covariance")


def group_covariance(points: DataFrame, dim: int = DIM, by: str = "cluster", vec: str = "x") -> DataFrame:
    """Sample covariance of every axis pair per cluster, as (by, a, b, n, covariance).

    One aggregate computes the d(d+1)/2 distinct pairs; the mirror half is added
    by a narrow explode. A one-point cluster has null covariances.
    """
    return covariance_from_summary(cluster_summary(points, dim, by, vec), dim, by)


def _eigen_frame(by: str, dim: int):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        key = pdf[by].iloc[0]
        n = int(pdf["n"].iloc[0])
        pcs = list(range(1, dim + 1))
        if pdf["covariance"].isna().any():
            return pd.DataFrame({by: key, "pc": pcs, "n": n, "eigenvalue": [None] * dim, "loading": [None] * dim})
        m = np.zeros((dim, dim))
        m[pdf["a"].to_numpy(), pdf["b"].to_numpy()] = pdf["covariance"].to_numpy()
        m = (m + m.T) / 2.0
        values, vectors = np.linalg.eigh(m)
        order = np.argsort(values)[::-1]
        values = np.clip(values[order], 0.0, None)
        vectors = vectors[:, order]
        loadings = []
        for k in range(dim):
            col = vectors[:, k]
            if col[np.argmax(np.abs(col))] < 0:
                col = -col
            loadings.append(col.tolist())
        return pd.DataFrame({by: key, "pc": pcs, "n": n, "eigenvalue": values.tolist(), "loading": loadings})

    return solve


def group_pca(covariance: DataFrame, dim: int = DIM, by: str = "cluster") -> DataFrame:
    """Principal axes per cluster from its covariance rows.

    Eigenvalues descend and are clamped at 0; each loading is a unit vector whose
    largest-magnitude element is positive. A one-point cluster gives null rows.
    Each group is one d x d matrix, whatever the cluster's size.
    """
    ship_package(covariance.sparkSession)
    key_type = covariance.schema[by].dataType.simpleString()
    schema = f"{by} {key_type}, pc int, n long, eigenvalue double, loading array<double>"
    return covariance.groupBy(by).applyInPandas(_eigen_frame(by, dim), schema=schema)


def basis_wide(pca: DataFrame, by: str = "cluster") -> DataFrame:
    """One row per cluster: n, eigenvalues and loadings as arrays ordered by pc."""
    return pca.groupBy(by).agg(
        F.max("n").alias("n"),
        F.transform(F.array_sort(F.collect_list(F.struct("pc", "eigenvalue"))), lambda s: s["eigenvalue"]).alias("eigenvalues"),
        F.transform(F.array_sort(F.collect_list(F.struct("pc", "loading"))), lambda s: s["loading"]).alias("loadings"),
    )


def pca_scores(points: DataFrame, basis: DataFrame, dim: int = DIM, by: str = "cluster", vec: str = "x") -> DataFrame:
    """Adds ``scores``: the uncentred point's dot product with each loading."""
    joined = points.join(_beside_points(basis.select(by, "loadings")), on=by, how="inner")
    scores = [dot(vec, F.col("loadings")[k], dim) for k in range(dim)]
    return joined.withColumn(
        "scores", F.when(F.col("loadings")[0].isNotNull(), F.array(*scores))
    ).drop("loadings")


def principal_extents(scored: DataFrame, k: int = 3, by: str = "cluster") -> DataFrame:
    """Greatest minus least score on each of the first k components, as (by, pc, extent)."""
    agg = scored.groupBy(by).agg(
        *[(F.max(F.col("scores")[i]) - F.min(F.col("scores")[i])).alias(f"e{i + 1}") for i in range(k)]
    )
    cells = F.array(*[F.struct(F.lit(i + 1).alias("pc"), F.col(f"e{i + 1}").alias("extent")) for i in range(k)])
    return agg.select(by, F.inline(cells))


def explained_variance(pca: DataFrame, by: str = "cluster") -> DataFrame:
    """Each component's share of the cluster's variance, and the running total."""
    whole = Window.partitionBy(by)
    running = Window.partitionBy(by).orderBy("pc").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tot = F.sum("eigenvalue").over(whole)
    valid = tot > 0
    return pca.select(
        by,
        "pc",
        F.when(valid, F.col("eigenvalue") / tot).alias("share"),
        F.when(valid, F.sum("eigenvalue").over(running) / tot).alias("cumulative_share"),
    )


def intrinsic_dimension(pca: DataFrame, threshold: float = 0.95, by: str = "cluster") -> DataFrame:
    """The fewest components whose eigenvalues reach ``threshold`` of the total."""
    whole = Window.partitionBy(by)
    running = Window.partitionBy(by).orderBy("pc").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = pca.select(
        by, "pc", F.sum("eigenvalue").over(running).alias("run"), F.sum("eigenvalue").over(whole).alias("tot")
    )
    reached = F.when((F.col("tot") > 0) & (F.col("run") >= F.lit(threshold) * F.col("tot")), F.col("pc"))
    return ranked.groupBy(by).agg(F.min(reached).cast("int").alias("dimension"))


def orientation_angles(pca: DataFrame, k: int = 3, dim: int = DIM, by: str = "cluster") -> DataFrame:
    """Angle in degrees between each original axis and each of the first k axes."""
    top = pca.filter(F.col("pc") <= k)
    exploded = top.select(by, "pc", F.posexplode("loading").alias("axis", "cos"))
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("cos")))
    return exploded.select(
        by, F.col("axis").cast("int").alias("axis"), "pc", F.degrees(F.acos(clamped)).alias("angle_deg")
    )


def ellipsoid_volume(basis: DataFrame, by: str = "cluster") -> DataFrame:
    """Volumes from the three largest eigenvalues: raw singular values and true semi-axes."""
    ev = [F.col("eigenvalues")[i] for i in range(3)]
    nm1 = F.col("n") - F.lit(1)
    raw = F.lit(4.0 / 3.0 * math.pi)
    true = F.lit(4.0 / 3.0 * math.pi)
    for e in ev:
        raw = raw * F.sqrt(nm1 * e)
        true = true * F.sqrt(F.lit(5.0) * e)
    return basis.select(by, raw.alias("volume_raw"), true.alias("volume"))


def left_singular_vectors(points: DataFrame, summary: DataFrame, pca: DataFrame, dim: int = DIM, by: str = "cluster", vec: str = "x") -> DataFrame:
    """Adds ``u``: each point's row of U in the decomposition of its centred cluster.

    An entry is null where the cluster has (nearly) no variance along the axis, as the direction of U is then
    arbitrary. ``summary`` comes from :func:`cluster_summary`, ``pca`` from :func:`group_pca`.
    """
    axes = summary.select(by, "centroid").join(basis_wide(pca, by), by)
    joined = points.join(_beside_points(axes), by).withColumn("_off", subtract(vec, "centroid", dim))
    values = [F.get("eigenvalues", F.lit(k)) for k in range(dim)]
    entries = [
        F.when(value > FLAT_SHARE * values[0], dot("_off", F.get("loadings", F.lit(k)), dim) / F.sqrt((F.col("n") - 1) * value))
        for k, value in enumerate(values)
    ]
    return joined.select(*points.columns, F.array(*entries).alias("u"))


def group_svd(pca: DataFrame, by: str = "cluster") -> DataFrame:
    """Singular values sqrt((n-1)·λ) of the centred points and right singular vectors."""
    return pca.select(
        by,
        F.col("pc").alias("k"),
        F.sqrt((F.col("n") - F.lit(1)) * F.col("eigenvalue")).alias("singular_value"),
        F.col("loading").alias("v"),
    )
