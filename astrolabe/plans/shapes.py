"""The shape survey of 6-D point clouds: loading, clustering and per-cluster geometry.

Most jobs label points with the fixed diagonal centres (15s, ..., 15s), which stand
in for a fitted model so that every run gives the same clusters; ``shape_survey``
fits k-means itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from astrolabe.operators import clustering, geometry
from astrolabe.operators.proximity import materialise
from astrolabe.session import new_scratch_path
from astrolabe.sources.points import POINT_DIM, invalid_point_rows as invalid_rows, load_points
from astrolabe.sources.tables import read_table, write_table
from astrolabe.sources.text_files import point_lines

K = 6
SEED = 888
TOL = 1e-4
MAX_ROUNDS = 100
COST_CURVE_KS = range(1, 15)


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid 6-D points of the point records."""
    return load_points(read_table(spark, tables_dir, "space_points"), POINT_DIM)


def labelled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points without outliers, labelled with the nearest diagonal centre."""
    kept = clustering.drop_outliers(points(spark, tables_dir))
    return clustering.assign_nearest(kept, clustering.diagonal_centres(K, 15.0, POINT_DIM))


# -- loading ------------------------------------------------------------------------


def load_point_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Points from comma-separated text files; a point's id is its line number over all files.

    Writes ``points``, and ``quarantine`` with every other line and its reason, under ``out_dir``.
    """
    out_dir = (out_dir or new_scratch_path(spark, "point_files")).rstrip("/")
    lines = point_lines(spark, path, POINT_DIM).withColumnRenamed("position", "point_id")
    write_table(lines.where("reason is not null").select("point_id", "line", "reason"), f"{out_dir}/quarantine")
    write_table(lines.where("reason is null").select("point_id", "x"), f"{out_dir}/points")
    return spark.read.parquet(f"{out_dir}/points")


def points_load(
    spark: SparkSession, tables_dir: str, target: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Valid points to a points table, rejected records to a quarantine table."""
    records = read_table(spark, tables_dir, "space_points")
    target = target or new_scratch_path(spark, "points")
    quarantine = quarantine or new_scratch_path(spark, "points_quarantine")
    write_table(load_points(records, POINT_DIM), target)
    write_table(invalid_rows(records, POINT_DIM), quarantine)
    return spark.read.parquet(target)


def invalid_point_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point records that cannot be read as 6-D points, with the reason."""
    return invalid_rows(read_table(spark, tables_dir, "space_points"), POINT_DIM)


def drop_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points at or below 90 on the first three axes; large values elsewhere stay."""
    return clustering.drop_outliers(points(spark, tables_dir))


# -- k-means -----------------------------------------------------------------------


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept point's nearest diagonal centre and its distance to it."""
    return labelled_points(spark, tables_dir).select("point_id", "cluster", "distance")


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of all points, outliers included, against the diagonal centres."""
    return clustering.kmeans_cost(points(spark, tables_dir), clustering.diagonal_centres(K, 15.0, POINT_DIM))


def _centres_frame(spark: SparkSession, centres, sizes, rounds=None) -> DataFrame:
    fields = [
        StructField("cluster", IntegerType(), False),
        StructField("center", ArrayType(DoubleType()), False),
        StructField("size", LongType(), False),
    ]
    rows = [(i, [float(v) for v in c], int(s)) for i, (c, s) in enumerate(zip(centres, sizes))]
    if rounds is not None:
        fields.append(StructField("rounds", IntegerType(), False))
        rows = [r + (int(rounds),) for r in rows]
    return spark.createDataFrame(rows, StructType(fields))


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k = 6 with k-means|| seeding (seed 888) on all points; centres and sizes."""
    pts = clustering.persisted(points(spark, tables_dir))
    try:
        centres, sizes = clustering.kmeans_fit(pts, K, SEED, TOL, MAX_ROUNDS)
    finally:
        pts.unpersist()
    return _centres_frame(spark, centres, sizes)


def kmeans_fit_from_init(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible k-means from the first six distinct points in point_id order."""
    pts = clustering.persisted(points(spark, tables_dir))
    try:
        init = clustering.first_distinct_points(pts, K)
        centres, sizes, rounds = clustering.lloyd(pts, init, TOL, MAX_ROUNDS)
    finally:
        pts.unpersist()
    return _centres_frame(spark, centres, sizes, rounds)


def kmeans_cost_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost for k = 1..14; k = 1 is the exact total squared deviation from the mean."""
    pts = clustering.persisted(points(spark, tables_dir))
    ks = [k for k in COST_CURVE_KS if k > 1]
    try:
        costs = [clustering.total_squared_deviation(pts, POINT_DIM).select(F.lit(1).alias("k"), "cost")]
        for k, centres in zip(ks, clustering.kmeans_fits(pts, ks, SEED, TOL, MAX_ROUNDS)):
            costs.append(clustering.kmeans_cost(pts, centres).select(F.lit(k).alias("k"), "cost"))
        rows = sorted((row["k"], float(row["cost"])) for row in reduce(DataFrame.union, costs).collect())
    finally:
        pts.unpersist()
    schema = StructType([StructField("k", IntegerType(), False), StructField("cost", DoubleType(), False)])
    return spark.createDataFrame(rows, schema)


# -- group statistics ---------------------------------------------------------------


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per cluster after outliers are dropped."""
    return geometry.cluster_sizes(labelled_points(spark, tables_dir))


def cluster_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean position of each cluster on every axis."""
    return geometry.cluster_moments(labelled_points(spark, tables_dir)).select("cluster", "n", "centroid")


def axis_variances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample variance of each cluster along each original axis, a symmetry check."""
    return geometry.cluster_moments(labelled_points(spark, tables_dir)).select("cluster", "variances")


def center_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point minus its cluster's centroid, the input of the decompositions."""
    pts = labelled_points(spark, tables_dir)
    return geometry.center_by_group(pts, geometry.cluster_moments(pts)).select("point_id", "cluster", "centered")


def _distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry.with_centroid_distance(labelled_points(spark, tables_dir).drop("distance"))


def radial_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population spread of the distances to the centroid (spheres, star arms)."""
    return geometry.radial_stats(_distances(spark, tables_dir))


def radial_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width bins of the centroid distances per cluster, empty bins kept."""
    return geometry.radial_histogram(_distances(spark, tables_dir), 30)


def hypersphere_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the strictly positive centroid distances: the radius of a hypersphere shell."""
    return geometry.hypersphere_radius(_distances(spark, tables_dir))


def approx_radial_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of the centroid distances, rank error at most 1e-4."""
    return geometry.radial_quantiles(_distances(spark, tables_dir), (0.5, 0.9))


def group_covariance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """6 x 6 sample covariance of every cluster, as one row per axis pair."""
    return geometry.group_covariance(labelled_points(spark, tables_dir))


# -- principal axes ------------------------------------------------------------------


def _pca(pts: DataFrame) -> DataFrame:
    return geometry.group_pca(geometry.group_covariance(pts))


def group_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principal axes of every cluster: eigenvalues descending, unit loadings with a fixed sign."""
    return _pca(labelled_points(spark, tables_dir))


def _scored(pts: DataFrame, pca: DataFrame) -> DataFrame:
    return geometry.pca_scores(pts, geometry.basis_wide(pca))


def pca_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point's uncentred scores on its cluster's six principal axes."""
    pts = labelled_points(spark, tables_dir)
    return _scored(pts, _pca(pts)).select("point_id", "cluster", "scores")


def group_svd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Singular values and right singular vectors of each cluster's centred points."""
    return geometry.group_svd(group_pca(spark, tables_dir))


def left_singular_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's row of U in the singular value decomposition of its centred cluster."""
    pts = labelled_points(spark, tables_dir)
    summary = materialise(geometry.cluster_summary(pts))
    pca = geometry.group_pca(geometry.covariance_from_summary(summary))
    return geometry.left_singular_vectors(pts, summary, pca).select("point_id", "cluster", "u")


def explained_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each component's share of its cluster's variance, and the running total."""
    return geometry.explained_variance(group_pca(spark, tables_dir))


def intrinsic_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest components carrying 95% of each cluster's variance."""
    return geometry.intrinsic_dimension(group_pca(spark, tables_dir), 0.95)


def principal_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side lengths along the first three principal axes (cube and cuboid measures)."""
    pts = labelled_points(spark, tables_dir)
    return geometry.principal_extents(_scored(pts, _pca(pts)), 3)


def line_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length along the first principal axis and that axis's direction (line measure)."""
    pts = labelled_points(spark, tables_dir)
    pca = _pca(pts)
    length = geometry.principal_extents(_scored(pts, pca), 1).select("cluster", F.col("extent").alias("length"))
    direction = pca.filter(F.col("pc") == 1).select("cluster", F.col("loading").alias("direction"))
    return length.join(direction, on="cluster", how="inner")


def orientation_angles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Angles between every original axis and each of the first three principal axes."""
    return geometry.orientation_angles(group_pca(spark, tables_dir), 3)


def ellipsoid_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ellipsoid volume from the three largest variances, raw and as a true filled volume."""
    return geometry.ellipsoid_volume(geometry.basis_wide(group_pca(spark, tables_dir)))


def profiles(pts: DataFrame, dim: int = POINT_DIM, threshold: float = 0.95) -> DataFrame:
    """One row per cluster with every shape measurement of the point-cloud analysis.

    Two passes over the points: one aggregate for counts, means, variances and
    covariances (written once; it has one row per cluster), and one for the distance
    statistics. Principal axes come from the written covariances.
    """
    summary = materialise(geometry.cluster_summary(pts, dim))
    dist = geometry.with_centroid_distance(pts, dim, centroids=summary)
    radial = dist.groupBy("cluster").agg(
        F.avg("d").alias("mean_distance"),
        F.stddev_pop("d").alias("std_distance"),
        F.avg(F.when(F.col("d") > 0, F.col("d"))).alias("radius"),
    )
    pca = materialise(geometry.group_pca(geometry.covariance_from_summary(summary, dim), dim))
    basis = geometry.basis_wide(pca)
    tot = F.aggregate(F.col("eigenvalues"), F.lit(0.0), lambda acc, v: acc + v)
    shares = basis.select(
        "cluster",
        F.when(tot > 0, F.transform("eigenvalues", lambda v: v / tot)).alias("shares"),
    )
    dimension = geometry.intrinsic_dimension(pca, threshold)
    volume = geometry.ellipsoid_volume(basis).select("cluster", "volume_raw")
    moments = summary.select("cluster", "n", "centroid", "variances")
    out = moments.join(radial, "cluster").join(shares, "cluster").join(dimension, "cluster").join(volume, "cluster")
    return out.select(
        "cluster", "n", "centroid", "variances", "mean_distance", "std_distance", "radius",
        "shares", "dimension", "volume_raw",
    )


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shape measurement of every cluster, one row per cluster."""
    return profiles(labelled_points(spark, tables_dir).drop("distance"))


def write_cluster_profiles(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Variance shares and centre per cluster, written partitioned by cluster and read back."""
    target = target or new_scratch_path(spark, "cluster_profiles")
    prof = profiles(labelled_points(spark, tables_dir).drop("distance")).select("cluster", "n", "centroid", "shares")
    write_table(prof, target, partition_by=["cluster"])
    back = spark.read.parquet(target)
    return back.select(F.col("cluster").cast("int").alias("cluster"), "n", "centroid", "shares")


def shape_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole object-detection job on fitted labels.

    k-means (k = 6, k-means|| seeding, seed 888) on all points; outliers dropped after
    the fit, with no refit; points labelled by the fitted centres; then one row per
    cluster with its centre, every profile measurement, the side lengths along PC1-3,
    the line direction and both ellipsoid volumes.
    """
    pts = clustering.persisted(points(spark, tables_dir))
    try:
        centres, _ = clustering.kmeans_fit(pts, K, SEED, TOL, MAX_ROUNDS)
    finally:
        pts.unpersist()
    kept = clustering.drop_outliers(points(spark, tables_dir))
    labelled = clustering.assign_nearest(kept, centres).drop("distance")
    labelled = materialise(labelled)
    prof = profiles(labelled)
    pca = geometry.group_pca(geometry.group_covariance(labelled))
    basis = geometry.basis_wide(pca)
    scored = geometry.pca_scores(labelled, basis)
    ext = scored.groupBy("cluster").agg(
        F.array(*[(F.max(F.col("scores")[i]) - F.min(F.col("scores")[i])) for i in range(3)]).alias("extents")
    )
    vol = geometry.ellipsoid_volume(basis).select("cluster", "volume")
    centre_rows = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centres)], "cluster int, center array<double>"
    )
    direction = basis.select("cluster", F.col("loadings")[0].alias("direction"))
    return (
        centre_rows.join(prof, "cluster")
        .join(ext, "cluster")
        .join(direction, "cluster")
        .join(vol, "cluster")
        .withColumn("line_length", F.col("extents")[0])
    )

