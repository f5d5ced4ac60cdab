"""Euclidean k-means: nearest-centre assignment, cost, fitting and the cost curve.

Centres are a model of k small vectors; they live on the driver and enter the plan
as literals, so assignment is a narrow projection with no join. Every Lloyd round is
one aggregate job over the persisted points: partial sums per cluster on each task,
k rows shuffled. Fits for several k share their rounds, so that choosing k takes as many passes
over the points as the slowest of the fits, not as all of them together.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrolabe.functions.vectors import squared_distance_const

# Upper bounds of the outlier filter: a point beyond 90 on any of the first three
# axes is an outlier; exactly 90 stays.
OUTLIER_UPPER: dict[int, float] = {0: 90.0, 1: 90.0, 2: 90.0}


def diagonal_centres(k: int = 6, step: float = 15.0, dim: int = 6) -> list[list[float]]:
    """Centres (step*s, ..., step*s) for s = 0..k-1: a fixed labelling of the six objects."""
    return [[step * s] * dim for s in range(k)]


def drop_outliers(points: DataFrame, upper: Mapping[int, float] = OUTLIER_UPPER, vec: str = "x") -> DataFrame:
    """Keeps points at or below the upper bound on each listed axis."""
    cond = None
    for axis, bound in upper.items():
        c = F.col(vec).getItem(axis) <= F.lit(float(bound))
        cond = c if cond is None else cond & c
    return points.filter(cond)


def _nearest(vec: str, centres: Sequence[Sequence[float]]):
    """Struct (d2, cluster) of the nearest centre; ties go to the lower cluster id."""
    candidates = [
        F.struct(squared_distance_const(vec, c).alias("d2"), F.lit(i).alias("cluster"))
        for i, c in enumerate(centres)
    ]
    return candidates[0] if len(candidates) == 1 else F.least(*candidates)


def assign_nearest(points: DataFrame, centres: Sequence[Sequence[float]], vec: str = "x") -> DataFrame:
    """Adds ``cluster`` (nearest centre) and ``distance`` (Euclidean, to that centre)."""
    best = _nearest(vec, centres)
    return points.withColumn("_best", best).select(
        *points.columns,
        F.col("_best.cluster").cast("int").alias("cluster"),
        F.sqrt(F.col("_best.d2")).alias("distance"),
    )


def kmeans_cost(points: DataFrame, centres: Sequence[Sequence[float]], vec: str = "x") -> DataFrame:
    """One row: ``n_points`` and ``cost``, the summed squared distance to the nearest centre."""
    best = _nearest(vec, centres)
    return points.agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum(best.getField("d2")), F.lit(0.0)).alias("cost"),
    )


def _lloyd_round(points: DataFrame, centres: list[list[float]], vec: str, dim: int):
    """One assignment and mean update; returns (new centres, sizes). Empty clusters keep their centre."""
    best = _nearest(vec, centres)
    rows = (
        points.select(best.getField("cluster").alias("cluster"), F.col(vec).alias("v"))
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(dim)])
        .collect()
    )
    new = [list(c) for c in centres]
    sizes = [0] * len(centres)
    for r in rows:
        sizes[r["cluster"]] = r["n"]
        new[r["cluster"]] = [r[f"s{i}"] / r["n"] for i in range(dim)]
    return new, sizes


def _max_move(a: list[list[float]], b: list[list[float]]) -> float:
    return max(sum((x - y) ** 2 for x, y in zip(p, q)) ** 0.5 for p, q in zip(a, b))


def lloyd(
    points: DataFrame,
    centres: Sequence[Sequence[float]],
    tol: float = 1e-4,
    max_rounds: int = 100,
    vec: str = "x",
) -> tuple[list[list[float]], list[int], int]:
    """Lloyd rounds from the given centres until no centre moves more than ``tol``.

    Returns (centres, sizes in the last round, rounds run).
    """
    current = [list(map(float, c)) for c in centres]
    dim = len(current[0])
    sizes: list[int] = [0] * len(current)
    rounds = 0
    while rounds < max_rounds:
        new, sizes = _lloyd_round(points, current, vec, dim)
        rounds += 1
        moved = _max_move(current, new)
        current = new
        if moved <= tol:
            break
    return current, sizes, rounds


def first_distinct_points(points: DataFrame, k: int, order_by: str = "point_id", vec: str = "x") -> list[list[float]]:
    """The first k distinct coordinate vectors in ``order_by`` order (a top-k, not a sort)."""
    firsts = points.groupBy(vec).agg(F.min(order_by).alias("_first"))
    rows = firsts.orderBy("_first").limit(k).collect()
    return [list(r[vec]) for r in rows]


def mean_centre(points: DataFrame, dim: int, vec: str = "x") -> list[float]:
    row = points.agg(*[F.avg(F.col(vec)[i]).alias(f"m{i}") for i in range(dim)]).collect()[0]
    return [row[f"m{i}"] for i in range(dim)]


#: Seedings that run at the same time.
SEEDINGS = 4


def _seeds(points: DataFrame, ks: Sequence[int], seed: int, vec: str) -> list[list[list[float]]]:
    """Starting centres for each k by k-means|| (Spark ML without rounds)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    features = persisted(points.select(array_to_vector(F.col(vec)).alias("features")))

    def seeds(k: int) -> list[list[float]]:
        model = KMeans(k=k, seed=seed, maxIter=0, initMode="k-means||", featuresCol="features").fit(features)
        return [list(map(float, c)) for c in model.clusterCenters()]

    try:
        with ThreadPool(SEEDINGS) as pool:
            return pool.map(inheritable_thread_target(points.sparkSession)(seeds), ks)
    finally:
        features.unpersist()


def lloyd_together(points: DataFrame, fits: Sequence[Sequence[Sequence[float]]], tol: float, max_rounds: int, vec: str = "x") -> list[list[list[float]]]:
    """Lloyd rounds for several sets of centres, one pass over the points for a round of all.

    A set is done when none of its centres moves more than ``tol``; empty clusters keep their centre.
    """
    current = [np.asarray(centres, dtype=float) for centres in fits]
    dim, moving = current[0].shape[1], list(range(len(current)))
    sums = [F.sum(f"s{axis}").alias(f"s{axis}") for axis in range(dim)]
    schema = ", ".join(["fit int, cluster int, n long", *(f"s{axis} double" for axis in range(dim))])
    for _ in range(max_rounds):
        centres = {fit: current[fit] for fit in moving}

        def partial(batches: Iterator[pa.RecordBatch], centres=centres) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
                for fit, places in centres.items():
                    apart = np.zeros((len(places), len(x)))
                    for axis in range(dim):
                        apart += (x[:, axis] - places[:, axis, None]) ** 2
                    nearest = apart.argmin(axis=0)
                    columns = [np.full(len(places), fit, np.int32), np.arange(len(places), dtype=np.int32), np.bincount(nearest, minlength=len(places))]
                    columns += [np.bincount(nearest, x[:, axis], len(places)) for axis in range(dim)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["fit", "cluster", "n", *(f"s{axis}" for axis in range(dim))])

        rows = points.select(vec).mapInArrow(partial, schema).groupBy("fit", "cluster").agg(F.sum("n").alias("n"), *sums).where("n > 0").collect()
        new = {fit: places.copy() for fit, places in centres.items()}
        for row in rows:
            new[row["fit"]][row["cluster"]] = [row[f"s{axis}"] / row["n"] for axis in range(dim)]
        moving = [fit for fit in moving if _max_move(current[fit], new[fit]) > tol]
        for fit, places in new.items():
            current[fit] = places
        if not moving:
            break
    return [places.tolist() for places in current]


def kmeans_fits(points: DataFrame, ks: Sequence[int], seed: int = 888, tol: float = 1e-4, max_iter: int = 100, vec: str = "x") -> list[list[list[float]]]:
    """Centres of a k-means fit for each k: k-means|| seeding (Spark ML), then Lloyd rounds to a fixed point.

    The rounds until no centre moves more than ``tol`` and those from there to the fixed point are at most ``max_iter`` each.
    """
    fits = lloyd_together(points, _seeds(points, ks, seed, vec), tol, max_iter, vec)
    return lloyd_together(points, fits, 1e-9, max_iter, vec)


def kmeans_fit(
    points: DataFrame,
    k: int = 6,
    seed: int = 888,
    tol: float = 1e-4,
    max_iter: int = 100,
    vec: str = "x",
) -> tuple[list[list[float]], list[int]]:
    """k-means with k-means|| seeding (Spark ML), then Lloyd rounds to a fixed point.

    The final rounds make every centre the exact mean of the points nearest to it,
    so sizes and centres agree with a fresh assignment. Centres are numbered in
    ascending lexicographic order. k = 1 is the mean.
    """
    dim = len(points.select(vec).first()[vec])
    if k == 1:
        centres = [mean_centre(points, dim, vec)]
    else:
        from pyspark.ml.clustering import KMeans
        from pyspark.ml.functions import array_to_vector

        features = points.select(array_to_vector(F.col(vec)).alias("features"))
        model = KMeans(
            k=k, seed=seed, tol=tol, maxIter=max_iter, initMode="k-means||", featuresCol="features"
        ).fit(features)
        centres = [list(map(float, c)) for c in model.clusterCenters()]
    centres, sizes, _ = lloyd(points, centres, tol=1e-9, max_rounds=max_iter, vec=vec)
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    return [centres[i] for i in order], [sizes[i] for i in order]


def total_squared_deviation(points: DataFrame, dim: int, vec: str = "x") -> DataFrame:
    """Sum of squared distances to the mean, from per-axis population variances."""
    n = F.count(F.lit(1))
    terms = [F.coalesce(F.var_pop(F.col(vec)[i]), F.lit(0.0)) for i in range(dim)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return points.agg((total * n).alias("cost"))


def persisted(points: DataFrame) -> DataFrame:
    """Points kept for iterative jobs; lost blocks are recomputed from the scan."""
    return points.persist(StorageLevel.MEMORY_AND_DISK)
