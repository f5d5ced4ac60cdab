"""Reference SQL (DuckDB dialect) for the point-cloud jobs, over tables named as views.

Points are the records with at least six finite leading coordinates; the labelled
points drop outliers above 90 on the first three axes and take the nearest of the
diagonal centres (15s, ..., 15s), ties to the smaller s. DuckDB arrays are 1-based.
"""

DIM = 6
K = 6
STEP = 15.0


def _finite_first(n: int) -> str:
    return " AND ".join(f"coalesce(isfinite(coords[{i}]), false)" for i in range(1, n + 1))


def _squared_distance(vec: str, centre: str) -> str:
    return " + ".join(f"({vec}[{i}] - {centre}) * ({vec}[{i}] - {centre})" for i in range(1, DIM + 1))


def _axis_list(fn: str, vec: str = "x") -> str:
    return "[" + ", ".join(f"{fn}({vec}[{i}])" for i in range(1, DIM + 1)) + "]"


_POINTS = f"""
WITH points AS (
    SELECT point_id, coords[1:{DIM}] AS x FROM space_points
    WHERE coords IS NOT NULL AND len(coords) >= {DIM} AND {_finite_first(DIM)}
), kept AS (
    SELECT * FROM points WHERE x[1] <= 90.0 AND x[2] <= 90.0 AND x[3] <= 90.0
), nearest AS (
    SELECT point_id, x, min({{'d2': {_squared_distance('x', f's * {STEP}')}, 's': s}}) AS best
    FROM kept, range({K}) AS r(s) GROUP BY point_id, x
), labelled AS (
    SELECT point_id, x, CAST(best.s AS INTEGER) AS cluster, sqrt(best.d2) AS distance FROM nearest
), moments AS (
    SELECT cluster, count(*) AS n, {_axis_list('avg')} AS centroid, {_axis_list('var_samp')} AS variances
    FROM labelled GROUP BY cluster
)
"""


def _distance_to_centroid() -> str:
    terms = " + ".join(f"(l.x[{i}] - m.centroid[{i}]) * (l.x[{i}] - m.centroid[{i}])" for i in range(1, DIM + 1))
    return f"""
, dist AS (
    SELECT l.point_id, l.cluster, sqrt({terms}) AS d FROM labelled l JOIN moments m USING (cluster)
)
"""


_DIST = _POINTS + _distance_to_centroid()

POINTS_LOAD = _POINTS + "SELECT point_id, x FROM points"

INVALID_POINT_ROWS = f"""
SELECT point_id, CAST(len(coords) AS INTEGER) AS n_fields,
    CASE WHEN coords IS NULL THEN 'null' WHEN len(coords) < {DIM} THEN 'short' ELSE 'bad_value' END AS reason
FROM space_points
WHERE coords IS NULL OR len(coords) < {DIM} OR NOT ({_finite_first(DIM)})
"""

DROP_OUTLIERS = _POINTS + "SELECT point_id, x FROM kept"

KMEANS_ASSIGN = _POINTS + "SELECT point_id, cluster, distance FROM labelled"

KMEANS_COST = f"""
WITH points AS (
    SELECT point_id, coords[1:{DIM}] AS x FROM space_points
    WHERE coords IS NOT NULL AND len(coords) >= {DIM} AND {_finite_first(DIM)}
), nearest AS (
    SELECT point_id, min({_squared_distance('x', f's * {STEP}')}) AS d2
    FROM points, range({K}) AS r(s) GROUP BY point_id
)
SELECT count(*) AS n_points, coalesce(sum(d2), 0.0) AS cost FROM nearest
"""

CLUSTER_SIZES = _POINTS + "SELECT cluster, count(*) AS n FROM labelled GROUP BY cluster"

CLUSTER_CENTROIDS = _POINTS + "SELECT cluster, n, centroid FROM moments"

AXIS_VARIANCES = _POINTS + "SELECT cluster, variances FROM moments"

CENTER_POINTS = _POINTS + (
    "SELECT l.point_id, l.cluster, ["
    + ", ".join(f"l.x[{i}] - m.centroid[{i}]" for i in range(1, DIM + 1))
    + "] AS centered FROM labelled l JOIN moments m USING (cluster)"
)

RADIAL_STATS = _DIST + """
SELECT cluster, avg(d) AS mean_distance, stddev_pop(d) AS std_distance FROM dist GROUP BY cluster
"""

HYPERSPHERE_RADIUS = _DIST + """
SELECT cluster, avg(CASE WHEN d > 0 THEN d END) AS radius FROM dist GROUP BY cluster
"""

RADIAL_HISTOGRAM = _DIST + """
, bounds AS (SELECT cluster, min(d) AS lo, max(d) AS hi FROM dist GROUP BY cluster)
, binned AS (
    SELECT d.cluster,
        CASE WHEN b.hi = b.lo THEN 1
             ELSE least(30, 1 + CAST(floor(30 * (d.d - b.lo) / (b.hi - b.lo)) AS INTEGER)) END AS bin
    FROM dist d JOIN bounds b USING (cluster)
)
, counts AS (SELECT cluster, bin, count(*) AS n FROM binned GROUP BY cluster, bin)
SELECT b.cluster, CAST(r.bin AS INTEGER) AS bin, b.lo, b.hi, coalesce(c.n, 0) AS count
FROM bounds b CROSS JOIN range(1, 31) AS r(bin)
LEFT JOIN counts c ON c.cluster = b.cluster AND c.bin = r.bin
"""

GROUP_COVARIANCE = _POINTS + """
SELECT l.cluster, CAST(a.a AS INTEGER) AS a, CAST(b.b AS INTEGER) AS b, count(*) AS n,
       covar_samp(l.x[a.a + 1], l.x[b.b + 1]) AS covariance
FROM labelled l, range(6) AS a(a), range(6) AS b(b)
GROUP BY l.cluster, a.a, b.b
"""
