"""Reference SQL (DuckDB dialect) for pairing and holding out regression rows."""

_PAIRS = """
WITH pairs AS (
    SELECT x.row_id, x.x, y.y FROM orbit_x x JOIN orbit_y y USING (row_id)
    WHERE len(x.x) = 3 AND len(y.y) = 4
      AND coalesce(isfinite(x.x[1]) AND isfinite(x.x[2]) AND isfinite(x.x[3]), false)
      AND coalesce(isfinite(y.y[1]) AND isfinite(y.y[2]) AND isfinite(y.y[3]) AND isfinite(y.y[4]), false)
)
"""

TRAINING_PAIRS_LOAD = _PAIRS + "SELECT row_id, x, y FROM pairs"

HOLDOUT_SPLIT = _PAIRS + """
, ranked AS (SELECT row_id, row_number() OVER (ORDER BY row_id) AS pos, count(*) OVER () AS n FROM pairs)
SELECT row_id, CASE WHEN pos <= (99 * n) // 100 THEN 'train' ELSE 'validation' END AS split FROM ranked
"""
