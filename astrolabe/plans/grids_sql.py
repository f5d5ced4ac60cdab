"""Reference SQL (DuckDB dialect) for the grid jobs, over tables named as views."""

_CELLS = """
WITH cells AS (
    SELECT grid_id, i, j, max(value) AS value FROM plate_cells GROUP BY grid_id, i, j
), offsets AS (
    SELECT * FROM (VALUES (1, 0), (-1, 0), (0, 1), (0, -1)) AS o(di, dj)
)
"""


def _sweep(source: str, name: str) -> str:
    """One four-neighbour mean of ``source`` as CTE ``name``."""
    return f"""
, {name}_sent AS (
    SELECT s.grid_id, s.i + o.di AS i, s.j + o.dj AS j, s.value AS nv FROM {source} s, offsets o
), {name}_means AS (
    SELECT grid_id, i, j, avg(nv) AS m FROM {name}_sent GROUP BY grid_id, i, j
), {name} AS (
    SELECT c.grid_id, c.i, c.j, x.m AS value FROM {source} c LEFT JOIN {name}_means x USING (grid_id, i, j)
)
"""


GRID_NEIGHBOR_MEAN = _CELLS + _sweep("cells", "sweep1") + """
SELECT grid_id, i, j, value AS neighbor_mean FROM sweep1
"""

GRID_MAX_CHANGE = _CELLS + _sweep("cells", "sweep1") + """
SELECT c.grid_id, max(abs(coalesce(s.value, c.value) - c.value)) AS max_change
FROM cells c JOIN sweep1 s USING (grid_id, i, j) GROUP BY c.grid_id
"""

GRID_SMOOTH_REPEAT = (
    _CELLS + _sweep("cells", "sweep1") + _sweep("sweep1", "sweep2") + _sweep("sweep2", "sweep3")
    + "SELECT grid_id, i, j, value FROM sweep3"
)
