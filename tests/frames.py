"""Helpers shared by the tests: DuckDB views over a table folder and row comparison."""

from __future__ import annotations

import math

import duckdb

TABLES = (
    "blips", "blip_lines", "space_points", "orbit_x", "orbit_y", "net_layers", "plate_cells",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of the folder as a view of the same name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(e) for e in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel, abs_):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return _norm(a) == _norm(b)


def assert_rows_match(actual, expected, rel: float = 1e-9, abs_: float = 1e-9):
    """Row multisets are equal, floats within tolerance; order is ignored."""
    assert len(actual) == len(expected), (len(actual), len(expected))
    def key(row):
        return tuple(repr(_norm(v)) for v in row)

    a = sorted((tuple(r) for r in actual), key=key)
    e = sorted((tuple(r) for r in expected), key=key)
    for x, y in zip(a, e):
        assert len(x) == len(y)
        assert all(_close(p, q, rel, abs_) for p, q in zip(x, y)), (x, y)
