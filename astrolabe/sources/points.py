"""Point records: comma-separated coordinate lists stored as arrays.

A record is a point when its array is non-null, holds at least ``dim`` elements and
the first ``dim`` are finite; later elements are ignored. Everything else goes to
quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrolabe.functions.vectors import all_finite

POINT_DIM = 6


def _reason(coords: str, dim: int):
    c = F.col(coords)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.size(c) < dim, F.lit("short"))
        .when(~all_finite(c, dim), F.lit("bad_value"))
    )


def load_points(
    records: DataFrame, dim: int = POINT_DIM, id_col: str = "point_id", coords: str = "coords"
) -> DataFrame:
    """Valid points as ``(point_id, x)``, x being the first ``dim`` coordinates."""
    return records.filter(_reason(coords, dim).isNull()).select(
        id_col, F.slice(F.col(coords), 1, dim).alias("x")
    )


def invalid_point_rows(
    records: DataFrame, dim: int = POINT_DIM, id_col: str = "point_id", coords: str = "coords"
) -> DataFrame:
    """Rejected records with ``n_fields`` (null for a null array) and ``reason``."""
    c = F.col(coords)
    reason = _reason(coords, dim)
    return records.filter(reason.isNotNull()).select(
        id_col,
        F.when(c.isNotNull(), F.size(c)).cast("int").alias("n_fields"),
        reason.alias("reason"),
    )
