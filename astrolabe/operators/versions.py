"""Re-delivered and corrected rows: exact de-duplication and latest-version merges.

The latest version of a key is a ``max`` over a struct whose first field is the
version time and whose later fields break ties. Spark orders structs field by field
with null lowest and NaN highest, which is the tie rule of the blip tables. ``max``
is associative and commutative, so it runs as a partial (map-side) aggregate, and
merging the same rows again, or in another batch split, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLIP_COLUMNS = ("blip_id", "scan_id", "ra", "dec", "t", "freq", "logged_at")
# Version order of a blip: latest logged_at wins, then greatest freq, ra, dec, t.
BLIP_VERSION_ORDER = ("logged_at", "freq", "ra", "dec", "t", "scan_id")


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns; null equals null, NaN equals NaN."""
    return df.distinct()


def latest_versions(
    df: DataFrame,
    key: Sequence[str] = ("blip_id",),
    order: Sequence[str] = BLIP_VERSION_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row that is greatest in ``order``, values unchanged."""
    columns = list(columns or df.columns)
    payload = list(order) + [c for c in columns if c not in order and c not in key]
    best = F.max(F.struct(*[F.col(c) for c in payload])).alias("_best")
    merged = df.groupBy(*key).agg(best)
    return merged.select(*key, *[F.col(f"_best.{c}").alias(c) for c in payload]).select(
        *columns
    )


def merge_latest(
    current: DataFrame,
    updates: DataFrame,
    key: Sequence[str] = ("blip_id",),
    order: Sequence[str] = BLIP_VERSION_ORDER,
) -> DataFrame:
    """Upsert: the latest version per key over the current table and new rows.

    An older or identical row arriving late never replaces a newer one.
    """
    cols = current.columns
    return latest_versions(current.unionByName(updates.select(*cols)), key, order, cols)
