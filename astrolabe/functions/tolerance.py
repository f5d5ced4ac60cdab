"""Per-axis tolerance predicates for matching detections."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matching tolerances of the signal search: 0.2 degrees on both sky axes and 0.2 MHz
# in frequency. Time is never compared.
DEFAULT_TOLERANCES: dict[str, float] = {"ra": 0.2, "dec": 0.2, "freq": 0.2}


def within_tolerance(
    left: Mapping[str, Column], right: Mapping[str, Column], tolerances: Mapping[str, float]
) -> Column:
    """True when every axis differs by strictly less than its tolerance.

    The comparison is a strict box in double arithmetic: no wrap-around, no
    cos(declination) correction. Literals are doubles, never decimals.
    """
    checks = [
        F.abs(left[axis] - right[axis]) < F.lit(float(eps)) for axis, eps in tolerances.items()
    ]
    return reduce(lambda a, b: a & b, checks)
