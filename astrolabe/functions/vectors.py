"""Fixed-length vector arithmetic as unrolled column expressions.

Higher-order array functions (``transform``, ``aggregate``) fall out of whole-stage
code generation, so for the small fixed dimensions used here every element is
written out as its own expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elements(vec: Column | str, dim: int) -> list[Column]:
    """The first ``dim`` elements of an array column."""
    v = _col(vec)
    return [v.getItem(i) for i in range(dim)]


def total(terms: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def dot(a: Column | str, b: Column | str, dim: int) -> Column:
    """Dot product of two array columns of length ``dim``."""
    return total([x * y for x, y in zip(elements(a, dim), elements(b, dim))])


def dot_const(a: Column | str, b: Sequence[float]) -> Column:
    """Dot product of an array column with a constant vector."""
    return total([x * F.lit(float(c)) for x, c in zip(elements(a, len(b)), b)])


def squared_distance(a: Column | str, b: Column | str, dim: int) -> Column:
    """Squared Euclidean distance between two array columns."""
    return total([(x - y) * (x - y) for x, y in zip(elements(a, dim), elements(b, dim))])


def squared_distance_const(a: Column | str, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance between an array column and a constant point."""
    terms = []
    for x, c in zip(elements(a, len(centre)), centre):
        diff = x - F.lit(float(c))
        terms.append(diff * diff)
    return total(terms)


def subtract(a: Column | str, b: Column | str, dim: int) -> Column:
    """Element-wise difference as a new array column."""
    return F.array(*[x - y for x, y in zip(elements(a, dim), elements(b, dim))])


def norm(a: Column | str, dim: int) -> Column:
    return F.sqrt(total([x * x for x in elements(a, dim)]))


def all_finite(vec: Column | str, dim: int) -> Column:
    """True when the first ``dim`` elements exist, are non-null and are finite."""
    v = _col(vec)
    checks = [is_finite(F.get(v, i)) for i in range(dim)]
    return reduce(lambda a, b: a & b, checks)


def is_finite(x: Column) -> Column:
    """Non-null, not NaN and not infinite; never null itself."""
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False))
