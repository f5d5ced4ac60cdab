"""Tolerance (band) joins and repeating-source statistics.

Signals match when every axis differs by strictly less than its tolerance. Spark
plans ``abs(a - b) < eps`` as a nested-loop join, so the join is rewritten as an
equi-join on grid cells: each axis is cut into cells a few tolerances wide, one side
is copied to every cell that its tolerance box touches and the other stays in its own
cell, so every matching pair meets in exactly one cell and the tolerance test runs as
a residual predicate. Most boxes lie inside one cell on most axes, so few rows are copied. No pair is produced twice and no ``distinct`` is needed.

Matching depends only on a signal's key (ra, dec, freq), so signals are first
collapsed to one weighted row per key. A key held by a third of all rows is then a
single row, and the band join runs over distinct keys only; every count below is
recovered from the weights (``n_signals``) exactly.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from astrolabe.functions.tolerance import DEFAULT_TOLERANCES, within_tolerance
from astrolabe.functions.vectors import is_finite
from astrolabe.operators.boxes import matches_around

KEY_AXES = ("ra", "dec", "freq")
# Cells are this much wider than the tolerance so that rounding in x / width can
# never put a matching pair two cells apart.
CELL_SLACK = 1e-6
# Width of a join cell in tolerances. Wider cells mean fewer copies to shuffle and more pairs to test.
JOIN_CELL = 3
# Buckets are cut on at most this many axes; further axes are left to the residual.
MAX_GRID_AXES = 3


def matchable(signals: DataFrame, axes: Sequence[str] = KEY_AXES) -> DataFrame:
    """Signals that can match anything: finite on every tolerance axis."""
    cond = None
    for a in axes:
        c = is_finite(F.col(a))
        cond = c if cond is None else cond & c
    return signals.filter(cond)


def cell(value: Column, tolerance: float, width: int = JOIN_CELL) -> Column:
    return F.floor(value / F.lit(width * float(tolerance)))


def reached_cells(
    rows: DataFrame, tolerances: Mapping[str, float], on: Mapping[str, str], names: Sequence[str], width: int = JOIN_CELL
) -> DataFrame:
    """Each row once for every cell that lies within its tolerances, with the cell in the columns ``names``."""
    for name, axis in zip(names, tolerances):
        value, reach = F.col(on[axis]), F.lit(float(tolerances[axis]) * (1.0 + CELL_SLACK))
        cells = F.sequence(cell(value - reach, tolerances[axis], width), cell(value + reach, tolerances[axis], width))
        rows = rows.select("*", F.explode(cells).alias(name))
    return rows


def tolerance_join(
    left: DataFrame,
    right: DataFrame,
    tolerances: Mapping[str, float],
    left_on: Mapping[str, str],
    right_on: Mapping[str, str],
) -> DataFrame:
    """Inner band join: every axis differs by strictly less than its tolerance.

    ``left_on`` / ``right_on`` map each tolerance axis to a column of that side; the
    two sides must not share column names. Inputs must be finite on those columns.
    The left side is the one copied to every cell within its tolerances; output columns are the
    left side's, then the right side's.
    """
    grid_axes = list(tolerances)[:MAX_GRID_AXES]
    cell_names = [f"_cell{i}" for i in range(len(grid_axes))]
    left_cells = reached_cells(left, tolerances, left_on, cell_names)
    right_cells = right.select("*", *[cell(F.col(right_on[a]), tolerances[a]).alias(n) for a, n in zip(grid_axes, cell_names)])
    residual = within_tolerance(
        {a: F.col(left_on[a]) for a in tolerances},
        {a: F.col(right_on[a]) for a in tolerances},
        tolerances,
    )
    # The plain side goes first: when the planner broadcasts or hashes one side, it
    # then builds on the plain rows and streams the copied ones.
    joined = right_cells.join(left_cells, on=cell_names, how="inner").filter(residual)
    return joined.select(*left.columns, *right.columns)


def source_keys(
    signals: DataFrame, axes: Sequence[str] = KEY_AXES, time_col: str = "t"
) -> DataFrame:
    """One row per source key of a matchable signal, with its signal count and time range."""
    return (
        matchable(signals, axes)
        .groupBy(*axes)
        .agg(
            F.count(F.lit(1)).alias("n_signals"),
            F.min(time_col).alias("first_t"),
            F.max(time_col).alias("last_t"),
        )
    )


def materialise(df: DataFrame) -> DataFrame:
    """Writes an intermediate table to the shared scratch folder and reads it back.

    Used where one table feeds both sides of a self-join or several aggregates: the
    expensive upstream (version resolution of every blip) then runs once, in one job,
    and the lineage of later jobs starts at the written Parquet table.
    """
    from astrolabe.session import new_scratch_path

    path = new_scratch_path(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keys_from_times(times: DataFrame, axes: Sequence[str] = KEY_AXES, time_col: str = "t") -> DataFrame:
    """The per-key table derived from the per-(key, time) table, without rereading signals."""
    return times.groupBy(*axes).agg(
        F.sum("copies").alias("n_signals"),
        F.min(time_col).alias("first_t"),
        F.max(time_col).alias("last_t"),
    )


def key_times(signals: DataFrame, axes: Sequence[str] = KEY_AXES, time_col: str = "t") -> DataFrame:
    """Signals per (key, time); null time is one value."""
    return (
        matchable(signals, axes)
        .groupBy(*axes, time_col)
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def key_pairs(
    keys: DataFrame,
    tolerances: Mapping[str, float] = DEFAULT_TOLERANCES,
    axes: Sequence[str] = KEY_AXES,
) -> DataFrame:
    """Matching ordered pairs of source keys, self pairs included.

    Columns: ``<axis>_l``, ``<axis>_r``, ``n_left`` and ``n_right``.
    """
    left = keys.select(
        *[F.col(a).alias(f"{a}_l") for a in axes], F.col("n_signals").alias("n_left")
    )
    right = keys.select(
        *[F.col(a).alias(f"{a}_r") for a in axes],
        F.col("n_signals").alias("n_right"),
    )
    return tolerance_join(
        left,
        right,
        {a: tolerances[a] for a in axes},
        {a: f"{a}_l" for a in axes},
        {a: f"{a}_r" for a in axes},
    )


def tolerance_pairs(
    signals: DataFrame, tolerances: Mapping[str, float] = DEFAULT_TOLERANCES
) -> DataFrame:
    """Matching source-key pairs with the signal multiplicity of each side."""
    pairs = key_pairs(materialise(source_keys(signals)), tolerances)
    return pairs.select(
        *[f"{a}_l" for a in KEY_AXES], *[f"{a}_r" for a in KEY_AXES], "n_left", "n_right"
    )


def source_statistics(
    signals: DataFrame | None,
    tolerances: Mapping[str, float] = DEFAULT_TOLERANCES,
    keys: DataFrame | None = None,
    heads: DataFrame | None = None,
) -> DataFrame:
    """Per source key: signals holding it, pairs it heads and the times they cover.

    ``blip_count`` counts ordered matching signal pairs whose first signal has the
    key (m signals sharing a key, each with n matches, give m * n); ``match_count``
    counts the signals that match the key once each. No row is made for a pair. ``first_t`` / ``last_t`` range
    over the matching signals' times, nulls ignored. ``keys`` may pass an already
    materialised per-key table instead of ``signals``, ``heads`` the keys to report.
    """
    if keys is None:
        keys = materialise(source_keys(signals))
    stats = matches_around(keys, {a: tolerances[a] for a in KEY_AXES}, heads)
    return stats.select(
        *KEY_AXES,
        "n_signals",
        (F.col("n_signals") * F.col("match_count")).alias("blip_count"),
        "match_count",
        "first_t",
        "last_t",
        (F.col("last_t") - F.col("first_t")).alias("time_span"),
    )


def leading_keys(keys: DataFrame, k: int = 1, tolerances: Mapping[str, float] = DEFAULT_TOLERANCES) -> DataFrame:
    """The keys that can be among the ``k`` with the largest ``blip_count``, ties included.

    A key with n signals counts at least n * n, and at most n times the signals in the 27 cells
    around it. Keys whose upper bound is below the k-th largest lower bound drop out, so only the
    others need their matching pairs.
    """
    cell = [f"_c{i}" for i in range(len(KEY_AXES))]
    placed = keys.select("*", *[F.floor(F.col(a) / F.lit(tolerances[a] * (1.0 + CELL_SLACK))).alias(c) for a, c in zip(KEY_AXES, cell)])
    offsets = F.array(*[F.array(*map(F.lit, step)) for step in itertools.product((-1, 0, 1), repeat=len(cell))])
    spread = placed.groupBy(*cell).agg(F.sum("n_signals").alias("n")).withColumn("_o", F.explode(offsets))
    around = spread.select("n", *[(F.col(c) + F.col("_o")[i]).alias(c) for i, c in enumerate(cell)]).groupBy(*cell).agg(F.sum("n").alias("around"))
    least = keys.select((F.col("n_signals") * F.col("n_signals")).alias("low")).orderBy(F.desc("low")).limit(k).agg(F.min("low")).first()[0]
    bound = F.col("n_signals") * F.col("around") >= F.lit(least if least is not None else 0)
    return placed.join(around, cell).where(bound).select(*keys.columns)


def strongest_sources(signals: DataFrame, k: int = 1, tolerances: Mapping[str, float] = DEFAULT_TOLERANCES) -> DataFrame:
    """Statistics and rank of the ``k`` keys with the most matching blips."""
    return strongest_of(materialise(source_keys(signals)), k, tolerances)


def strongest_of(keys: DataFrame, k: int = 1, tolerances: Mapping[str, float] = DEFAULT_TOLERANCES) -> DataFrame:
    """The same from the per-key table; pairs are counted only for keys that can win."""
    stats = source_statistics(None, tolerances, keys=keys, heads=materialise(leading_keys(keys, k, tolerances)))
    return rank_sources(stats, "blip_count", k)


def rank_sources(stats: DataFrame, by: str = "blip_count", k: int = 1) -> DataFrame:
    """The ``k`` keys with the largest ``by``; ties to the smallest ra, dec, freq.

    Planned as a top-k (each task keeps k rows), never a global sort.
    """
    order = [F.col(by).desc(), *[F.col(a).asc() for a in KEY_AXES]]
    top = stats.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# Rows of one key a single join task should receive; keys above it are split.
HOT_KEY_ROWS = 1_000_000
# Most keys a side table may hold to be broadcast to every task.
MAX_BROADCAST_KEYS = 100_000


def neighbor_times(
    signals: DataFrame | None,
    tolerances: Mapping[str, float] = DEFAULT_TOLERANCES,
    times: DataFrame | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Per key and time: how many matching pairs headed by the key carry that time.

    The per-(key, time) table is written once; the per-key table is derived from it,
    so the signals are resolved a single time for both. A key holding more than
    ``hot_key_rows`` signals (say, a third of all rows) is split across tasks: its
    (key, time) rows are salted by a hash of the time and its few pair rows are
    replicated once per salt, so no join task receives more than about that many rows.
    """
    if times is None:
        times = materialise(key_times(signals))
    keys = materialise(keys_from_times(times))

    def salt_count(n):
        return F.greatest(F.lit(1), F.ceil(n / F.lit(hot_key_rows))).cast("int")

    right_keys = [f"{a}_r" for a in KEY_AXES]
    pairs = key_pairs(keys, tolerances).select(*[f"{a}_l" for a in KEY_AXES], *right_keys, "n_left", "n_right")
    right = times.select(*[F.col(a).alias(f"{a}_r") for a in KEY_AXES], "t", "copies")
    hot = keys.filter(F.col("n_signals") > F.lit(hot_key_rows)).select(
        *[F.col(a).alias(f"{a}_r") for a in KEY_AXES], salt_count(F.col("n_signals")).alias("_salts")
    )
    n_hot = hot.count()
    if n_hot == 0:
        joined = pairs.join(right, on=right_keys, how="inner")
    else:
        # The hot keys are broadcast only when their measured count is small.
        side = F.broadcast(hot) if n_hot <= MAX_BROADCAST_KEYS else hot
        salted_pairs = pairs.withColumn("_salt", F.explode(F.sequence(F.lit(0), salt_count(F.col("n_right")) - 1)))
        salted_right = right.join(side, on=right_keys, how="left").select(
            *right_keys, "t", "copies",
            F.pmod(F.xxhash64("t"), F.coalesce(F.col("_salts"), F.lit(1))).cast("int").alias("_salt"),
        )
        joined = salted_pairs.join(salted_right, on=[*right_keys, "_salt"], how="inner")
    return joined.groupBy(*[F.col(f"{a}_l").alias(a) for a in KEY_AXES], "t").agg(
        F.sum(F.col("n_left") * F.col("copies")).alias("pairs")
    )


def source_blip_times(
    times: DataFrame,
    source: DataFrame,
    tolerances: Mapping[str, float] = DEFAULT_TOLERANCES,
) -> DataFrame:
    """Times of the pairs headed by the given key(s), with repeat counts.

    ``times`` is the per-(key, time) table; ``source`` is a top-k result carrying the
    keys and their ``n_signals``. It holds k rows, so it is broadcast and the
    (key, time) table streams past it.
    """
    left = source.select(*[F.col(a).alias(f"{a}_l") for a in KEY_AXES], F.col("n_signals").alias("n_left"))
    right = times.select(*[F.col(a).alias(f"{a}_r") for a in KEY_AXES], "t", "copies")
    joined = F.broadcast(left).join(
        right,
        on=within_tolerance(
            {a: F.col(f"{a}_l") for a in KEY_AXES},
            {a: F.col(f"{a}_r") for a in KEY_AXES},
            {a: tolerances[a] for a in KEY_AXES},
        ),
        how="inner",
    )
    return joined.groupBy("t").agg(F.sum(F.col("n_left") * F.col("copies")).alias("copies"))


def approx_key_count(signals: DataFrame, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog++ estimate of the distinct source keys (relative std. error ``rsd``)."""
    # Adding 0.0 turns -0.0 into 0.0, so keys compare by value as in a grouping.
    key = F.struct(*[(F.col(a) + F.lit(0.0)).alias(a) for a in KEY_AXES])
    return matchable(signals).agg(
        F.approx_count_distinct(key, rsd=rsd).cast("double").alias("estimated_keys")
    )
