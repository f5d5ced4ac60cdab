"""Gridded tables (grid_id, i, j, value): neighbour smoothing and gap filling.

A cell's neighbours are the cells (i ± 1, j) and (i, j ± 1) of its grid that have a
row. A sweep is a narrow explode of each cell's value to its four neighbour
positions and one aggregate on the target cell, so it shuffles only the cells.

Gap filling iterates only over the gaps. Gaps split into connected groups (four-way
adjacency), and a group's values depend on nothing but its own cells and the fixed
observed cells around it. The groups are found by alternating row-run and
column-run minimum passes over the gap cells; then whole groups are hashed into
buckets, and each bucket's groups are iterated (or solved) together in one
vectorised NumPy task of ``applyInPandas``. A group is bounded by the size of one
hole in one grid, never a whole table, and all buckets run in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from astrolabe.session import ship_package

GRID_KEY = ("grid_id", "i", "j")
NEIGHBOUR_OFFSETS = ((1, 0), (-1, 0), (0, 1), (0, -1))
FILL_TOLERANCE = 0.01
MAX_SWEEPS = 100_000


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One row per (grid_id, i, j); repeated rows are copies and count once."""
    return cells.groupBy(*GRID_KEY).agg(F.max("value").alias("value"))


def _to_neighbours(cells: DataFrame, *payload: str) -> DataFrame:
    """Each cell's payload sent to its four neighbour positions, as (grid_id, i, j, ...)."""
    offsets = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj")) for di, dj in NEIGHBOUR_OFFSETS])
    return cells.select("grid_id", "i", "j", *payload, F.explode(offsets).alias("_o")).select(
        "grid_id",
        (F.col("i") + F.col("_o.di")).alias("i"),
        (F.col("j") + F.col("_o.dj")).alias("j"),
        *payload,
    )


def neighbor_mean(cells: DataFrame) -> DataFrame:
    """Each cell's mean of its neighbours' non-null values (null when none has one)."""
    sent = _to_neighbours(cells.withColumnRenamed("value", "nv"), "nv")
    means = sent.groupBy(*GRID_KEY).agg(F.avg("nv").alias("neighbor_mean"))
    return cells.select(*GRID_KEY).join(means, on=list(GRID_KEY), how="left")


def smooth(cells: DataFrame, sweeps: int = 3) -> DataFrame:
    """Repeated four-neighbour means; every cell takes its neighbours' mean, null when none."""
    current = cells.select(*GRID_KEY, "value")
    for _ in range(sweeps):
        current = neighbor_mean(current).withColumnRenamed("neighbor_mean", "value")
    return current


def max_change(cells: DataFrame) -> DataFrame:
    """Largest |after − before| per grid for one sweep that keeps a cell without valued neighbours."""
    after = neighbor_mean(cells).join(cells, on=list(GRID_KEY), how="inner")
    diff = F.abs(F.coalesce(F.col("neighbor_mean"), F.col("value")) - F.col("value"))
    return after.groupBy("grid_id").agg(F.max(diff).alias("max_change"))


# -- gap groups ------------------------------------------------------------------------


def _cell_id(i, j):
    return i.cast("long") * F.lit(1 << 32) + j.cast("long")


def _run_minimum(labels: DataFrame, along: str, across: str) -> DataFrame:
    """Every contiguous run of gaps along one axis takes the least label in the run.

    Windows are partitioned by one grid row (or column), bounded by the grid's width.
    """
    line = Window.partitionBy("grid_id", across).orderBy(along)
    runs = labels.withColumn("_run", F.col(along) - F.row_number().over(line))
    same_run = Window.partitionBy("grid_id", across, "_run")
    return runs.withColumn("label", F.min("label").over(same_run)).drop("_run")


def gap_components(gaps: DataFrame, passes_per_check: int = 2, max_checks: int = 100_000) -> DataFrame:
    """Labels each gap with the smallest cell id of its connected group of gaps.

    Passes alternate between rows and columns; in each, a whole contiguous run of
    gaps takes its least label at once, so a rectangular hole settles after one row
    and one column pass and other shapes after a few more. Labels only decrease; after
    each check the labels are written to the shared scratch folder (cutting lineage
    and surviving lost executors) and the loop ends when none moved.
    """
    from astrolabe.operators.proximity import materialise

    labels = materialise(gaps.select(*GRID_KEY, _cell_id(F.col("i"), F.col("j")).alias("label")))
    for _ in range(max_checks):
        step = labels.withColumn("start", F.col("label"))
        for _ in range(passes_per_check):
            step = _run_minimum(_run_minimum(step, "j", "i"), "i", "j")
        nxt = materialise(step)
        moved = nxt.filter(F.col("label") < F.col("start")).limit(1).count()
        labels = nxt.select(*GRID_KEY, "label")
        if moved == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"gap labels still moved after {max_checks} checks")


def gap_bundles(cells: DataFrame) -> DataFrame:
    """Gap cells with their group, neighbour count and observed-neighbour sum and count."""
    gaps = cells.filter(F.col("value").isNull()).select(*GRID_KEY)
    sent = _to_neighbours(cells.withColumnRenamed("value", "nv"), "nv")
    around = sent.groupBy(*GRID_KEY).agg(
        F.count(F.lit(1)).alias("deg"),
        F.coalesce(F.sum("nv"), F.lit(0.0)).alias("obs_sum"),
        F.count("nv").alias("obs_cnt"),
    )
    comps = gap_components(gaps)
    return comps.join(around, on=list(GRID_KEY), how="left").select(
        *GRID_KEY,
        "component",
        F.coalesce(F.col("deg"), F.lit(0)).cast("long").alias("deg"),
        F.coalesce(F.col("obs_sum"), F.lit(0.0)).alias("obs_sum"),
        F.coalesce(F.col("obs_cnt"), F.lit(0)).cast("long").alias("obs_cnt"),
    )


def _adjacency(pdf: pd.DataFrame):
    """Gap-to-gap adjacency of a set of whole groups as (source, target) index arrays."""
    index = {(int(g), int(a), int(b)): k for k, (g, a, b) in enumerate(zip(pdf["grid_id"], pdf["i"], pdf["j"]))}
    src, dst = [], []
    for k, (g, a, b) in enumerate(zip(pdf["grid_id"], pdf["i"], pdf["j"])):
        for di, dj in NEIGHBOUR_OFFSETS:
            other = index.get((int(g), int(a) + di, int(b) + dj))
            if other is not None:
                src.append(other)
                dst.append(k)
    return np.asarray(src, dtype=np.int64), np.asarray(dst, dtype=np.int64)


def _jacobi(pdf: pd.DataFrame, targets: np.ndarray | None, tol: float, cap: int):
    """Jacobi sweeps from zero over every group of gaps in ``pdf`` at once.

    Rows must be sorted by group. With ``targets`` (one sweep count per row, equal
    within a group) each group stops after its own count; without, each group's
    count is the first sweep whose largest change is at most ``tol``. Returns the
    values, each group's sweep count per row and each row's group's last change.
    """
    m = len(pdf)
    group = pd.factorize(list(zip(pdf["grid_id"], pdf["component"])))[0]
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if m else np.zeros(0, dtype=np.int64)
    src, dst = _adjacency(pdf)
    deg = pdf["deg"].to_numpy(dtype=float)
    obs = pdf["obs_sum"].to_numpy(dtype=float)
    safe = np.where(deg > 0, deg, 1.0)
    v = np.zeros(m)
    n_groups = len(starts)
    done = np.zeros(n_groups, dtype=np.int64)
    last = np.zeros(n_groups)
    active = np.ones(n_groups, dtype=bool) if targets is None else targets[starts] > 0
    sweep = 0
    while active.any() and sweep < cap:
        sweep += 1
        acc = obs + np.bincount(dst, weights=v[src], minlength=m)
        new = np.where(deg > 0, acc / safe, 0.0)
        live = active[group]
        change = np.where(live, np.abs(new - v), 0.0)
        v = np.where(live, new, v)
        group_change = np.maximum.reduceat(change, starts)
        last = np.where(active, group_change, last)
        done = np.where(active, sweep, done)
        if targets is None:
            active = active & (group_change > tol)
        else:
            active = active & (targets[starts] > sweep)
    return v, done[group], last[group]


def _ordered(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(["grid_id", "component", "i", "j"], kind="stable").reset_index(drop=True)


def _sweeps_needed(tol: float, cap: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _ordered(pdf)
        _, done, _ = _jacobi(pdf, None, tol, cap)
        out = pd.DataFrame({"grid_id": pdf["grid_id"], "component": pdf["component"], "sweeps": done})
        return out.drop_duplicates(["grid_id", "component"])[["grid_id", "sweeps"]]

    return run


def _sweep_to(tol: float, cap: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _ordered(pdf)
        v, _, last = _jacobi(pdf, pdf["sweeps"].to_numpy(dtype=np.int64), tol, cap)
        return pd.DataFrame({"grid_id": pdf["grid_id"], "i": pdf["i"], "j": pdf["j"], "value": v, "last_change": last})

    return run


def _buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _group_bucket(n: int):
    """Whole gap groups hashed into ``n`` buckets; one task sweeps all groups of a bucket."""
    return F.pmod(F.xxhash64("grid_id", "component"), F.lit(n)).alias("_bucket")


def fill_gaps(
    cells: DataFrame, tol: float = FILL_TOLERANCE, max_sweeps: int = MAX_SWEEPS
) -> tuple[DataFrame, DataFrame]:
    """Jacobi gap filling with observed cells pinned and gaps starting at 0.

    Each grid sweeps until the first sweep whose largest change over its gaps is at
    most ``tol``. A group's largest change never grows from one sweep to the next
    (each gap averages values with weights summing to at most 1), so a grid's sweep
    count is the largest count any of its groups needs on its own; the groups are
    then swept exactly that many times.

    Returns (cells with value, filled and sweeps; per-grid summary with n_cells,
    n_gaps, sweeps, max_change and converged).
    """
    from astrolabe.operators.proximity import materialise

    ship_package(cells.sparkSession)
    cells = materialise(distinct_cells(cells))
    bundles = materialise(gap_bundles(cells))
    n = _buckets(bundles)
    needed = bundles.select("*", _group_bucket(n)).groupBy("_bucket").applyInPandas(
        _sweeps_needed(tol, max_sweeps), schema="grid_id long, sweeps long"
    )
    grid_sweeps = needed.groupBy("grid_id").agg(F.max("sweeps").alias("sweeps"))
    swept = (
        bundles.join(grid_sweeps, on="grid_id", how="inner")
        .select("*", _group_bucket(n))
        .groupBy("_bucket")
        .applyInPandas(
            _sweep_to(tol, max_sweeps),
            schema="grid_id long, i int, j int, value double, last_change double",
        )
    )
    swept = materialise(swept)
    filled = (
        cells.join(swept.select(*GRID_KEY, F.col("value").alias("fill")), on=list(GRID_KEY), how="left")
        .join(grid_sweeps, on="grid_id", how="left")
        .select(
            *GRID_KEY,
            F.coalesce(F.col("value"), F.col("fill")).alias("value"),
            F.col("value").isNull().alias("filled"),
            F.coalesce(F.col("sweeps"), F.lit(0)).cast("int").alias("sweeps"),
        )
    )
    changes = swept.groupBy("grid_id").agg(F.max("last_change").alias("max_change"))
    summary = (
        cells.groupBy("grid_id")
        .agg(F.count(F.lit(1)).alias("n_cells"), F.count_if(F.col("value").isNull()).alias("n_gaps"))
        .join(grid_sweeps, on="grid_id", how="left")
        .join(changes, on="grid_id", how="left")
        .select(
            "grid_id",
            "n_cells",
            "n_gaps",
            F.coalesce(F.col("sweeps"), F.lit(0)).cast("int").alias("sweeps"),
            "max_change",
            F.coalesce(F.col("max_change") <= F.lit(tol), F.lit(True)).alias("converged"),
        )
    )
    return filled, summary


def _harmonic_group(pdf: pd.DataFrame) -> np.ndarray:
    m = len(pdf)
    deg = pdf["deg"].to_numpy(dtype=float)
    obs = pdf["obs_sum"].to_numpy(dtype=float)
    if pdf["obs_cnt"].sum() == 0:
        return np.zeros(m)
    src, dst = _adjacency(pdf)
    return _conjugate_gradient(deg, obs, src, dst)


def _harmonic(pdf: pd.DataFrame) -> pd.DataFrame:
    parts = []
    for _, one in pdf.groupby(["grid_id", "component"], sort=False):
        one = one.reset_index(drop=True)
        parts.append(pd.DataFrame({"grid_id": one["grid_id"], "i": one["i"], "j": one["j"], "value": _harmonic_group(one)}))
    if not parts:
        return pd.DataFrame({"grid_id": [], "i": [], "j": [], "value": []})
    return pd.concat(parts, ignore_index=True)


def _conjugate_gradient(deg, obs, src, dst, rtol: float = 1e-12, max_iter: int = 100_000):
    """Solves (D − A) v = b for a symmetric positive definite gap Laplacian.

    Raises an error if the residual has not fallen enough after ``max_iter`` steps.
    """
    m = len(deg)
    diag = np.where(deg > 0, deg, 1.0)
    b = np.where(deg > 0, obs, 0.0)

    def apply(x):
        return diag * x - np.bincount(dst, weights=x[src], minlength=m)

    v = b / diag
    r = b - apply(v)
    p = r.copy()
    rs = float(r @ r)
    stop = rtol * max(float(b @ b), 1e-300)
    for _ in range(max_iter):
        if rs <= stop:
            return v
        ap = apply(p)
        alpha = rs / float(p @ ap)
        v += alpha * p
        r -= alpha * ap
        new = float(r @ r)
        p = r + (new / rs) * p
        rs = new
    raise RuntimeError(f"a gap group of {m} cells did not converge in {max_iter} steps")


def harmonic_fill(cells: DataFrame) -> DataFrame:
    """The exact steady state of neighbour averaging for every gap.

    Each group of gaps is one linear system, (degree − adjacency) v = observed sum,
    solved in one task; a group touching no observed cell, and a gap without
    neighbours, is 0.
    """
    ship_package(cells.sparkSession)
    bundles = gap_bundles(distinct_cells(cells))
    return bundles.select("*", _group_bucket(_buckets(bundles))).groupBy("_bucket").applyInPandas(
        _harmonic, schema="grid_id long, i int, j int, value double"
    )
