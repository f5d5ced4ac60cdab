"""Replays and re-splits of micro-batches, and the sampled strongest-source estimate."""

from __future__ import annotations

import os
import tempfile

import numpy as np

from pyspark.sql import functions as F

from astrolabe.operators.versions import BLIP_COLUMNS
from astrolabe.plans import signals


def _blips(spark, rows):
    df = spark.createDataFrame(rows, "blip_id long, scan_id long, ra double, dec double, t double, freq double, s string")
    return df.withColumn("logged_at", F.to_timestamp("s")).select(*BLIP_COLUMNS)


ROWS = [
    (1, 1, 10.0, 1.0, 1.0, 400.0, "2026-03-02 00:00:00"),
    (2, 1, 11.0, 1.0, 2.0, 401.0, "2026-03-02 00:00:01"),
    (1, 1, 10.5, 1.0, 1.0, 400.0, "2026-03-02 00:05:00"),
    (3, 2, 12.0, None, 3.0, 402.0, "2026-03-02 00:00:02"),
    (2, 1, 11.0, 1.0, 2.0, 401.0, "2026-03-02 00:00:01"),
    (3, 2, 12.0, 2.0, 3.0, 402.0, "2026-03-01 23:00:00"),
]


def _table_rows(spark, table):
    return sorted((tuple(r) for r in table.read(spark).select(*BLIP_COLUMNS).collect()), key=repr)


def test_sampled_search_estimates_within_bound(spark):
    rows = []
    for i in range(6000):
        rows.append((i, 1, 100.0, 10.0, float(i), 500.0, "2026-03-02 00:00:00"))
    for i in range(6000, 9000):
        rows.append((i, 1, 200.0 + (i % 300) * 0.5, 20.0, float(i), 600.0, "2026-03-02 00:00:00"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _blips(spark, rows).write.parquet(os.path.join(folder, "blips.parquet"))
    exact = 6000 * 6000
    got = signals.approx_strongest_source(spark, folder).collect()[0]
    assert (got["ra"], got["dec"], got["freq"]) == (100.0, 10.0, 500.0)
    assert got["blip_count_est"] == exact


def test_gap_groups_settle_at_the_direct_solution(spark, tiny):
    from astrolabe.operators import grid
    from astrolabe.plans import grids

    bundles = grid.gap_bundles(grids.cells(spark, tiny)).toPandas()
    checked = 0
    for _, one in bundles.groupby(["grid_id", "component"]):
        one = one.sort_values(["i", "j"]).reset_index(drop=True)
        if one["obs_cnt"].sum() == 0:
            continue
        source, target = grid._adjacency(one)
        matrix = np.diag(np.where(one["deg"] > 0, one["deg"], 1).astype(float))
        np.subtract.at(matrix, (target, source), 1.0)
        direct = np.linalg.solve(matrix, np.where(one["deg"] > 0, one["obs_sum"], 0.0))
        assert np.allclose(grid._harmonic_group(one), direct, rtol=1e-6, atol=1e-6)
        checked += 1
    assert checked > 0


def blips_folder(spark, path, rows):
    from pyspark.sql import functions as F

    columns = "blip_id long, ra double, dec double, freq double, t double, seconds long"
    df = spark.createDataFrame(rows, columns).select("*", F.lit(1).cast("long").alias("scan_id"), F.timestamp_seconds("seconds").alias("logged_at"))
    df.write.parquet(f"{path}/blips.parquet")
    return str(path)


def test_halves_loaded_into_one_table_equal_the_whole(spark, tmp_path):
    from astrolabe.plans import signals

    rows = [(i % 30, 10.0 + i, 5.0, 500.0, float(i), i) for i in range(60)]
    first = blips_folder(spark, tmp_path / "a", rows[40:])
    second = blips_folder(spark, tmp_path / "b", rows[:40])
    target = str(tmp_path / "current")
    signals.blip_upsert(spark, first, target)
    found = signals.blip_upsert(spark, second, target)
    assert {r.blip_id: r.ra for r in found.collect()} == {i: 40.0 + i for i in range(30)}


def test_failed_strict_read_leaves_the_table(spark, tmp_path):
    import pytest
    from astrolabe.plans import signals

    target = str(tmp_path / "signals")
    for name, line in (("good", "1 2 3 4"), ("bad", "1 2 x 4")):
        lines = spark.createDataFrame([(1, "f", 1, line)], "line_id long, file_name string, line_no int, line string")
        lines.write.parquet(str(tmp_path / name / "blip_lines.parquet"))
    signals.read_signals_strict(spark, str(tmp_path / "good"), target)
    with pytest.raises(Exception, match="malformed detector line"):
        signals.read_signals_strict(spark, str(tmp_path / "bad"), target)
    assert spark.read.parquet(target).count() == 1


def test_sweep_cap_reports_not_converged(spark):
    from astrolabe.operators import grid

    rows = [(1, i, j, None if 0 < i < 7 and 0 < j < 7 else 100.0) for i in range(8) for j in range(8)]
    cells = spark.createDataFrame(rows, "grid_id long, i int, j int, value double")
    _, summary = grid.fill_gaps(cells, tol=0.01, max_sweeps=3)
    rep = summary.collect()[0]
    assert rep["sweeps"] == 3 and not rep["converged"] and rep["max_change"] > 0.01
    assert (rep["n_cells"], rep["n_gaps"]) == (64, 36)
