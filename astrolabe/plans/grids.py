"""Jobs over gridded plate and sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.operators import grid
from astrolabe.session import new_scratch_path
from astrolabe.sources.tables import read_table, write_table


def cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plate cells, one per (grid_id, i, j)."""
    return grid.distinct_cells(read_table(spark, tables_dir, "plate_cells"))


def grid_neighbor_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cell's mean of its four edge neighbours' values, itself excluded."""
    return grid.neighbor_mean(cells(spark, tables_dir))


def grid_max_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest cell change per grid for one smoothing sweep, the convergence test."""
    return grid.max_change(cells(spark, tables_dir))


def grid_smooth_repeat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three four-neighbour smoothing sweeps over every cell of every grid."""
    return grid.smooth(cells(spark, tables_dir), sweeps=3)


def grid_fill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps filled by Jacobi sweeps with observed cells pinned, until changes reach 0.01."""
    filled, _ = grid.fill_gaps(read_table(spark, tables_dir, "plate_cells"))
    return filled


def grid_harmonic_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps set to the exact steady state of neighbour averaging."""
    return grid.harmonic_fill(read_table(spark, tables_dir, "plate_cells"))


def plate_gap_fill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read readings, collapse repeats, fill every grid's gaps, write cells and a report.

    The filled cells go to ``out_dir/cells`` partitioned by grid_id, the per-grid
    report to ``out_dir/report``; the report is returned as read back.
    """
    out_dir = (out_dir or new_scratch_path(spark, "plate_gap_fill")).rstrip("/")
    filled, summary = grid.fill_gaps(read_table(spark, tables_dir, "plate_cells"))
    write_table(filled, f"{out_dir}/cells", partition_by=["grid_id"])
    write_table(summary, f"{out_dir}/report")
    report = spark.read.parquet(f"{out_dir}/report")
    return report.select(
        F.col("grid_id").cast("long"), "n_cells", "n_gaps", "sweeps", "max_change", "converged"
    )
