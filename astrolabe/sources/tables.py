"""Locating and reading the survey tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from astrolabe.session import new_scratch_path


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder; projections and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system (Hadoop API, any scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_version(spark: SparkSession, tables_dir: str, name: str) -> tuple:
    """Name, size and time of each of a table's files, which change whenever the table does."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    listing = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(place, True)
    files = []
    while listing.hasNext():
        file = listing.next()
        files.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(files))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a result table, replacing what a previous run of the job wrote there.

    The rows are computed into the scratch folder first. A job that fails on them leaves the old
    table as it was, and the new one may be computed from the old.
    """
    staged = new_scratch_path(df.sparkSession, "staged")
    df.write.parquet(staged)
    writer = df.sparkSession.read.schema(df.schema).parquet(staged).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
