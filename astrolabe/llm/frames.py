"""Helpers to carry whole input rows beside an operator's own columns."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.session import new_scratch_path, ship_package

#: Texts travel between Spark and Python in batches of about this size, whatever their number.
BATCH_BYTES = 8 << 20
#: Freed arrays above this size return to the system at once (glibc's M_MMAP_THRESHOLD).
MAPPED_BYTES, M_MMAP_THRESHOLD = 1 << 20, -3


def _return_freed_memory() -> None:
    """Spark keeps Python workers for later jobs, so a worker must not hold on to what it has freed."""
    pa.set_memory_pool(pa.system_memory_pool())
    option = getattr(ctypes.CDLL(None), "mallopt", None)
    if option:
        option(M_MMAP_THRESHOLD, MAPPED_BYTES)


if TaskContext.get() is not None:
    _return_freed_memory()


def prepare(spark: SparkSession) -> None:
    """Lets the session's Python workers import this package and bounds the batches they get."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def with_outputs(rows: DataFrame, outputs: dict[str, Column], whole: str = "row") -> DataFrame:
    """The input columns held in the struct ``whole``, then the outputs.

    An output replaces an input column of the same name, in any case.
    """
    taken = {name.lower() for name in outputs}
    kept = [f.name for f in rows.schema[whole].dataType.fields if f.name.lower() not in taken]
    return rows.select(
        *(F.col(whole)[name].alias(name) for name in kept),
        *(column.alias(name) for name, column in outputs.items()),
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes an intermediate table to the shared scratch folder and reads it back.

    This cuts the lineage, and rows lost with an executor are read again, not recomputed.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
