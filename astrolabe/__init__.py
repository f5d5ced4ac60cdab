"""astrolabe: Spark-native analytics for survey tables.

The library matches radio detections within per-axis tolerances to find
repeating sources, measures the shape of clusters of high-dimensional points
with grouped principal-component analysis, fills and smooths gridded
readings, and trains and scores dense regression networks over DataFrames.

Layout:

* ``functions``  column-expression helpers (vectors, number parsing, tolerance predicates)
* ``sources``    readers, validators and writers for the raw tables
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      end-to-end jobs taking ``(spark, tables_dir)``
* ``streaming``  Structured Streaming jobs with checkpoints and idempotent sinks
"""

__version__ = "0.1.0"
