"""End-to-end jobs. Each takes ``(spark, tables_dir)`` and returns its result DataFrame.

Jobs that write tables take an optional output folder; without one they write under
the session's shared scratch folder (``spark.checkpoint.dir``).
"""
