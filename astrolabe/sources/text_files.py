"""Text files as tables of parsed lines that know their numbers.

Only line feeds end a line. Large files are read in splits, many at a time, and no split knows how many
lines lie before it. So the parsed lines are written first, with their place in their split, and numbered from
the line counts of the splits. Nothing but these counts is brought together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from astrolabe.functions.parsing import is_decimal_number, to_double
from astrolabe.functions.vectors import is_finite
from astrolabe.operators.proximity import materialise


def _root(spark: SparkSession, path: str) -> str:
    """The path as Spark names the files below it, but without escapes."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString().rstrip("/")


def numbered_lines(spark: SparkSession, path: str, parse: Callable[[DataFrame], DataFrame], pattern: str = "*") -> DataFrame:
    """All lines of the files below a folder whose names match ``pattern``, or of one file, parsed.

    ``parse`` gets the column ``line`` and chooses what to keep of it, beside ``_file`` and ``_split``. Lines that it drops
    are not counted.
    Adds ``file_name`` (the path below the folder), ``line_no`` (from 1 in the file) and ``position`` (from 1 over all
    files in the order of their names).
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    lines = reader.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_split"))
    lines = materialise(parse(lines).withColumn("_at", F.monotonically_increasing_id()))
    splits = lines.groupBy("_file", "_split").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    splits = splits.withColumn("_before", F.sum("_n").over(Window.partitionBy("_file").orderBy("_split")) - F.col("_n"))
    files = splits.groupBy("_file").agg(F.sum("_n").alias("_lines"))
    # One row for each file.
    files = files.select("_file", (F.sum("_lines").over(Window.orderBy("_file")) - F.col("_lines")).alias("_earlier"))
    numbers = splits.join(files, "_file").select("_file", "_split", (F.col("_before") - F.col("_first") + 1).alias("_shift"), "_earlier")
    plain = F.url_decode(F.replace(F.col("_file"), F.lit("+"), F.lit("%2B")))
    root = _root(spark, path)
    return lines.join(numbers, ["_file", "_split"]).select(
        *(name for name in lines.columns if not name.startswith("_")),
        F.when(plain == root, F.element_at(F.split(plain, "/"), -1)).otherwise(F.substr(plain, F.lit(len(root) + 2))).alias("file_name"),
        (F.col("_at") + F.col("_shift")).alias("line_no"), (F.col("_at") + F.col("_shift") + F.col("_earlier")).alias("position"),
    )


def comma_fields(line: Column) -> Column:
    """The fields of a comma-separated line, without the blanks around them."""
    return F.transform(F.split(line, ",", -1), lambda field: F.regexp_extract(field, r"^\s*(.*?)\s*$", 1))


def is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def all_numbers(fields: Column, count: int) -> Column:
    """Whether the first ``count`` fields are finite decimal numbers."""
    checks = [F.coalesce(is_decimal_number(F.get(fields, i)) & is_finite(to_double(F.get(fields, i))), F.lit(False)) for i in range(count)]
    return reduce(lambda a, b: a & b, checks)


def numbers(fields: Column, count: int) -> Column:
    return F.array(*(to_double(F.get(fields, i)) for i in range(count)))


def point_lines(spark: SparkSession, path: str, dim: int) -> DataFrame:
    """Comma-separated points: ``position``, ``x`` (the first ``dim`` numbers), and ``reason`` and ``line`` where there is no point.

    Reasons: 'blank', 'short' (too few fields) or 'bad_number'.
    """

    def parse(lines: DataFrame) -> DataFrame:
        fields = F.col("fields")
        reason = F.when(is_blank(F.col("line")), "blank").when(F.size(fields) < dim, "short").when(~all_numbers(fields, dim), "bad_number")
        parsed = lines.withColumn("fields", comma_fields(F.col("line"))).withColumn("reason", reason)
        good = F.col("reason").isNull()
        return parsed.select("_file", "_split", F.when(good, numbers(fields, dim)).alias("x"), "reason", F.when(~good, F.col("line")).alias("line"))

    return numbered_lines(spark, path, parse).select("position", "x", "reason", "line")


def value_lines(spark: SparkSession, path: str, width: int, name: str) -> DataFrame:
    """Comma-separated lines of exactly ``width`` numbers: ``position`` and the array ``name``, null for any other line.

    Such a line is kept as ``<name>_line``. Blank lines are skipped and not counted.
    """

    def parse(lines: DataFrame) -> DataFrame:
        fields = F.col("fields")
        parsed = lines.where(~is_blank(F.col("line"))).withColumn("fields", comma_fields(F.col("line")))
        parsed = parsed.withColumn("good", (F.size(fields) == width) & all_numbers(fields, width))
        return parsed.select("_file", "_split", F.when(F.col("good"), numbers(fields, width)).alias(name), F.when(~F.col("good"), F.col("line")).alias(f"{name}_line"))

    return numbered_lines(spark, path, parse).select("position", name, f"{name}_line")


def signal_lines(spark: SparkSession, path: str, classify: Callable[[DataFrame], DataFrame], columns: Sequence[str], pattern: str) -> DataFrame:
    """Detector lines as ``classify`` reads them, with file and line number; the raw line stays where it gives a reason."""

    def parse(lines: DataFrame) -> DataFrame:
        kept = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
        return classify(lines).select("_file", "_split", *columns, "n_tokens", "reason", kept)

    return numbered_lines(spark, path, parse, pattern).withColumn("line_no", F.col("line_no").cast("int")).drop("position")
