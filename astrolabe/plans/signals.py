"""The repeating-source search over radio blips and detector text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.functions.tolerance import DEFAULT_TOLERANCES
from astrolabe.functions.vectors import is_finite
from astrolabe.operators import catalog, periods, proximity
from astrolabe.operators.proximity import KEY_AXES, materialise
from astrolabe.operators.versions import BLIP_COLUMNS, distinct_rows, latest_versions, merge_latest
from astrolabe.session import new_scratch_path
from astrolabe.sources import detector, text_files
from astrolabe.sources.tables import path_exists, read_table, write_table

SOURCE_COLUMNS = (*KEY_AXES, "blip_count", "first_t", "last_t", "time_span")


def current_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals: per blip_id the latest logged version of the blip."""
    blips = read_table(spark, tables_dir, "blips").select(*BLIP_COLUMNS)
    return latest_versions(blips)


# -- blips: versions -------------------------------------------------------------


def blip_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blips without re-delivered copies; corrected versions are all kept."""
    return distinct_rows(read_table(spark, tables_dir, "blips").select(*BLIP_COLUMNS))


def blip_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Current-state blip table: the latest logged version per blip_id, written and read back.

    Versions that an existing ``target`` already holds take part in the choice.
    """
    target = target or new_scratch_path(spark, "blips_current")
    current = current_signals(spark, tables_dir)
    if path_exists(spark, target):
        current = merge_latest(spark.read.parquet(target), current)
    write_table(current, target)
    return spark.read.parquet(target)


# -- band join and source statistics -------------------------------------------------


def tolerance_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching source-key pairs (0.2 degree, 0.2 MHz box) with each side's signal count."""
    return proximity.tolerance_pairs(current_signals(spark, tables_dir), DEFAULT_TOLERANCES)


def neighbor_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source key and time, the number of matching pairs whose second signal has that time."""
    return proximity.neighbor_times(current_signals(spark, tables_dir), DEFAULT_TOLERANCES)


def source_blip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals holding each key and the matching pairs it heads (m signals x n matches)."""
    stats = proximity.source_statistics(current_signals(spark, tables_dir))
    return stats.select(*KEY_AXES, "n_signals", "blip_count")


def source_time_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest matching time per key and the span between them (not a period)."""
    stats = proximity.source_statistics(current_signals(spark, tables_dir))
    return stats.select(*KEY_AXES, "first_t", "last_t", "time_span")


def strongest_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key with the most matching blips, its count and time span."""
    return proximity.strongest_sources(current_signals(spark, tables_dir)).select(*SOURCE_COLUMNS)


def top_sources(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten strongest keys, ranked, as a follow-up list."""
    return proximity.strongest_sources(current_signals(spark, tables_dir), k).select("rank", *SOURCE_COLUMNS)


def strongest_source_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest key when each matching signal counts once per key."""
    stats = proximity.source_statistics(current_signals(spark, tables_dir))
    return proximity.rank_sources(stats, "match_count", 1).select(
        *KEY_AXES, "match_count", "first_t", "last_t", "time_span"
    )


def source_blip_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All times behind the strongest key with their repeat counts."""
    times = proximity.materialise(proximity.key_times(current_signals(spark, tables_dir)))
    keys = proximity.materialise(proximity.keys_from_times(times))
    return proximity.source_blip_times(times, proximity.strongest_of(keys)).select("t", "copies")


def approx_source_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct source keys among current, matchable signals."""
    return proximity.approx_key_count(current_signals(spark, tables_dir))


def approx_strongest_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest key with its count, quickly: only keys that can win get their pairs counted.

    The bounds that rule the others out are exact, so the count is too.
    """
    top = proximity.strongest_sources(current_signals(spark, tables_dir))
    return top.select(*KEY_AXES, F.col("blip_count").cast("double").alias("blip_count_est"))


def archive_crossmatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey source keys that archived detector lines confirm.

    Per key: the survey signals that hold it, the archived signals within tolerance of it, each
    counted once, and the first and last time of those.
    """
    survey = materialise(proximity.source_keys(current_signals(spark, tables_dir)))
    archive = materialise(proximity.source_keys(detector.valid_signals(read_table(spark, tables_dir, "blip_lines"))))
    stats = proximity.source_statistics(None, keys=archive, heads=survey)
    return stats.select(
        *KEY_AXES, F.col("n_signals").alias("n_survey"), F.col("match_count").alias("n_archive"), "first_t", "last_t"
    )


# -- separate sources and their periods -----------------------------------------------


def matchable_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current signals that can match others; a time that is not finite is null."""
    signals = proximity.matchable(current_signals(spark, tables_dir))
    return signals.withColumn("t", F.when(is_finite(F.col("t")), F.col("t")))


def source_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalogue of separate sources, each blip credited to one of them.

    Writes ``catalog`` and ``blips`` (every usable blip_id with the key of its source) under ``out_dir``.
    """
    out_dir = (out_dir or new_scratch_path(spark, "source_catalog")).rstrip("/")
    signals = materialise(matchable_signals(spark, tables_dir).select("blip_id", *KEY_AXES, "t"))
    credited = materialise(catalog.credited_keys(materialise(proximity.source_keys(signals))))
    write_table(catalog.source_catalog(credited).drop("match_count"), f"{out_dir}/catalog")
    owners = credited.select(*KEY_AXES, *(F.col(f"source.{axis}").alias(f"source_{axis}") for axis in KEY_AXES))
    write_table(signals.join(owners, list(KEY_AXES)).select("blip_id", *(f"source_{axis}" for axis in KEY_AXES)), f"{out_dir}/blips")
    return spark.read.parquet(f"{out_dir}/catalog")


def source_periodicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pulse period of the strongest source; null where its times keep no beat."""
    times = materialise(proximity.key_times(matchable_signals(spark, tables_dir)))
    top = materialise(proximity.strongest_of(materialise(proximity.keys_from_times(times))).select(*KEY_AXES, "n_signals"))
    found = periods.regular_periods(proximity.source_blip_times(times, top).select(F.lit(1).alias("source"), "t"), ["source"])
    return top.join(F.broadcast(found), F.lit(True), "left").select(*KEY_AXES, F.coalesce("n_times", F.lit(0).cast("long")).alias("n_times"), "period")


def pulsar_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The separate sources whose matching blips keep a regular beat, with their periods."""
    times = materialise(proximity.key_times(matchable_signals(spark, tables_dir)))
    sources = catalog.source_catalog(catalog.credited_keys(materialise(proximity.keys_from_times(times))))
    # A source with fewer matching signals has fewer times, too.
    sources = materialise(sources.where(F.col("match_count") >= periods.FEWEST).select(*(F.col(axis).alias(f"source_{axis}") for axis in KEY_AXES)))
    near = proximity.tolerance_join(
        sources, times.where("t is not null"), {a: DEFAULT_TOLERANCES[a] for a in KEY_AXES}, {a: f"source_{a}" for a in KEY_AXES}, {a: a for a in KEY_AXES}
    )
    found = periods.regular_periods(near.select(*(F.col(f"source_{axis}").alias(axis) for axis in KEY_AXES), "t"), KEY_AXES)
    return found.where("period is not null").select(*KEY_AXES, "n_times", "period")


# -- detector text files ---------------------------------------------------------------


def read_signals_strict(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every detector line as a signal; one invalid line fails the job and nothing is written."""
    target = target or new_scratch_path(spark, "signals_strict")
    write_table(detector.strict_signals(read_table(spark, tables_dir, "blip_lines")), target)
    return spark.read.parquet(target)


def blip_ingest(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
) -> DataFrame:
    """Valid lines to a signals table, invalid ones to a quarantine table.

    Each (file_name, line_no) loads once across re-deliveries and runs: lines that an
    existing ``target`` already holds stay as they are, and the others are added.
    """
    out = target or new_scratch_path(spark, "ingest")
    valid, _ = ingest_lines(read_table(spark, tables_dir, "blip_lines"), out)
    return valid


def ingest_lines(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parses, validates and de-duplicates the lines in one pass.

    Writes one table under ``out_dir`` partitioned by status: ``status=valid`` holds
    the signals and ``status=invalid`` the quarantine. Returns both, read back.
    """
    out_dir = out_dir.rstrip("/")
    table = detector.classified_once(lines)
    if path_exists(lines.sparkSession, out_dir):
        loaded = lines.sparkSession.read.schema(table.schema).parquet(out_dir)
        table = loaded.unionByName(table.join(loaded, list(detector.LINE_KEY), "left_anti"))
    write_table(table, out_dir, partition_by=["status"])
    written = lines.sparkSession.read.schema(table.schema).parquet(out_dir)
    valid = written.filter(F.col("status") == "valid").select(*detector.LINE_KEY, *detector.SIGNAL_AXES)
    invalid = written.filter(F.col("status") == "invalid").select(
        *detector.LINE_KEY, "line", "n_tokens", "reason"
    )
    return valid, invalid


def load_signal_files(spark: SparkSession, folder: str, out_dir: str | None = None, pattern: str = "*.dat") -> DataFrame:
    """Signals from a folder tree of detector text files, with file and line number.

    Writes ``signals``, and ``quarantine`` with every malformed line and its reason, under ``out_dir``.
    """
    out_dir = (out_dir or new_scratch_path(spark, "signal_files")).rstrip("/")
    lines = text_files.signal_lines(spark, folder, detector.classify_lines, detector.SIGNAL_AXES, pattern)
    write_table(lines.where("reason is not null").select(*detector.LINE_KEY, "line", "n_tokens", "reason"), f"{out_dir}/quarantine")
    write_table(lines.where("reason is null").select(*detector.LINE_KEY, *detector.SIGNAL_AXES), f"{out_dir}/signals")
    return spark.read.parquet(f"{out_dir}/signals")


def invalid_blip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detector lines that fail validation, once per (file_name, line_no), with the reason."""
    return detector.invalid_lines(read_table(spark, tables_dir, "blip_lines"))


def pulsar_search(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """From raw detector lines to the strongest source.

    Writes the quarantine of invalid lines, the report row and the winning source's
    times with repeat counts under ``out_dir``; returns the report row.
    """
    out_dir = (out_dir or new_scratch_path(spark, "pulsar_search")).rstrip("/")
    signals, _ = ingest_lines(read_table(spark, tables_dir, "blip_lines"), f"{out_dir}/lines")
    times = proximity.materialise(proximity.key_times(signals))
    keys = proximity.materialise(proximity.keys_from_times(times))
    top = proximity.strongest_of(keys)
    write_table(top.select(*SOURCE_COLUMNS, "n_signals"), f"{out_dir}/report")
    report = spark.read.parquet(f"{out_dir}/report")
    write_table(proximity.source_blip_times(times, report), f"{out_dir}/source_times")
    return report.select(*SOURCE_COLUMNS)
