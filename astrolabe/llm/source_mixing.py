"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key, divided by its quality weight, so that taking documents
in the order of their keys is an Efraimidis-Spirakis sample. A source first goes into the mix
whole as often as its target holds it (complete epochs); the rest of the target is filled from
the documents with the smallest keys.

The running sum over a source's keys is taken in two steps, over bins of keys and then inside
each bin, so that no task handles a whole source. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from astrolabe.llm.frames import with_outputs
from astrolabe.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
KEY_BINS = 4096
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>!]"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_text_quality(text: Column) -> Column:
    """Quality weight between 0 and 1 that falls with the number of symbols for each word."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(SYMBOL)), F.lit(0))
    return 1 / (1 + 4 * symbols / F.greatest(word_count(text), F.lit(1)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target of each source, from one row per source with ``source`` and ``source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share the sum of all
    sizes. A target stops at ``max_epochs`` times its source's size, and the others share what is
    over. All of these rows, one for each source, are ranked in one task.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("most", max_epochs * F.col("source_size").cast("double"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # What a unit of weight gets if exactly the sources before this one stop at their limit: largest for the true cut.
    level = (F.sum("source_size").over(everything) - (F.sum("most").over(before) - F.col("most"))) / F.sum("weight").over(after)
    target = F.least("most", F.col("weight") * F.max("level").over(everything))
    return ranked.withColumn("level", level).select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", weights: tuple[int, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS, quality: Column | None = None, seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document, so that every source meets its target of words.

    Returns the input columns and ``size`` (words of the text), ``source_size``, ``target`` (both
    of the source), ``copies`` and ``taken`` (size times copies); they replace input columns of
    the same names. A source's taken words differ from its target by at most half of one document.
    ``quality`` is a positive weight for each document, by default :func:`plain_text_quality`; null
    or non-positive weights count as the smallest.

    A null text has size 0. Documents without words follow the order of the keys like all others.
    A null source is a source of its own. Rows that repeat id and text have one key and may be
    taken differently from each other, but reruns take as many of them.
    """
    quality = plain_text_quality(F.col(text)) if quality is None else quality
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 11) + 0.5) / float(1 << 53)
    safe = F.greatest(F.coalesce(quality, F.lit(0.0)), F.lit(1e-6))
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), (-F.log(draw) / safe).alias("key"))
    rows = rows.withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * KEY_BINS).cast("int"))

    bins = rows.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    targets = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = bins.withColumn("before", F.sum("bin_size").over(earlier) - F.col("bin_size"))
    same = lambda a, b: a.eqNullSafe(b)
    bins = bins.alias("b").join(targets.alias("t"), same(F.col("b.source"), F.col("t.source")))
    bins = bins.select(F.col("b.source").alias("of"), F.col("bin").alias("at"), "before", "source_size", "target")

    inside = Window.partitionBy("source", "bin").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("upto", F.sum("size").over(inside))
    placed = rows.join(bins, same(F.col("source"), F.col("of")) & (F.col("bin") == F.col("at")))
    epochs = F.least(F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + 1e-9), F.lit(max_epochs))
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    chosen = (epochs < max_epochs) & (middle < F.col("target") - epochs * F.col("source_size"))
    copies = (epochs + chosen.cast("int")).cast("int")
    return with_outputs(
        placed,
        {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"), "copies": copies, "taken": F.col("size") * copies},
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")
