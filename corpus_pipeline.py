"""Preparing a corpus for training: language filter, deduplication, source mix, tokens.

``STAGES`` names the stages in order. Each takes the documents its predecessor kept and returns
the next ones; ``run`` writes every result to the shared scratch folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.llm.byte_pairs import encode_texts
from astrolabe.llm.frames import stored, with_outputs
from astrolabe.llm.language_id import UNKNOWN, fit_languages, predict_languages
from astrolabe.llm.near_duplicates import near_duplicate_groups
from astrolabe.llm.source_mixing import mix_sources
from astrolabe.llm.substring_dedup import remove_copied_passages
from astrolabe.sources.tables import read_table

#: Documents whose likeliest language is less probable than this are rejected.
MIN_LANGUAGE_SCORE = 0.4


def _carried(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns an operator needs beside the whole row, which keeps its own column names."""
    return docs.select(F.struct("*").alias("document"), *columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents without a letter or in no known language; a corpus without labels stays whole."""
    model = fit_languages(docs)
    if not model.languages:
        return docs
    guessed = predict_languages(_carried(docs, "text"), model)
    return guessed.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Ids may repeat or be null, so rows are told apart by a hash of all their columns. Of equal rows
    one stays. Null ids come last.
    """
    numbered = docs.select(F.struct("*").alias("document"), F.xxhash64(*docs.columns).alias("number"))
    groups = near_duplicate_groups(numbered.select("number", "document.doc_id", "document.text"), doc_id="number")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "number")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first.number")
    return numbered.join(kept, "number").groupBy("number").agg(F.first("document").alias("document")).select("document.*")


def cut_copied_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds; documents of which nothing stays go."""
    cut = remove_copied_passages(_carried(docs, "doc_id", "text")).where("n_removed = 0 or n_removed < n_words")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("document.n_chars"))
    return with_outputs(cut, {"text": F.col("text"), "n_chars": n_chars}, whole="document").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or drops documents so that every source has its share of the words."""
    mixed = mix_sources(_carried(docs, "doc_id", "text", "source")).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds packed token ids, and whether they decode to the text."""
    encoded = encode_texts(_carried(docs, "text"), exact="round_trip")
    return with_outputs(encoded, {name: F.col(name) for name in ("n_tokens", "token_ids", "round_trip")}, whole="document")


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("copied_passages", cut_copied_passages),
    ("source_mix", mix_to_targets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenized training corpus made from the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
