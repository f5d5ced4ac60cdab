"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors over hashed n-grams of one to three lower-cased characters. The
document frequencies are counted over all texts to learn from. The weights are fitted on a
bounded sample of them by follow-the-regularised-leader with elastic-net penalties, which leaves
most weights at zero, and a temperature fitted on rows that the weights did not see makes the
scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.llm.frames import prepare, with_outputs
from astrolabe.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 1 << 16
SIZES = (1, 2, 3)
PIECE = 1 << 20
#: Rows in the sample that the weights are fitted on, spread evenly over the languages.
FIT_ROWS = 6000
SCALE = 30.0


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  #: buckets x languages, times inverse document frequency
    bias: np.ndarray
    temperature: float


def gram_buckets(text: str) -> np.ndarray:
    """Bucket of every n-gram of a text, a size after the other."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    parts, value = [], np.zeros(len(codes), dtype=np.uint32)
    for size in SIZES:
        value = (value[: len(codes) - size + 1] + codes[size - 1 :]) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
        parts.append(value >> np.uint32(16))
        if len(value) < 2:
            break
    return np.concatenate(parts)


def _pieces(text: str) -> Iterator[str]:
    """A long text in pieces, each starting with the end of the one before."""
    step = PIECE - max(SIZES) + 1
    return (text[at : at + PIECE] for at in range(0, max(len(text) - max(SIZES) + 1, 1), step))


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, rows = np.zeros(BUCKETS + 1, dtype=np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            seen = np.zeros(BUCKETS, dtype=bool)
            for piece in _pieces(text.as_py()):
                seen[gram_buckets(piece)] = True
            counts[:-1] += seen
            counts[-1] += 1
    filled = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(counts[filled])], names=["bucket", "rows"])


def _gram_counts(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts:
        counts = sum(np.bincount(gram_buckets(piece), minlength=BUCKETS) for piece in _pieces(text.as_py()))
        filled = np.flatnonzero(counts)
        out.append(np.stack([filled, counts[filled]]).astype("<i4").tobytes())
    return pa.array(out, pa.binary())


def _softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


class _Vectors(Sequence):
    """Rows as (buckets, values) pairs, made from their packed n-gram counts when asked for: they take four times the room."""

    def __init__(self, grams: list[bytes], idf: np.ndarray) -> None:
        self.grams, self.idf = grams, idf

    def __len__(self) -> int:
        return len(self.grams)

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        at, counts = np.frombuffer(self.grams[row], dtype="<i4").reshape(2, -1)
        return np.append(at, BUCKETS), np.append(SCALE * counts / counts.sum() * self.idf[at], 1.0)


def _fit_weights(rows: Sequence, labels: np.ndarray, classes: int, epochs: int = 6, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Follow-the-regularised-leader over small batches; rows are (buckets, values) pairs."""
    sums, squares = (np.zeros((BUCKETS + 1, classes)) for _ in range(2))
    draw = np.random.default_rng(5)

    def weights(at: np.ndarray) -> np.ndarray:
        z = sums[at]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(squares[at])) / alpha + l2))

    for _ in range(epochs):
        for batch in np.array_split(draw.permutation(len(rows)), max(1, len(rows) // 32)):
            buckets, values = zip(*(rows[i] for i in batch))
            at, place = np.unique(np.concatenate(buckets), return_inverse=True)
            values, own = np.concatenate(values), np.repeat(np.arange(len(batch)), [len(row) for row in buckets])
            dense = np.zeros((len(batch), len(at)))
            dense[own, place] = values
            now = weights(at)
            error = _softmax(dense @ now)
            error[np.arange(len(batch)), labels[batch]] -= 1
            gradient = dense.T @ error
            after = squares[at] + gradient**2
            sums[at] += gradient - (np.sqrt(after) - np.sqrt(squares[at])) / alpha * now
            squares[at] = after
    return weights(np.arange(BUCKETS + 1))


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes the labels likeliest; at least one half, as a check on tiny samples."""
    if not len(logits):
        return 1.0
    choices = np.geomspace(0.5, 20, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", row_key: str = "doc_id", fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Fits a model on rows with a text and a language; other rows are ignored.

    Document frequencies cover all these rows, the weights about ``fit_rows`` of them, chosen by a
    hash of ``row_key`` and the text and spread evenly over the languages. The sample's n-gram
    counts are gathered where the job starts, about 10 kB for each row.
    """
    prepare(labelled.sparkSession)
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(row_key).alias("key")).where("text is not null and text != '' and lang is not null")
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    found = rows.select("text").mapInArrow(_document_frequencies, "bucket int, rows long").groupBy("bucket").agg(F.sum("rows").alias("rows")).toPandas()
    frequency = np.zeros(BUCKETS + 1)
    frequency[found["bucket"]] = found["rows"]
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 0.1

    rates = F.create_map(*(F.lit(x) for name in languages for x in (name, min(1.0, fit_rows / len(languages) / sizes[name]))))
    draw = F.pmod(F.xxhash64("key", "text"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(draw < F.element_at(rates, F.col("lang"))).select("lang", F.arrow_udf(_gram_counts, "binary")("text").alias("grams"), draw.alias("draw"))
    sample = sorted(sample.collect(), key=lambda row: (row["draw"], row["lang"]))
    labels = np.array([languages.index(row["lang"]) for row in sample], dtype=np.int64)
    held = np.arange(len(sample)) % 5 == 4
    learned, tried = (_Vectors([sample[i]["grams"] for i in np.flatnonzero(chosen)], idf) for chosen in (~held, held))
    weights = _fit_weights(learned, labels[~held], len(languages))
    logits = np.array([values @ weights[at] for at, values in tried])
    return LanguageModel(languages, SCALE * idf[:, None] * weights[:-1], weights[-1], _fit_temperature(logits, labels[held]))


def _guess(text: str | None, model: LanguageModel, table: np.ndarray) -> tuple[str, float]:
    if not text or not model.languages or not regex.search(r"\p{L}", text):
        return UNKNOWN, 0.0
    total, grams = np.zeros(len(model.languages)), 0
    for piece in _pieces(text):
        found = gram_buckets(piece)
        counts = np.bincount(found, minlength=BUCKETS) if len(found) > BUCKETS // 4 else None
        total += table[found].sum(axis=0, dtype=np.float64) if counts is None else counts @ table
        grams += len(found)
    scores = _softmax((total / grams + model.bias)[None] / model.temperature)[0]
    best = int(scores.argmax())
    return model.languages[best], float(scores[best])


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the probability that the model gives the language.

    They replace input columns of the same names. Texts that are null or have no letter, and all
    texts if the model knows no language, get ``und`` with score 0. Ties go to the language that
    comes first in the alphabet.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        known = shared.value
        table = known.weights.astype(np.float32)
        guesses = [_guess(value.as_py(), known, table) for value in texts]
        names, scores = zip(*guesses) if guesses else ((), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    guessed = docs.select(F.struct("*").alias("row"), F.arrow_udf(predict, "struct<lang: string, score: double>")(F.col(text)).alias("guess"))
    return with_outputs(guessed, {"lang_pred": F.col("guess.lang"), "score": F.col("guess.score")})


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the ids, which no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out()))
    return predict_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
