"""Document quality by a vote of the most similar labelled documents.

A text is described by the shapes of its words: kinds of characters, length, and whether the word
or its neighbourhood repeats. Weighted by inverse document frequency and projected on the leading
singular vectors of the labelled sample, these counts give a short latent-semantic vector. Every
document is compared with all broadcast labelled vectors by exact cosine products, in blocks, and
its nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.llm.frames import prepare, with_outputs
from astrolabe.llm.words import TextBlock, mix, text_blocks, windows
from astrolabe.sources.tables import read_table

TERM_BITS = 14
TERMS = 1 << TERM_BITS
#: Labelled documents that are broadcast, about 200 bytes each.
LABELLED_ROWS = 4000
LATENT, NEIGHBOURS, GOOD = 24, 15, 0.3

_KINDS = {1: b"abcdefghijklmnopqrstuvwxyz", 2: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 4: b"0123456789", 8: b"#*$%&|<>!=@/\\_{}[]~^+", 16: b".,;:?"}
_KIND = np.full(256, 32, dtype=np.uint8)
_KIND[0x80:] = 1
for _bit, _members in _KINDS.items():
    _KIND[np.frombuffer(_members, dtype=np.uint8)] = _bit
_KIND[[0x20, *range(0x09, 0x0E)]] = 0


@dataclass
class QualityModel:
    idf: np.ndarray
    axes: np.ndarray  #: terms x latent dimensions
    vectors: np.ndarray  #: unit vectors of the labelled documents
    labels: np.ndarray
    prior: float


def word_terms(block: TextBlock) -> np.ndarray:
    """The shape of each word as a number below TERMS."""
    if not len(block.starts):
        return np.empty(0, dtype=np.int64)
    kinds = _KIND[block.data]
    term = np.bitwise_or.reduceat(kinds, block.starts).astype(np.int64)
    term |= (kinds[block.starts] == 2).astype(np.int64) << 6
    last = kinds[block.ends - 1]
    term |= np.where(last == 16, 1, np.where(last == 8, 2, np.where(last == 4, 3, 0))).astype(np.int64) << 7
    term |= np.digitize(block.ends - block.starts, (4, 9, 17)).astype(np.int64) << 9
    hashes, row = block.word_hashes(), block.row_of_word
    same = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    term[1:] |= same.astype(np.int64) << 11
    grams = windows(hashes, 3)
    keys = grams ^ mix(row[: len(grams)].astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    term[order[1:][keys[order][1:] == keys[order][:-1]]] |= 1 << 12
    return term


def _counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Row, term and count of each term of each row, block by block, and the number of rows."""
    for block in text_blocks(texts):
        key, count = np.unique(block.row_of_word << TERM_BITS | word_terms(block), return_counts=True)
        yield key >> TERM_BITS, key & (TERMS - 1), count, block.rows


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, rows = np.zeros(TERMS, dtype=np.int64), 0
    for batch in batches:
        for _, term, _, n in _counts(batch.column(0)):
            total += np.bincount(term, minlength=TERMS)
            rows += n
    filled = np.append(np.flatnonzero(total), TERMS)
    yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(np.append(total, rows)[filled])], names=["term", "rows"])


def _weighted(term: np.ndarray, count: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return np.log1p(count) * idf[term]


def _sketch(texts: pa.Array) -> pa.Array:
    """Terms and counts of each text, packed."""
    out = []
    for row, term, count, rows in _counts(texts):
        bounds = np.searchsorted(row, np.arange(rows + 1))
        packed = np.stack([term, count], axis=1).astype("<i4")
        out.extend(packed[a:b].tobytes() for a, b in zip(bounds, bounds[1:]))
    return pa.array(out, pa.binary())


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _leading_axes(matrix: np.ndarray, size: int) -> np.ndarray:
    """Leading right singular vectors, by subspace iteration."""
    size = min(size, *matrix.shape)
    basis = np.random.default_rng(3).normal(size=(matrix.shape[1], size + 8))
    for _ in range(8):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    _, _, axes = np.linalg.svd(matrix @ basis, full_matrices=False)
    return (basis @ axes.T)[:, :size]


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", labelled_rows: int = LABELLED_ROWS) -> QualityModel:
    """Learns from ``labels`` (columns ``doc_id`` and ``quality``, 0 or 1) and the texts of ``docs``.

    Document frequencies cover all texts. About ``labelled_rows`` labelled documents, chosen by a
    hash of their id, become the neighbours. Null labels and ids without a text are ignored.
    """
    prepare(docs.sparkSession)
    found = docs.select(F.coalesce(F.col(text), F.lit(""))).mapInArrow(_document_frequencies, "term int, rows long").groupBy("term").agg(F.sum("rows").alias("rows")).toPandas()
    frequency = np.zeros(TERMS + 1)
    frequency[found["term"]] = found["rows"]
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 0.1

    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    rate = labelled_rows / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("neighbours")), F.lit(1 << 30)) < int(rate * (1 << 30)))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text is not null")
    sample = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", F.arrow_udf(_sketch, "binary")("text").alias("terms"))
    sample = sorted((row for row in sample.collect() if row["terms"]), key=lambda row: (row["doc_id"], row["quality"]))
    matrix = np.zeros((len(sample), TERMS), dtype=np.float32)
    for i, row in enumerate(sample):
        term, count = np.frombuffer(row["terms"], dtype="<i4").reshape(-1, 2).T
        matrix[i, term] = _weighted(term, count, idf)
    used = np.flatnonzero(matrix.any(axis=0))
    matrix = _unit(matrix[:, used])
    values = np.array([row["quality"] for row in sample], dtype=np.float32)
    axes = np.zeros((TERMS, min(LATENT, max(1, min(matrix.shape)))), dtype=np.float32)
    if len(sample):
        axes[used] = _leading_axes(matrix, LATENT)
    return QualityModel(idf, axes, _unit(matrix @ axes[used]).astype(np.float32), values, float(values.mean()) if len(sample) else 0.5)


def _votes(vectors: np.ndarray, model: QualityModel) -> np.ndarray:
    """Share of label 1 among the nearest labelled vectors, weighted by similarity."""
    near = min(NEIGHBOURS, len(model.labels))
    scores = np.full(len(vectors), model.prior)
    for at in range(0, len(vectors), 1024) if near else ():
        cosine = vectors[at : at + 1024] @ model.vectors.T
        best = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
        weight = np.maximum(np.take_along_axis(cosine, best, axis=1), 1e-3).astype(np.float64) ** 8
        scores[at : at + 1024] = (weight * model.labels[best]).sum(axis=1) / weight.sum(axis=1)
    return scores


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Adds ``score`` (0 to 1, higher for better text) and ``predicted`` (1 from 0.3 on).

    They replace input columns of the same names. Texts without words, null ones included, have no
    neighbours and get the share of good labels.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        known, out = shared.value, [np.empty(0)]
        for row, term, count, rows in _counts(texts):
            vectors = np.zeros((rows, known.axes.shape[1]), dtype=np.float32)
            if len(row):
                first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
                weighted = _weighted(term, count, known.idf)[:, None] * known.axes[term]
                vectors[row[first]] = np.add.reduceat(weighted, first, axis=0)
            scores = _votes(_unit(vectors), known)
            scores[np.bincount(row, minlength=rows) == 0] = known.prior
            out.append(scores)
        return pa.array(np.clip(np.concatenate(out), 0, 1), pa.float64())

    scored = docs.select(F.struct("*").alias("row"), F.arrow_udf(score, "double")(F.col(text)).alias("score"))
    return with_outputs(scored, {"score": F.col("score"), "predicted": (F.col("score") >= GOOD).cast("int")})


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the ids, whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
