"""Nearest vectors by multi-index hashing of learned binary codes.

A rotation learned on a bounded sample turns vectors into binary codes whose bits lose little of
the distances (iterative quantisation; several rotations give longer codes). Each code is split
into substrings of eight bits, and each substring has an index of its own. Two codes within a
Hamming radius agree in at least one substring up to the radius divided by the number of
substrings, so probing all indexes retrieves every code within the radius. Those are ranked by the
distance of the original vectors.

Queries and vectors are dealt into blocks of bounded size, and each task searches one block of
vectors for one block of queries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from astrolabe.llm.frames import prepare
from astrolabe.sources.tables import read_table

NEAREST = 10
ROTATIONS = 4
SAMPLE_ROWS = 4000
#: Share of true neighbours in the sample whose codes the search radius holds.
COVERED = 0.98
VECTOR_BLOCK, QUERY_BLOCK = 16384, 2048
_ONES = np.bitwise_count(np.arange(256, dtype=np.uint8))


@dataclass
class BinaryCodes:
    mean: np.ndarray
    planes: np.ndarray  #: dimensions x bits
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Packed code of each vector, a byte for each substring."""
        return np.packbits((vectors - self.mean) @ self.planes > 0, axis=1)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum((left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T, 0)


def learn_codes(sample: np.ndarray, rotations: int = ROTATIONS, nearest: int = NEAREST) -> BinaryCodes:
    """Learns rotations that bring the sample close to the corners of a cube, and a search radius."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    centred = centred @ axes
    draw, planes = np.random.default_rng(11), []
    for _ in range(rotations):
        turn, _ = np.linalg.qr(draw.normal(size=(sample.shape[1], sample.shape[1])))
        for _ in range(20):
            left, _, right = np.linalg.svd(np.sign(centred @ turn).T @ centred, full_matrices=False)
            turn = (left @ right).T
        planes.append(axes @ turn)
    codes = BinaryCodes(mean, np.concatenate(planes, axis=1), 0)
    packed, asked = codes.encode(sample), sample[:500]
    near = np.argsort(_distances(asked, sample), axis=1)[:, 1 : nearest + 1]
    apart = np.bitwise_count(packed[: len(asked), None] ^ packed[near]).sum(axis=2, dtype=np.int64)
    codes.radius = int(np.quantile(apart, COVERED)) if apart.size else 8 * packed.shape[1]
    return codes


class MultiIndex:
    """One index for each byte of the codes: the rows that hold each of its 256 values."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable").T.copy()
        self.starts = np.stack([np.searchsorted(column[rows], np.arange(257)) for column, rows in zip(codes.T, self.rows)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes are within a Hamming radius, ascending."""
        found = np.zeros(len(self.codes), dtype=bool)
        for value, rows, starts in zip(code, self.rows, self.starts):
            for near in np.flatnonzero(_ONES[np.arange(256) ^ int(value)] <= radius // len(code)):
                found[rows[starts[near] : starts[near + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=np.int64) <= radius]


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    column = table.column("vector").combine_chunks()
    return table.column("id").to_numpy(), column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _searcher(codes: BinaryCodes, nearest: int):
    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if queries.num_rows and block.num_rows:
            (asked, points), (ids, vectors) = _vectors(queries), _vectors(block)
            order = np.argsort(ids, kind="stable")
            ids, vectors = ids[order], vectors[order]
            index = MultiIndex(codes.encode(vectors))
            for own, point, code in zip(asked, points, codes.encode(points)):
                radius, bits = codes.radius, 8 * len(code)
                rows = index.within(code, radius)
                while (ids[rows] != own).sum() < nearest and radius < bits:
                    radius = min(bits, radius + bits // 16)
                    rows = index.within(code, radius)
                rows = rows[ids[rows] != own]
                distance = np.sqrt(((vectors[rows] - point) ** 2).sum(axis=1))
                best = np.argsort(distance, kind="stable")[:nearest]
                out[0].extend([own] * len(best))
                out[1].extend(ids[rows[best]])
                out[2].extend(distance[best])
        return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())], names=["query_id", "vec_id", "score"])

    return search


def _usable(vector: Column) -> Column:
    """Not null, not zero, and all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: Column, vec_id: str = "vec_id", vector: str = "embedding", nearest: int = NEAREST) -> DataFrame:
    """The vectors found nearest to each row for which ``queries`` holds, itself left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance in
    double precision; ties go to the smaller id. Every vector is indexed; the search is
    approximate, as a neighbour whose code lies beyond the radius is missed.

    Vectors that are null, zero, or hold null or non-finite components take no part, nor do rows
    with a null id and vectors of another length than most. With fewer candidates than ``nearest``
    a query gets them all. Rows that repeat an id and a vector count once.
    """
    spark = vectors.sparkSession
    prepare(spark)
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector")))
    counted = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries"), F.mode(F.size("vector")).alias("length")).first()
    if not counted["queries"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == counted["length"])
    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30))
    sample = rows.where(draw < int(min(1.0, SAMPLE_ROWS / counted["rows"]) * (1 << 30))).orderBy(draw, "id").limit(2 * SAMPLE_ROWS)
    codes = learn_codes(np.array([row["vector"] for row in sample.select("vector").collect()] or [[0.0] * counted["length"]]))

    blocks = [-(-counted["rows"] // VECTOR_BLOCK), -(-counted["queries"] // QUERY_BLOCK)]
    every = [F.explode(F.sequence(F.lit(0), F.lit(count - 1))) for count in blocks]
    place = [F.pmod(F.xxhash64("id"), F.lit(count)).cast("int") for count in blocks]
    asked = rows.where("asks").select("id", "vector", place[1].alias("q"), every[0].alias("v"))
    block = rows.select("id", "vector", place[0].alias("v"), every[1].alias("q"))
    found = asked.groupBy("q", "v").cogroup(block.groupBy("q", "v")).applyInArrow(_searcher(codes, nearest), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= nearest)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest embeddings of every hundredth one."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
