"""Whitened embeddings: principal components by Golub-Kahan-Lanczos bidiagonalisation.

Let X be the centred vectors, one row each. Starting from a unit vector v, the method alternates the
products u = Xv and v = Xᵀu, and takes from each new vector what it shares with all earlier ones. In the
orthonormal bases so found X is a small bidiagonal matrix, whose singular values and vectors are X's.

Both products of a step run in one pass over the rows. A left vector u has an entry for every row, so it
is never gathered: it is kept as the w with u = Xw, and each row makes its own entry from that. The
process holds a few square matrices of the vectors' length.

The bases are completed to the whole space, one pass for each dimension, since equal variances would
otherwise go unnoticed. Vectors hold integers, so that sums over all rows are exact and the result
does not depend on how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.llm.frames import prepare, stored
from astrolabe.sources.tables import read_table

COMPONENTS = 8
#: Fixed point of the embeddings: steps per unit, and what is added so that all values are positive.
STEPS, OFFSET = 1024, 100_000
#: Standard deviations below this share of the largest count as none.
FLAT = 1e-12


def fixed_point(vector: Column, steps: int = STEPS, offset: int = OFFSET) -> Column:
    """A vector as integers; null if it is null or an entry is null or not finite."""
    finite = F.forall(vector, lambda entry: F.coalesce(F.abs(entry) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda entry: F.floor(entry.cast("double") * steps) + offset))


def _sums(rows: DataFrame, terms: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
    """Sum over all rows of the flat array that ``terms`` gives for a matrix of some rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | None = None
        for batch in batches:
            if batch.num_rows:
                part = terms(_matrix(batch.column("vector")))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    parts = rows.select("vector").mapInArrow(partial, f"at long, value {kind}")
    value = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    return [row["value"] for row in sorted(parts.groupBy("at").agg(F.sum(value).alias("value")).collect())]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _apart(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """The vector without what it shares with an orthonormal basis; twice, for rounding."""
    for _ in range(2 * bool(basis)):
        vector = vector - np.array(basis).T @ (np.array(basis) @ vector)
    return vector


def bidiagonalise(product: Callable[[np.ndarray], tuple[np.ndarray, float]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of X, falling, and its right singular vectors as columns.

    ``product`` takes w and returns Xᵀ(Xw) and the squared length of Xw.
    """
    draw = np.random.default_rng(0)
    right: list[np.ndarray] = []
    left, back = np.zeros((size, 0)), np.zeros((size, 0))  # u = Xw by its w, and Xᵀu
    band = np.zeros((size, size))
    ahead, beside = _unit(draw.standard_normal(size)), 0.0
    for step in range(size):
        right.append(ahead)
        w = ahead - beside * left[:, -1] if step else ahead
        pulled, square = product(w)
        shared = left.T @ pulled
        w, pulled, square = w - left @ shared, pulled - back @ shared, square - shared @ shared
        length = np.sqrt(max(square, 0.0))
        if length <= FLAT * max(band.max(), length, 1e-300) or length == 0:
            length, w, pulled = 0.0, np.zeros(size), np.zeros(size)
        else:
            w, pulled = w / length, pulled / length
        left, back = np.column_stack([left, w]), np.column_stack([back, pulled])
        band[step, step] = length
        if step + 1 < size:
            rest = _apart(pulled, right)
            beside = float(np.linalg.norm(rest))
            if beside <= FLAT * band.max():
                beside, rest = 0.0, _apart(draw.standard_normal(size), right)
            ahead = _unit(_apart(_unit(rest), right))
            band[step, step + 1] = beside
    _, values, turned = np.linalg.svd(band)
    return values, np.array(right).T @ turned.T


def _unit(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)


def whiten(vectors: DataFrame, components: int = COMPONENTS, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector on the leading principal components, scaled to unit variance.

    ``vector`` holds integers below 2**40. Returns a row for each vector and component:

    * the vector's id, and ``component``, from 1 by falling variance;
    * ``n``, the number of vectors, and ``deviation``, the vector's squared distance from the mean
      times n², exact;
    * ``whitened``, the centred vector on the component, over the component's standard deviation;
    * ``explained``, the component's share of the variance, and ``identity_error``, the largest entry by
      which the covariance of ``whitened`` differs from the identity.

    Variances are over n. The sign of a component is arbitrary, and among equal variances any basis
    will do. Null vectors and vectors of another length than most are left out. Directions without variance
    are no components, so that equal vectors, a single one and an empty table give no rows. Repeated
    rows count and return as often as they occur. Other columns of the input stay out.
    """
    spark = vectors.sparkSession
    prepare(spark)
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<long>").alias("vector")).where("vector is not null")
    size = rows.agg(F.mode(F.size("vector"))).first()[0] or 0
    rows = stored(rows.where(F.size("vector") == size), "vectors")
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, squares long, slopes long, whitened double"
    n = rows.count() if size else 0
    values, basis = np.zeros(0), np.zeros((size, 0))
    floors, rests, spread = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64), 0.0
    if n:
        totals = [int(total) for total in _sums(rows, lambda block: block.sum(axis=0), "long")]
        floors, rests = (np.array(part, dtype=np.int64) for part in zip(*(divmod(total, n) for total in totals)))
        shift = rests / n

        def product(w: np.ndarray) -> tuple[np.ndarray, float]:
            def both(block: np.ndarray) -> np.ndarray:
                centred = block - floors - shift
                entries = centred @ w
                return np.append(entries @ centred, entries @ entries)

            *pulled, square = _sums(rows, both)
            return np.array(pulled), square

        values, basis = bidiagonalise(product, size)
        kept = min(components, int((values > FLAT * values[0]).sum()))
        spread = float((values**2).sum())
        values, basis = values[:kept], basis[:, :kept]
    if not len(values):
        return spark.createDataFrame([], f"{vec_id} {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")

    scaled = basis / (values / np.sqrt(n))

    def outer(block: np.ndarray) -> np.ndarray:
        found = (block - floors - shift) @ scaled
        return (found.T @ found).ravel()

    error = float(np.abs(np.reshape(_sums(rows, outer), (len(values), -1)) / n - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = scaled.shape[1]
        for batch in batches:
            off = _matrix(batch.column("vector")) - floors if batch.num_rows else np.zeros((0, size), dtype=np.int64)
            again = np.repeat(np.arange(len(off)), width)
            columns = [
                batch.column("id").take(pa.array(again)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(off))),
                pa.array((off * off).sum(axis=1)[again]), pa.array((off @ rests)[again]), pa.array(((off - shift) @ scaled).ravel()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "component", "squares", "slopes", "whitened"])

    exact = lambda value: F.lit(str(value)).cast("decimal(38,0)")
    # With x = floor + off and a total of n * floor + rest, n * x - total is n * off - rest.
    deviation = exact(n * n) * F.col("squares") - exact(2 * n) * F.col("slopes") + exact(int(sum(int(rest) ** 2 for rest in rests)))
    shares = F.array(*(F.lit(float(value**2 / spread)) for value in values))
    return rows.mapInArrow(project, schema).select(
        F.col("id").alias(vec_id), "component", F.lit(n).cast("long").alias("n"), deviation.cast("decimal(38,0)").alias("deviation"), "whitened",
        F.element_at(shares, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight leading components; a deviation beyond a long is null."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("embedding"))
    return whiten(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))
