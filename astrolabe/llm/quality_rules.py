"""Document quality rules: word statistics and compression bands.

Text that repeats itself compresses far better than prose, and noise far worse. Each document is
therefore compressed with zstandard as a whole and in fixed chunks, and the ratios (compressed
to original bytes) must lie between limits that depend on the length: short text always
compresses badly, long text better.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.llm.frames import prepare, with_outputs
from astrolabe.llm.words import TextBlock, mix, text_blocks, windows
from astrolabe.sources.tables import read_table

#: Bytes of a whole text, and its smallest and largest ratio: the spread of good prose of that length, 0.02 to 0.05 wider
#: on either side. Between two lengths the limits change evenly with the logarithm of the length.
BANDS = (
    (128, 0.62, 1.02), (256, 0.57, 0.85), (512, 0.53, 0.76), (1024, 0.48, 0.63), (2048, 0.45, 0.55),
    (4096, 0.42, 0.50), (8192, 0.40, 0.475), (16384, 0.385, 0.455), (65536, 0.35, 0.43),
)
CHUNK_BYTES, CHUNK_BAND, BAD_CHUNKS = 2048, (0.45, 0.55), 0.2
LEVEL = 3
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, dtype=np.uint8))
_LOG_BYTES, _LOW, _HIGH = np.log2([band[0] for band in BANDS]), [band[1] for band in BANDS], [band[2] for band in BANDS]
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive bounds."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs elsewhere too, and whether an equal one comes before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return repeated, later


def _word_characters(block: TextBlock) -> np.ndarray:
    sums = np.zeros(len(block.data) + 1, dtype=np.int64)
    np.cumsum(_STARTS_CHARACTER[block.data], out=sums[1:])
    words = np.zeros(len(block.starts) + 1, dtype=np.int64)
    np.cumsum(sums[block.ends] - sums[block.starts], out=words[1:])
    return words[block.bounds[1:]] - words[block.bounds[:-1]]


def _duplicate_lines(block: TextBlock) -> np.ndarray:
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(block.data)]
    ends = np.append(starts, len(block.data))[1:]
    ends = np.where(block.data[ends - 1] == 0x0A, ends - 1, ends) if len(ends) else ends
    filled = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends = starts[filled], ends[filled]
    row = np.searchsorted(block.offsets, starts, side="right") - 1
    _, later = _again(block.span_hashes(starts, ends) ^ mix(row.astype(np.uint64)))
    return np.bincount(row[later], minlength=block.rows)


def _repeated_words(block: TextBlock) -> np.ndarray:
    """Words inside three-word windows that the text holds more than once."""
    grams, row = windows(block.word_hashes(), 3), block.row_of_word
    covered = np.zeros(len(row), dtype=bool)
    inside = np.flatnonzero(row[: len(grams)] == row[2:]) if len(grams) else np.empty(0, dtype=np.int64)
    repeated, _ = _again(grams[inside] ^ mix(row[inside].astype(np.uint64)))
    for step in range(3):
        covered[inside[repeated] + step] = True
    return _per_row(covered, block.bounds)


def ratio_limits(n_bytes: int) -> tuple[float, float]:
    """Smallest and largest ratio of a text of this length; any ratio will do below the shortest band."""
    if n_bytes < BANDS[0][0]:
        return 0.0, np.inf
    return float(np.interp(np.log2(n_bytes), _LOG_BYTES, _LOW)), float(np.interp(np.log2(n_bytes), _LOG_BYTES, _HIGH))


def within_bands(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of chunks outside the chunk band, and the verdict."""
    if not text:
        return 1.0, 0.0, True
    ratio = len(compressor.compress(text)) / len(text)
    low, high = ratio_limits(len(text))
    chunks = [text[at : at + CHUNK_BYTES] for at in range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    bad = sum(not CHUNK_BAND[0] <= len(compressor.compress(chunk)) / CHUNK_BYTES <= CHUNK_BAND[1] for chunk in chunks)
    share = bad / len(chunks) if chunks else 0.0
    return ratio, share, low <= ratio <= high and share <= BAD_CHUNKS


_FIELDS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "compression_ratio": "double", "bad_chunks": "double", "in_bands": "boolean",
}


def _measure(texts: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    parts = []
    for block in text_blocks(texts):
        bands = [within_bands(block.data[a:b].tobytes(), compressor) for a, b in zip(block.offsets[:-1], block.offsets[1:])]
        counts = [
            np.diff(block.bounds), _word_characters(block), _per_row(_IS_SYMBOL[block.data], block.offsets), _duplicate_lines(block), _repeated_words(block),
        ]
        parts.append(
            pa.StructArray.from_arrays(
                [*(pa.array(c, pa.int64()) for c in counts), *(pa.array(column, kind) for column, kind in zip(zip(*bands), (pa.float64(), pa.float64(), pa.bool_())))],
                names=list(_FIELDS),
            )
        )
    return pa.concat_arrays(parts) if parts else pa.StructArray.from_arrays([pa.array([], pa.int64())] * 5 + [pa.array([], pa.float64())] * 2 + [pa.array([], pa.bool_())], names=list(_FIELDS))


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measures every whole text and says which documents to keep.

    Returns the input columns with ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words inside
    three-word windows that occur again in the text), ``compression_ratio``, ``bad_chunks`` (share of
    chunks out of their band), ``base_failed`` (too few words, or more than half of them repeated) and
    ``kept``. These replace input columns of the same names.

    A null text counts as empty: no words, so it fails. Texts below the shortest band are never
    rejected for their ratio.
    """
    prepare(docs.sparkSession)
    measure = F.arrow_udf(_measure, ", ".join(f"{name} {kind}" for name, kind in _FIELDS.items()))
    measured = docs.select(F.struct("*").alias("row"), measure(F.col(text)).alias("m"))
    failed = (F.col("m.n_words") < MIN_WORDS) | (100 * F.col("m.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("m.n_words"))
    outputs = {name: F.col(f"m.{name}") for name in _FIELDS if name != "in_bands"}
    return with_outputs(measured, outputs | {"base_failed": failed, "kept": ~failed & F.col("m.in_bands")})


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = judge_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.drop("text")
