"""Removal of long passages that an earlier document already holds.

The method is relative Lempel-Ziv parsing against an index that is spread over the cluster.

1. Every document is cut into reference blocks. The cuts depend on content alone: of the short
   word seeds inside a window, the one with the smallest hash owns the window, and neighbouring
   windows with one owner form a block. Equal passages are thus cut alike wherever they stand.
2. Blocks meet by seed. There each window learns whether a document with a smaller id holds the
   same words.
3. Each document is parsed greedily from left to right into copied factors and literal words. A
   factor grows as long as the next window is indexed too; at its end the windows across the
   boundary are looked up as well, so a passage cut by a boundary is still found.

Only one entry for each block of about twenty windows is shuffled by key. Blocks that a task
sees several times are settled inside the task, so a passage that a third of all documents share
sends a few rows for each task instead of one for each document. A short passage in many different
surroundings leaves one seed with very many blocks. Such seeds are found on a sample of the
documents, and their windows meet by their own hashes, spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.llm.frames import prepare, stored, with_outputs
from astrolabe.llm.words import TextBlock, mix, text_blocks, windows
from astrolabe.sources.tables import read_table

WINDOW_WORDS = 50
SEED_WORDS = 12
INDEX_BLOCK_BYTES = 8 << 20
LAST_ID = (1 << 63) - 1
#: Blocks of one seed from which its windows are dealt singly, and the share of documents on which they are counted.
HOT_BLOCKS, COUNTED_SHARE = 5000, 1 / 16

_ENTRY = pa.schema(
    [("seed", pa.int64()), ("doc", pa.int64()), ("part", pa.int64()), ("start", pa.int32()), ("size", pa.int32()), ("hashes", pa.binary())]
)
_FACTOR = pa.schema([("doc", pa.int64()), ("part", pa.int64()), ("start", pa.int32()), ("size", pa.int32())])
_SPARK_ENTRY = "seed long, doc long, part long, start int, size int, hashes binary"
_SPARK_FACTOR = "doc long, part long, start int, size int"
_SPARK_WINDOW = "seed long, window long, doc long, part long, start int"


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values, by doubling the covered length."""
    covered, out = 1, values
    while covered < size:
        step = min(covered, size - covered)
        out = np.minimum(out[:-step], out[step:])
        covered += step
    return out


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and length of each run; ``breaks`` marks where a new one starts."""
    first = np.flatnonzero(breaks)
    return first, np.diff(np.append(first, len(breaks)))


def _joined(binary: pa.Array) -> np.ndarray:
    """The 64-bit values of all the cells of a binary column, one after another."""
    offsets = np.frombuffer(binary.buffers()[1], dtype=np.int32)[binary.offset : binary.offset + len(binary) + 1]
    data = binary.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]].view(np.uint64) if data else np.empty(0, np.uint64)


def _binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive slices of 64-bit values as the cells of a binary column."""
    offsets = np.zeros(len(sizes) + 1, dtype=np.int32)
    np.cumsum(sizes * 8, out=offsets[1:])
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _take_runs(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions first[i] .. first[i] + sizes[i] - 1 for every run, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - sizes), sizes)


def _index_entries(block: TextBlock, docs: np.ndarray, parts: np.ndarray, window: int, seed_words: int) -> pa.RecordBatch | None:
    """Index entries of a text block, and the copied factors that the block itself settles.

    The latter have no hashes; they are dealt by document, as they meet nobody.
    """
    hashes = block.word_hashes()
    whole = windows(hashes, window)
    if not len(whole):
        return None
    owner = _sliding_min(windows(hashes, seed_words), window - seed_words + 1)
    row = block.row_of_word
    inside = row[: len(whole)] == row[window - 1 :]
    breaks = np.ones(len(whole), dtype=bool)
    breaks[1:] = (owner[1:] != owner[:-1]) | (row[1 : len(whole)] != row[: len(whole) - 1]) | (inside[1:] != inside[:-1])
    first, sizes = _runs(breaks)
    valid = inside[first]
    first, sizes = first[valid], sizes[valid]
    if not len(first):
        return None
    own = row[first]
    doc, part, start = docs[own], parts[own], (first - block.bounds[own]).astype(np.int32)
    # The first and the last window of a short block cover all its words: if both are equal, so are the blocks.
    name = mix(whole[first] * np.uint64(3) + whole[first + sizes - 1] * np.uint64(5) + sizes.astype(np.uint64))
    name = np.where(sizes <= window, name, mix(np.arange(len(first), dtype=np.uint64)))
    order = np.lexsort((doc, name))
    group_first, group_size = _runs(np.append(True, name[order][1:] != name[order][:-1]))
    smallest = np.empty(len(first), dtype=np.int64)
    smallest[order] = np.repeat(doc[order][group_first], group_size)
    leads = np.zeros(len(first), dtype=bool)
    leads[order[group_first]] = True
    settled, asks = doc > smallest, leads | (doc == smallest)
    sent = np.flatnonzero(asks)
    positions = _take_runs(first[sent], sizes[sent])
    done = np.flatnonzero(settled)
    follows = np.append(False, (done[1:] == done[:-1] + 1) & (first[done][1:] == (first + sizes)[done][:-1]) & (own[done][1:] == own[done][:-1]))[: len(done)]
    lead, _ = _runs(~follows)
    spans = np.add.reduceat(sizes[done], lead) if len(done) else np.empty(0, dtype=np.int64)
    done = done[lead]
    seeds = np.concatenate([owner[first[sent]], mix(parts[own[done]].view(np.uint64))]).view(np.int64)
    both = np.concatenate([sent, done])
    cells = np.concatenate([sizes[sent], np.zeros(len(done), dtype=np.int64)])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(seeds), pa.array(doc[both]), pa.array(part[both]), pa.array(start[both]),
            pa.array(np.concatenate([sizes[sent], spans]).astype(np.int32)), _binary(whole[positions], cells),
        ],
        schema=_ENTRY,
    )


def _indexer(window: int, seed_words: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, parts = batch.column("doc").to_numpy(), batch.column("part").to_numpy()
            for block in text_blocks(batch.column("text"), INDEX_BLOCK_BYTES):
                rows = slice(block.first_row, block.first_row + block.rows)
                entries = _index_entries(block, docs[rows], parts[rows], window, seed_words)
                if entries is not None:
                    yield entries

    return index


def _matched(entries: pa.Table) -> pa.RecordBatch:
    """Runs of windows that a smaller document holds too, for complete groups of seeds."""
    entries = entries.combine_chunks()
    seed, doc, part, start, size = (entries.column(i).to_numpy() for i in range(5))
    hashes = entries.column("hashes").combine_chunks()
    hashes = hashes.chunk(0) if isinstance(hashes, pa.ChunkedArray) else hashes
    cells = np.diff(np.frombuffer(hashes.buffers()[1], dtype=np.int32)[hashes.offset : hashes.offset + len(hashes) + 1]) // 8
    values = _joined(hashes)
    group_first, group_size = _runs(np.append(True, seed[1:] != seed[:-1]))
    group = np.repeat(np.arange(len(group_first)), group_size)
    shared = (np.minimum.reduceat(doc, group_first) < np.maximum.reduceat(doc, group_first))[group] & (cells > 0)
    asked = np.flatnonzero(shared)
    at = np.cumsum(cells) - cells
    entry = np.repeat(asked, cells[asked])
    key = values[_take_runs(at[asked], cells[asked])]
    order = np.argsort(key)
    found = np.zeros(len(key), dtype=bool)
    if len(key):
        first, count = _runs(np.append(True, key[order][1:] != key[order][:-1]))
        owner = doc[entry[order]]
        found[order] = owner > np.repeat(np.minimum.reduceat(owner, first), count)
    position = start[entry] + (np.arange(len(entry)) - np.repeat(np.cumsum(cells[asked]) - cells[asked], cells[asked]))
    hit = np.flatnonzero(found)
    follows = np.append(False, (hit[1:] == hit[:-1] + 1) & (entry[hit][1:] == entry[hit][:-1]))[: len(hit)]
    lead, length = _runs(~follows)
    settled = cells == 0
    own = entry[hit[lead]] if len(hit) else np.empty(0, dtype=np.int64)
    begin = position[hit[lead]] if len(hit) else np.empty(0, dtype=np.int64)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([doc[own], doc[settled]])), pa.array(np.concatenate([part[own], part[settled]])),
            pa.array(np.concatenate([begin, start[settled]]).astype(np.int32)),
            pa.array(np.concatenate([length if len(hit) else [], size[settled]]).astype(np.int32)),
        ],
        schema=_FACTOR,
    )


def _match_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches entries sorted by seed, holding back each batch's last seed until it is complete."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        seeds = batch.column("seed").to_numpy()
        cut = int(np.searchsorted(seeds, seeds[-1], side="left"))
        if cut or (held and held[-1].column("seed")[-1].as_py() != seeds[0]):
            yield _matched(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _matched(pa.Table.from_batches(held))


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The seeds of the entries that still look for copies."""
    for batch in batches:
        yield batch.filter(pc.greater(pc.binary_length(batch.column("hashes")), 0)).select(["seed"])


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each window of the entries."""
    for batch in batches:
        cells = pc.binary_length(batch.column("hashes")).to_numpy(zero_copy_only=False) // 8
        entry = np.repeat(np.arange(batch.num_rows), cells)
        start = batch.column("start").to_numpy()[entry] + _take_runs(np.zeros(len(cells), dtype=np.int64), cells)
        seed, doc, part = (pa.array(batch.column(name).to_numpy()[entry]) for name in ("seed", "doc", "part"))
        window = pa.array(_joined(batch.column("hashes")).view(np.int64))
        yield pa.RecordBatch.from_arrays([seed, window, doc, part, pa.array(start.astype(np.int32))], names=["seed", "window", "doc", "part", "start"])


def _factors(rows: DataFrame, window: int, seed_words: int) -> DataFrame:
    """Runs of windows of each document that a smaller document holds too."""
    index = _indexer(window, seed_words)
    counted = rows.sample(COUNTED_SHARE, seed=1).mapInArrow(lambda batches: _seeds(index(batches)), "seed long")
    hot = stored(counted.groupBy("seed").count().where(F.col("count") > HOT_BLOCKS * COUNTED_SHARE).select("seed"), "hot_seeds")
    entries = rows.mapInArrow(index, _SPARK_ENTRY)
    if hot.isEmpty():
        return _met_by_seed(entries)
    spread = entries.join(F.broadcast(hot), "seed", "left_semi").select(entries.columns)
    spread = stored(spread.mapInArrow(_single_windows, _SPARK_WINDOW), "windows")
    first = spread.groupBy("seed", "window").agg(F.min("doc").alias("owner"), F.max("doc").alias("last")).where("owner < last")
    copied = spread.join(first, ["seed", "window"]).where("doc > owner").select("doc", "part", "start", F.lit(1).alias("size"))
    return _met_by_seed(entries.join(F.broadcast(hot), "seed", "left_anti").select(entries.columns)).union(copied)


def _met_by_seed(entries: DataFrame) -> DataFrame:
    return entries.repartition("seed").sortWithinPartitions("seed").mapInArrow(_match_groups, _SPARK_FACTOR)


def _parse(n_words: int, starts: np.ndarray, sizes: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Greedy parse of one document: its copied factors as (first word, end).

    A factor takes every indexed window that starts before its end or at it.
    """
    factors: list[list[int]] = []
    for at in np.argsort(starts, kind="stable"):
        begin, end = int(starts[at]), min(int(starts[at] + sizes[at]) + window - 1, n_words)
        if factors and begin <= factors[-1][1]:
            factors[-1][1] = max(factors[-1][1], end)
        else:
            factors.append([begin, end])
    return [(begin, end) for begin, end in factors]


def _cutter(window: int):
    kind = pa.struct(
        [("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
         ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
    )

    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        """The text is null where nothing is cut."""
        out = []
        for block in text_blocks(texts):
            counts = np.diff(block.bounds)
            for row in range(block.rows):
                at, n_words = block.first_row + row, int(counts[row])
                copied = found[at]
                if not copied.is_valid or not len(copied):
                    out.append({"text": None, "n_words": n_words, "n_removed": 0, "spans": []})
                    continue
                runs = copied.values.flatten()
                factors = _parse(n_words, runs[0].to_numpy(), runs[1].to_numpy(), window)
                kept, done, first = [], int(block.offsets[row]), int(block.bounds[row])
                for begin, end in factors:
                    kept.append(block.data[done : block.starts[first + begin]].tobytes())
                    done = int(block.starts[first + end]) if end < n_words else int(block.ends[first + end - 1])
                kept.append(block.data[done : block.offsets[row + 1]].tobytes())
                out.append(
                    {"text": b"".join(kept).decode("utf-8", "replace"), "n_words": n_words,
                     "n_removed": sum(end - begin for begin, end in factors),
                     "spans": [{"start": begin, "end": end} for begin, end in factors]}
                )
        return pa.array(out, type=kind)

    # A deterministic function would run twice where a caller filters by what it returns.
    return F.arrow_udf(cut, "struct<text: string, n_words: long, n_removed: long, spans: array<struct<start: int, end: int>>>").asNondeterministic()


def remove_copied_passages(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = WINDOW_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Cuts every passage of ``window`` or more words that a document with a smaller id holds.

    Returns the input columns with the shortened ``text``, and ``n_words`` (words before),
    ``n_removed`` (words cut) and ``spans`` (the cut factors, as first word and end). Text between
    kept words stays as it was. These columns replace input columns of the same names.

    Windows are judged on the input texts. A null text has no words and stays null; texts shorter
    than a window stay whole. Of documents with a null id, none is earlier than another, and all
    come after those with an id. Rows that repeat an id are never copies of each other.
    """
    prepare(docs.sparkSession)
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(text).alias("text"),
        F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("doc"),
    ).withColumn("part", F.xxhash64("doc", "text"))
    factors = _factors(rows.select("doc", "part", "text"), window, seed_words)
    factors = factors.groupBy("doc", "part").agg(F.collect_list(F.struct("start", "size")).alias("found"))
    joined = rows.select("row", "doc", "part").join(factors, ["doc", "part"], "left")
    cut = joined.select("row", _cutter(window)(F.col("row")[text], "found").alias("cut"))
    return with_outputs(cut, {text: F.coalesce("cut.text", F.col("row")[text]), **{name: F.col(f"cut.{name}") for name in ("n_words", "n_removed", "spans")}})


def words_digest(text: str) -> F.Column:
    """Lower-case hex SHA-256 of a text's words, joined by one space; null counts as empty."""
    joined = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(F.trim(joined).cast("binary"), 256)


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and copied words of every document, with a digest of the words that stay."""
    cleaned = remove_copied_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", words_digest("text").alias("kept_sha256"), "spans")
