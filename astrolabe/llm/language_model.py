"""Log-probabilities of texts under an n-gram model, read off a weighted backoff automaton.

An n-gram's probability is its count smoothed with the probability of the n-gram one word shorter, which
gets the weight of ``prior`` more occurrences. So every n-gram seen in training is a state with an arc to
it, and every state has a failure arc to the state one word shorter, with a weight of its own. A
text is scored in one pass from left to right that carries the state and adds up the weights.

The model grows with the corpus and is never held in one place. Texts are packed into blocks. Each block
asks for the counts of its own n-grams; the requests are dealt out by ranges of n-gram hashes, summed up
there, and answered in the order of the question. With the answers a block has the part of the
automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.llm.frames import prepare, stored
from astrolabe.llm.words import WORD_BASE, mix, text_blocks
from astrolabe.sources.tables import read_table

ORDER = 2
#: Occurrences that the shorter context's estimate counts for.
PRIOR = 100.0
#: What is added to the count of every word, and of one word never seen.
ADDED = 0.1
#: Bytes of text in a block, n-grams in a range, and words that the pass takes a text apart into.
BLOCK_BYTES, RANGE_GRAMS, LANE = 4 << 20, 1 << 20, 256
#: Hashes of the marks before the first and after the last word.
BEGIN, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def _packed(values: np.ndarray) -> bytes:
    """An array by the bytes of its entries, all lowest ones first, so that high zeros compress."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(width, -1).T).view(kind).ravel()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts with their ids, one to a row."""
    held: list[pa.RecordBatch] = []

    def block() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            for batch in held:
                writer.write_batch(batch)
        tokens = sum(len(part.starts) + part.rows for batch in held for part in text_blocks(batch.column("text")))
        return pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["tokens", "texts"])

    for batch in batches:
        held.append(batch)
        if sum(part.nbytes for part in held) >= BLOCK_BYTES:
            yield block()
            held = []
    if held:
        yield block()


@dataclass
class Grams:
    """The distinct n-grams of one length in a block."""

    keys: np.ndarray  #: their hashes, ascending
    first: np.ndarray  #: a token that each ends with
    number: np.ndarray  #: for every token the n-gram ending there, or -1


class Block:
    """The tokens of some texts: lower-cased words, and an end mark after each text."""

    def __init__(self, texts: bytes, order: int):
        self.rows = pa.ipc.open_stream(texts).read_all().combine_chunks()
        parts = [(part.word_hashes(lower=True), np.diff(part.bounds)) for chunk in self.rows.column("text").chunks for part in text_blocks(chunk)]
        words = np.concatenate([np.empty(0, dtype=np.uint64), *(part[0] for part in parts)])
        self.lengths = np.concatenate([np.empty(0, dtype=np.int64), *(part[1] for part in parts)]) + 1
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        tokens = np.full(len(words) + len(self.ends), END)
        inside = np.ones(len(tokens), dtype=bool)
        inside[self.ends - 1] = False
        tokens[inside] = words
        self.text = np.repeat(np.arange(len(self.ends)), self.lengths)
        place = np.arange(len(tokens)) - self.starts[self.text]
        self.grams, hashes = [], tokens
        for size in range(1, order + 1):
            if size > 1:
                before = np.append(BEGIN, hashes)[:-1]
                if size == 2:
                    before[self.starts] = BEGIN
                hashes = mix(before * np.uint64(WORD_BASE) + tokens)
            there = np.flatnonzero(place >= size - 2)
            keys, first, number = np.unique(hashes[there], return_index=True, return_inverse=True)
            numbers = np.full(len(tokens), -1)
            numbers[there] = number
            self.grams.append(Grams(keys, there[first], numbers))

    def learned(self) -> np.ndarray:
        """Whether each token is one to learn from."""
        return self.rows.column("learns").to_numpy()[self.text]


def _asker(order: int, ranges: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The n-grams of each block, and how often its training texts hold them, by ranges of hashes."""
        for batch in batches:
            for number, texts in zip(batch.column("block").to_pylist(), batch.column("texts")):
                block, out = Block(texts.as_py(), order), []
                learned = block.learned()
                for size, grams in enumerate(block.grams, 1):
                    counts = np.bincount(grams.number[learned & (grams.number >= 0)], minlength=len(grams.keys)).astype(np.uint32)
                    edges = np.searchsorted(grams.keys >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64) * np.uint64(1 << 32) // np.uint64(ranges))
                    for part, (begin, end) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
                        if begin < end:
                            steps = np.diff(grams.keys[begin:end], prepend=np.uint64(0))
                            out.append((size, part, number, _packed(steps), _packed(counts[begin:end])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*out), (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                    names=["size", "part", "block", "keys", "counts"],
                )

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """The counts of one range over all blocks, for each block in the order of its question."""
    keys = [np.cumsum(_unpacked(data.as_py(), np.uint64)) for data in asked.column("keys")]
    counts = np.concatenate([_unpacked(data.as_py(), np.uint32) for data in asked.column("counts")])
    distinct, number = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(number, weights=counts, minlength=len(distinct)).astype(np.uint64)
    edges = np.cumsum([0, *map(len, keys)])
    found = [_packed(totals[number[begin:end]]) for begin, end in zip(edges[:-1], edges[1:])]
    end = int(totals[distinct == END].sum()) if asked.column("size")[0].as_py() == 1 else 0
    same = [pa.array(np.full(asked.num_rows, value, dtype=np.int64)) for value in (totals.sum(), (totals > 0).sum(), end)]
    return pa.table([asked.column("size"), asked.column("part"), asked.column("block"), pa.array(found, pa.binary()), *same], names=["size", "part", "block", "totals", "tokens", "types", "texts"])


def _traversed(block: Block, arcs: np.ndarray, known: np.ndarray, failures: np.ndarray) -> np.ndarray:
    """Sum of the weights on the way of each text.

    ``arcs`` has the weight of the arc from a state of 0, 1, ... words into each token, ``known`` whether
    there is one, and ``failures`` the weight of leaving that state for the shorter one. Texts are walked side by
    side. Long ones are cut into lanes: which state a lane starts in depends on the words just before it only.
    """
    order = len(arcs)
    lanes = -(-block.lengths // LANE)
    text = np.repeat(np.arange(len(lanes)), lanes)
    begin = block.starts[text] + LANE * (np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
    length = np.minimum(block.ends[text] - begin, LANE)
    by_length = np.argsort(-length, kind="stable")
    text, begin, length = text[by_length], begin[by_length], length[by_length]
    state = np.full(len(text), min(1, order - 1))
    later = np.flatnonzero(begin != block.starts[text])
    state[later] = 0
    for words in range(1, order):
        state[later[known[words - 1, begin[later] - 1]]] = words
    total = np.zeros(len(text))
    for step in range(int(length.max(initial=0))):
        live = int(np.searchsorted(-length, -step))
        at, now = begin[:live] + step, state[:live]
        for words in range(order - 1, 0, -1):
            fails = (now == words) & ~known[words, at]
            total[:live] += np.where(fails, failures[words, at], 0.0)
            now = now - fails
        total[:live] += arcs[now, at]
        state[:live] = np.where(known[now, at], np.minimum(now + 1, order - 1), 0)
    return np.bincount(text, weights=total, minlength=len(lanes))


def _scorer(order: int, prior: float, tokens: int, types: int, texts: int):
    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(blocks.column("texts")[0].as_py(), order)
        answers = answers.sort_by([("size", "ascending"), ("part", "ascending")])
        sizes, data = answers.column("size").to_numpy(), answers.column("totals")
        shape = (order, len(block.text))
        arcs, failures, known = np.zeros(shape), np.zeros(shape), np.zeros(shape, dtype=bool)
        for at, grams in enumerate(block.grams):
            counts = np.concatenate([_unpacked(data[int(row)].as_py(), np.uint64) for row in np.flatnonzero(sizes == at + 1)]).astype(np.float64)
            there = grams.number >= 0
            if at == 0:
                chance = (counts + ADDED) / (tokens + ADDED * (types + 1))
            else:
                before = grams.first - 1
                context = held[np.maximum(before, 0)]
                if at == 1:
                    context[np.isin(grams.first, block.starts)] = texts
                chance = (counts + prior * lower[grams.first]) / (context + prior)
                failures[at, there] = np.log10(prior / (context + prior))[grams.number[there]]
            lower, held = np.zeros(shape[1]), np.zeros(shape[1])
            lower[there], held[there] = chance[grams.number[there]], counts[grams.number[there]]
            arcs[at, there] = np.log10(chance)[grams.number[there]]
            known[at] = held > 0
        by_text = lambda weights: np.bincount(block.text, weights=weights, minlength=len(block.lengths))
        return pa.table(
            [
                block.rows.column("id"), pa.array(block.lengths), pa.array(by_text(known[0]).astype(np.int64)), pa.array(by_text(arcs[0])),
                pa.array(_traversed(block, arcs, known, failures)),
            ],
            names=["id", "n_tokens", "n_known", "base_score", "score"],
        )

    return score


def score_texts(docs: DataFrame, learns: Column, text: str = "text", doc_id: str = "doc_id", order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """Log10 probability of every whole text under a model of the texts for which ``learns`` holds.

    Tokens are the text's words, with A to Z lower-cased, and one end mark. Returns the document's id and

    * ``n_tokens``, and ``n_known``, those that occur in training;
    * ``train_tokens``, all tokens in training;
    * ``base_score``, the log10 probability by single words, and ``score``, that by n-grams up to ``order``.

    Null and empty texts consist of the end mark. Rows with a null or repeated id are scored like all others.
    Where ``learns`` is null a text is not learned from. Without any training text every score is 0. Other columns of
    the input stay out.
    """
    spark = docs.sparkSession
    prepare(spark)
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(learns, F.lit(False)).alias("learns"), F.coalesce(text, F.lit("")).alias("text"))
    blocks = rows.mapInArrow(_pack, "tokens long, texts binary").withColumn("block", F.monotonically_increasing_id())
    blocks = stored(blocks, "texts")
    ranges = -(-(blocks.agg(F.sum("tokens")).first()[0] or 0) // RANGE_GRAMS) or 1
    asked = blocks.select("block", "texts").mapInArrow(_asker(order, ranges), "size int, part int, block long, keys binary, counts binary")
    answers = asked.groupBy("size", "part").applyInArrow(_answer, "size int, part int, block long, totals binary, tokens long, types long, texts long")
    answers = stored(answers, "counts")
    sums = answers.where("size = 1").select("part", "tokens", "types", "texts").distinct().agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("tokens", "types", "texts"))).first()
    kind = docs.schema[doc_id].dataType.simpleString()
    scored = blocks.select("block", "texts").groupBy("block").cogroup(answers.select("block", "size", "part", "totals").groupBy("block")).applyInArrow(
        _scorer(order, prior, *sums), f"id {kind}, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(F.col("id").alias(doc_id), "n_tokens", "n_known", F.lit(sums["tokens"]).cast("long").alias("train_tokens"), "base_score", "score")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them, chosen by a checksum of the id."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(docs, ~held_out).withColumn("held_out", held_out)
