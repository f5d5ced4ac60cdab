"""Byte-pair encoding and decoding with a given vocabulary.

Each word keeps a segment tree over the ranks of its adjacent pairs. The root names the leftmost
pair of the lowest rank; merging it changes three leaves and the paths above them. The trees of
many words are stored as the rows of one array and take their merges in step; a very long word has a
tree of its own.

The vocabulary is the JSON file of a byte-level BPE tokenizer. It is read and turned into tables where
the job starts. The tables have a fixed size of a few megabytes and are broadcast, so that Python
workers parse no JSON and let go of them when they turn to another job.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.llm.frames import prepare, with_outputs
from astrolabe.llm.words import text_blocks
from astrolabe.sources.tables import read_table

#: How byte-level vocabularies split text before merging.
SPLIT = r" ?\p{L}++| ?\p{N}++|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
#: Encoded words that a task keeps, about 200 bytes each, beside those of the texts at hand.
CACHED_WORDS = 150_000
#: Bytes of a word from which it is merged by itself.
LONG_WORD = 512
NOTHING = np.int64((1 << 62) - 1)


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take 256, 257 and so on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(byte) if byte in visible else chr(next(others)) for byte in range(256)]


class BytePairs:
    """One vocabulary, with the words encoded so far."""

    def __init__(self, vocabulary: str):
        tokenizer = json.loads(vocabulary)
        ids = tokenizer["model"]["vocab"]
        characters = byte_characters()
        byte_of = {character: byte for byte, character in enumerate(characters)}
        self.added = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
        self.spellings = [b""] * (1 + max([*ids.values(), *self.added.values()]))
        for token, number in ids.items():
            self.spellings[number] = bytes(byte_of[character] for character in token)
        for token, number in self.added.items():
            self.spellings[number] = token.encode()
        self.byte_ids = np.array([ids[character] for character in characters], dtype=np.int64)
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in tokenizer["model"]["merges"]]
        keys = np.array([ids[left] << 32 | ids[right] for left, right in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[left + right] for left, right in pairs], dtype=np.int64)
        self.split = regex.compile(SPLIT)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; pairs that never merge, and negative ids, rank last."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NOTHING >> 32)

    def _merge_all(self, symbols: np.ndarray) -> np.ndarray:
        """Applies all merges to each row of token ids, padded with -1; merged places become -1.

        The width is a power of two.
        """
        rows, width = symbols.shape
        place = np.arange(width)
        after = np.broadcast_to(place + 1, symbols.shape).copy()
        before = np.broadcast_to(place - 1, symbols.shape).copy()
        tree = np.full((rows, 2 * width), NOTHING)
        leaves = self._rank(symbols[:, :-1].ravel(), symbols[:, 1:].ravel()).reshape(rows, -1)
        tree[:, width:-1] = np.where(leaves < NOTHING >> 32, leaves << 32 | place[:-1], NOTHING)
        for node in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        live = np.flatnonzero(tree[:, 1] < NOTHING)
        while len(live):
            best = tree[live, 1]
            left = best & 0xFFFFFFFF
            right = after[live, left]
            beyond, behind = after[live, right], before[live, left]
            symbols[live, left] = new = self.merged[best >> 32]
            symbols[live, right] = -1
            after[live, left] = beyond
            last = beyond >= width
            before[live[~last], beyond[~last]] = left[~last]
            follower = np.where(last, -1, symbols[live, np.minimum(beyond, width - 1)])
            leader = np.where(behind < 0, -1, symbols[live, np.maximum(behind, 0)])
            ranks = self._rank(np.concatenate([new, leader]), np.concatenate([follower, new])).reshape(2, -1)
            for at, rank in ((right, None), (left, ranks[0]), (np.maximum(behind, 0), ranks[1])):
                value = NOTHING if rank is None else np.where(rank < NOTHING >> 32, rank << 32 | at, NOTHING)
                if at is not right and at is not left:
                    value = np.where(behind < 0, tree[live, width + at], value)
                node = at + width
                tree[live, node] = value
                while node[0] > 1:
                    node = node >> 1
                    tree[live, node] = np.minimum(tree[live, 2 * node], tree[live, 2 * node + 1])
            live = live[tree[live, 1] < NOTHING]
        return symbols

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Applies all merges to the token ids of one word."""
        size, nothing = len(symbols), int(NOTHING)
        width = 1 << (size - 1).bit_length()
        ranks, merged = dict(zip(self.keys.tolist(), self.ranks.tolist())), self.merged.tolist()
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        tree = [nothing] * (2 * width)

        def leaf(left: int, right: int) -> int:
            rank = ranks.get(symbols[left] << 32 | symbols[right]) if right < size else None
            return nothing if rank is None else rank << 32 | left

        def put(at: int, value: int) -> None:
            node = at + width
            tree[node] = value
            while node > 1:
                value, node = min(tree[node], tree[node ^ 1]), node >> 1
                if tree[node] == value:
                    return
                tree[node] = value

        tree[width : width + size] = [leaf(at, at + 1) for at in range(size)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < nothing:
            left = tree[1] & 0xFFFFFFFF
            right = after[left]
            symbols[left], symbols[right] = merged[tree[1] >> 32], -1
            after[left] = beyond = after[right]
            if beyond < size:
                before[beyond] = left
            put(right, nothing)
            put(left, leaf(left, beyond))
            if before[left] >= 0:
                put(before[left], leaf(before[left], left))
        return [symbol for symbol in symbols if symbol >= 0]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as little-endian unsigned 32-bit integers."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        widths = np.maximum(2, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
        out: list[bytes] = [b""] * len(words)
        for at in np.flatnonzero(sizes >= LONG_WORD):
            codes = self.byte_ids[np.frombuffer(words[at], dtype=np.uint8)].tolist()
            out[at] = np.array(self._merge_long(codes), dtype="<u4").tobytes()
        widths[sizes >= LONG_WORD] = 0
        for width in np.unique(widths[widths > 0]):
            chosen = np.flatnonzero(widths == width)
            step = max(1, (1 << 20) // int(width))
            for at in range(0, len(chosen), step):
                part = chosen[at : at + step]
                codes = self.byte_ids[np.frombuffer(b"".join(words[i] for i in part), dtype=np.uint8)]
                symbols = np.full((len(part), int(width)), -1, dtype=np.int64)
                symbols[np.arange(width) < sizes[part][:, None]] = codes
                symbols = self._merge_all(symbols)
                tokens, counts = symbols[symbols >= 0].astype("<u4").tobytes(), (symbols >= 0).sum(axis=1)
                ends = 4 * np.cumsum(counts)
                for i, begin, end in zip(part.tolist(), (ends - 4 * counts).tolist(), ends.tolist()):
                    out[i] = tokens[begin:end]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text; added tokens in a text become their own ids."""
        pieces = [self.marks.split(text) if self.marks and self.marks.search(text) else [text] for text in texts]
        cut = [[[piece] if piece in self.added else self.split.findall(piece) for piece in parts] for parts in pieces]
        found = {word for parts in cut for words in parts for word in words}
        if len(self.known) > CACHED_WORDS:
            self.known = {word: self.known[word] for word in found & self.known.keys()}
        new = [word for word in found if word not in self.known]
        self.known.update(zip(new, self.encode_words([word.encode() for word in new])))
        self.known.update((token, number.to_bytes(4, "little")) for token, number in self.added.items())
        known = self.known.__getitem__
        return [b"".join([b"".join(map(known, words)) for words in parts]) for parts in cut]

    def decode(self, tokens: bytes) -> str:
        """The text of packed token ids; bytes that are no UTF-8 become replacement characters."""
        spelled = map(self.spellings.__getitem__, np.frombuffer(tokens, dtype="<u4").tolist())
        return b"".join(spelled).decode("utf-8", "replace")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _shared(spark: SparkSession, vocabulary: str | None):
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(BytePairs(file.read()))


def encode_texts(docs: DataFrame, vocabulary: str | None = None, text: str = "text", exact: str | None = None) -> DataFrame:
    """Adds the token ids of every whole text.

    ``vocabulary`` is the path of a byte-level BPE tokenizer's JSON file on the machine that starts
    the job, by default one in the folder that TOKENIZER_DIR names. Returns the input columns,
    ``n_tokens`` and ``token_ids``: little-endian unsigned 32-bit integers, packed. These replace
    input columns of the same names. Null and empty texts have no tokens. ``exact`` names a column to
    add that says whether the ids decode to the text.
    """
    prepare(docs.sparkSession)
    shared = _shared(docs.sparkSession, vocabulary)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = shared.value
        for texts in batches:
            out, same = [], []
            for block in text_blocks(texts):
                rows = zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())
                data = block.data.tobytes()
                strings = [data[a:b].decode("utf-8", "replace") for a, b in rows]
                encoded = pairs.encode(strings)
                out.extend(encoded)
                same.extend(pairs.decode(ids) == string for ids, string in zip(encoded, strings) if exact)
            checks = pa.array(same if exact else [None] * len(out), pa.bool_())
            yield pa.StructArray.from_arrays([pa.array(out, pa.binary()), checks], names=["ids", "exact"])
        pairs.known = {}

    rows = docs.select(F.struct("*").alias("row"), F.arrow_udf(encode, "struct<ids: binary, exact: boolean>")(F.col(text)).alias("found"))
    outputs = {"n_tokens": (F.octet_length("found.ids") / 4).cast("long"), "token_ids": F.col("found.ids")}
    return with_outputs(rows, outputs | ({exact: F.col("found.exact")} if exact else {}))


def decode_texts(encoded: DataFrame, vocabulary: str | None = None, token_ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Adds the text that packed token ids spell, as column ``text``; null ids spell nothing."""
    prepare(encoded.sparkSession)
    shared = _shared(encoded.sparkSession, vocabulary)

    def decode(ids: pa.Array) -> pa.Array:
        pairs = shared.value
        return pa.array([pairs.decode(tokens.as_py() or b"") for tokens in ids], pa.string())

    rows = encoded.select(F.struct("*").alias("row"), F.arrow_udf(decode, "string")(F.col(token_ids)).alias("decoded"))
    return with_outputs(rows, {text: F.col("decoded")})


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = decode_texts(encode_texts(docs).drop("text"))
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
