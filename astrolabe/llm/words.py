"""Vectorised words, word hashes and windows over columns of text.

A word is a maximal run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. Texts are handled as the UTF-8 bytes of an Arrow column, in blocks of bounded
size, so that no Python object is made per word.

Hashes are 64-bit. A sequence is hashed as a polynomial with an odd base modulo 2**64, read
off prefix sums, and then mixed; hashes agree between processes and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
#: Bytes hashed at a time.
PIECE_BYTES = 1 << 18
#: Odd bases of the polynomial hashes over the bytes of a word and over the words of a window.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size - 1) modulo 2**64, kept for the worker's next blocks."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 2 * BLOCK_BYTES:
            _powers[base] = table
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values whose every output bit depends on every input bit."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def _sequence_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """One hash for each slice codes[start:end]."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _power_table(base, len(codes)), out=sums[1:])
    inverse = _power_table(pow(base, -1, 1 << 64), len(codes) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class TextBlock:
    """Some consecutive rows of a text column, cut into words."""

    first_row: int
    data: np.ndarray  #: UTF-8 bytes of all the rows
    offsets: np.ndarray  #: where each row's bytes start, and the end of the last
    starts: np.ndarray  #: where each word starts
    ends: np.ndarray  #: where each word ends
    bounds: np.ndarray  #: the number of each row's first word, and of all words

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        """Hash of every word; ``lower`` first lower-cases A to Z."""
        return self.span_hashes(self.starts, self.ends, lower)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """Hash of the bytes of each span; the spans are in order and do not overlap.

        Works in pieces, so that very long texts need no larger arrays.
        """
        out = np.empty(len(starts), dtype=np.uint64)
        at = 0
        while at < len(out):
            begin = starts[at]
            to = max(at + 1, int(np.searchsorted(ends, begin + PIECE_BYTES, side="right")))
            piece = self.data[begin : ends[to - 1]]
            codes = (LOWER_ASCII[piece] if lower else piece).astype(np.uint64) + np.uint64(1)
            out[at:to] = _sequence_hashes(codes, starts[at:to] - begin, ends[at:to] - begin, BYTE_BASE)
            at = to
        return out


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each window of ``size`` consecutive entries, rows ignored."""
    if len(hashes) < size:
        return np.empty(0, dtype=np.uint64)
    starts = np.arange(len(hashes) - size + 1)
    return _sequence_hashes(hashes, starts, starts + size, WORD_BASE)


def row_hashes(block: TextBlock, hashes: np.ndarray) -> np.ndarray:
    """Hash of each row's whole word sequence."""
    return _sequence_hashes(hashes, block.bounds[:-1], block.bounds[1:], WORD_BASE)


def _raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a text column; null counts as empty."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8), at


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES, block_rows: int = 1 << 12) -> Iterator[TextBlock]:
    """The column in blocks of at most ``block_rows`` rows and about ``block_bytes``.

    A longer text gets a block of its own.
    """
    if len(texts) == 0:
        return
    data, at = _raw(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + block_bytes, side="right")) - 1)
        last = min(last, len(texts), first + block_rows)
        yield _cut(first, data[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last


def _cut(first_row: int, data: np.ndarray, offsets: np.ndarray) -> TextBlock:
    inside = ~_SPACE[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[edges - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return TextBlock(first_row, data, offsets, starts, ends, np.searchsorted(starts, offsets))
