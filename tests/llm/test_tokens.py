"""Byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from astrolabe.llm.byte_pairs import BytePairs, decode_texts, default_vocabulary, encode_texts

LIBRARY = Tokenizer.from_file(default_vocabulary())
with open(default_vocabulary(), encoding="utf-8") as file:
    PAIRS = BytePairs(file.read())


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.characters(exclude_categories=["Cs", "Cn"]), max_size=80))
def test_any_text_has_the_library_ids_and_decodes_to_itself(text):
    packed = PAIRS.encode([text])[0]
    assert np.frombuffer(packed, "<u4").tolist() == LIBRARY.encode(text, add_special_tokens=False).ids
    assert PAIRS.decode(packed) == text


def test_very_long_words_have_the_library_ids_too():
    draw = random.Random(4)
    for word in ("a" * 100_000, "".join(draw.choices("etaoinshr", k=100_000)), "é" * 700, "=" * 512, "".join(draw.choices("ab", k=513))):
        assert np.frombuffer(PAIRS.encode([word])[0], "<u4").tolist() == LIBRARY.encode(word, add_special_tokens=False).ids


def test_ids_that_are_no_text_decode_like_the_library():
    ids = [0xE2 % 256 + 60, 222, 50256, 100, 188]
    assert PAIRS.decode(np.array(ids, "<u4").tobytes()) == LIBRARY.decode(ids, skip_special_tokens=False)


def test_tables_round_trip(odd_docs, no_docs):
    rows = decode_texts(encode_texts(odd_docs)).collect()
    assert len(rows) == 15
    for row in rows:
        ids = LIBRARY.encode(row.text or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.decoded) == (len(ids), row.text or "")
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
    assert decode_texts(encode_texts(no_docs)).count() == 0
