"""Copied passages and near duplicates against brute force over made-up rows."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa

from astrolabe.llm import substring_dedup
from astrolabe.llm.substring_dedup import remove_copied_passages
from astrolabe.llm.words import text_blocks, windows
from corpus_pipeline import drop_near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def kept_words(rows, window):
    first = {}
    for doc, text in sorted(((d if d is not None else 1 << 62, t) for d, t in rows), key=lambda r: r[0]):
        words = WORD.findall(text or "")
        for at in range(len(words) - window + 1):
            first.setdefault(tuple(words[at : at + window]), doc)
    out = []
    for doc, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] < (doc if doc is not None else 1 << 62):
                gone.update(range(at, at + window))
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def test_removes_the_words_that_brute_force_removes(odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    found = remove_copied_passages(odd_docs)
    assert found.columns == ["doc_id", "lang", "source", "Kept", "text", "n_words", "n_removed", "spans"]
    found = found.collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, " ".join(WORD.findall(r.text or ""))) for r in found), key=str) == kept_words(rows, 50)
    assert sum(r.n_removed > 0 for r in found) >= 3
    assert [r.text for r in found if r.doc_id == 20] == [None]


def test_a_common_notice_in_different_surroundings_cuts_nothing_else(spark):
    # Made-up words; of many twelve-word notices the one that owns nearly every window around it.
    words = [f"n{i}" for i in range(20000)]
    at = int(np.argmin(windows(next(text_blocks(pa.array([" ".join(words)]))).word_hashes(), 12)))
    draw, notice = random.Random(3), " ".join(words[at : at + 12])
    rows = [(i, " ".join([*(f"{draw.getrandbits(24):x}" for _ in range(38)), notice, *(f"{draw.getrandbits(24):x}" for _ in range(38))])) for i in range(24000)]
    rows.append((30000, "new start " + rows[7][1]))
    found = remove_copied_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed > 0").collect()
    assert [(r.doc_id, r.n_removed, r.text.strip()) for r in found] == [(30000, 88, "new start")]


def test_windows_dealt_singly_find_the_same_copies(odd_docs, monkeypatch):
    monkeypatch.setattr(substring_dedup, "HOT_BLOCKS", 1)
    monkeypatch.setattr(substring_dedup, "COUNTED_SHARE", 1.0)
    test_removes_the_words_that_brute_force_removes(odd_docs)


def components(rows, size, percent):
    sets = {}
    for doc, text in rows:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[doc] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    root = {doc: doc for doc in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return {doc: (len(sets[doc]), root[doc], root[doc] == doc) for doc in sets}


def test_one_copy_stays_of_rows_that_repeat_an_id_or_have_none(spark):
    rows = [(7, "one two three"), (7, "one two three"), (None, "four five six"), (None, "four five six"), (None, "seven eight"), (3, "seven eight"), (7, "nine ten"), (8, None)]
    found = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(7, "one two three"), (None, "four five six"), (3, "seven eight"), (7, "nine ten"), (8, None)], key=str)
