"""Scores of the backoff automaton against a plain recursion over counts."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from astrolabe.llm.language_model import score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORD.findall("".join(c.lower() if c.isascii() else c for c in text or "")), None]


def plain_scores(rows, order, prior):
    counts = Counter()
    for _, text, learns in rows:
        words = ["", *tokens(text)] if learns else []
        counts.update(tuple(words[i : i + size]) for size in range(1, order + 1) for i in range(len(words) - size + 1))
    single = {gram: n for gram, n in counts.items() if len(gram) == 1 and gram != ("",)}
    total = sum(single.values())

    def chance(gram):
        if len(gram) == 1:
            return (single.get(gram, 0) + 0.1) / (total + 0.1 * (len(single) + 1))
        return (counts[gram] + prior * chance(gram[1:])) / (counts[gram[:-1]] + prior)

    out = []
    for doc, text, _ in rows:
        words = ["", *tokens(text)]
        ends = range(1, len(words))
        base = sum(math.log10(chance((words[i],))) for i in ends)
        score = sum(math.log10(chance(tuple(words[max(0, i - order + 1) : i + 1]))) for i in ends)
        out.append((doc, len(ends), sum((words[i],) in single for i in ends), total, base, score))
    return out


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_are_those_of_the_plain_recursion(odd_docs, order):
    learns = F.col("doc_id") % 3 != 0
    found = score_texts(odd_docs, learns, order=order, prior=3.0).collect()
    rows = [(r.doc_id, r.text, r.doc_id is not None and r.doc_id % 3 != 0) for r in odd_docs.collect()]
    by_id = lambda row: (str(row[0]), row[1])
    for mine, plain in zip(sorted(map(tuple, found), key=by_id), sorted(plain_scores(rows, order, 3.0), key=by_id), strict=True):
        assert mine[:4] == plain[:4]
        assert mine[4:] == pytest.approx(plain[4:], rel=1e-9)


def test_nothing_to_learn_from_and_nothing_to_score(odd_docs, no_docs):
    assert {(r.n_known, r.train_tokens, r.score) for r in score_texts(odd_docs, F.lit(None).cast("boolean")).collect()} == {(0, 0, 0.0)}
    assert score_texts(no_docs, F.lit(True)).count() == 0
