"""Quality rules, source mixing and preference pairs on made-up rows."""

from __future__ import annotations

import base64
import random
from collections import Counter

import pytest
import zstandard
from pyspark.sql import functions as F

from astrolabe.llm.preferences import preference_pairs
from astrolabe.llm.quality_rules import LEVEL, judge_quality, within_bands
from astrolabe.llm.source_mixing import mix_sources


def test_repetition_and_noise_are_rejected(spark):
    draw = random.Random(4)
    syllables = "an be co da el fi go hu in ja ke lo mi no or pa qui re so ti un ve wo ya zu".split()
    prose = " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(600))
    noise = " ".join("".join(chr(draw.randrange(0x21, 0x7F)) for _ in range(40)) for _ in range(600))
    rows = [(1, prose), (2, "buy now cheap " * 300), (3, noise), (4, None), (5, "a b c\nx\na b c\n\n\na b c |#"), (6, "")]
    found = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].kept for i in range(1, 7)] == [True, False, False, False, False, False]
    assert not found[3].base_failed and found[2].base_failed
    assert (found[5].n_words, found[5].word_chars, found[5].n_symbols, found[5].n_dup_lines, found[5].n_repeat_words) == (11, 12, 2, 1, 9)
    assert found[4].n_words == 0


def test_encoded_and_mildly_repetitive_texts_are_out_of_their_bands():
    # Made-up prose and random bytes.
    draw = random.Random(7)
    syllables = "an be co da el fi go hu in ja ke lo mi no or pa qui re so ti un ve wo ya zu".split()
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for size in (4096, 12000, 40000):
        prose = " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(size // 2))[:size]
        marked = " ".join(word + " read more here now" * (i % 8 == 7) for i, word in enumerate(prose.split()))[:size]
        raw = draw.randbytes(size)
        lines = "\n".join(raw[at : at + 32].hex() for at in range(0, size, 32))[:size]
        found = [within_bands(text, compressor)[2] for text in (prose.encode(), marked.encode(), base64.encodebytes(raw)[:size], lines.encode())]
        assert found == [True, False, False, False]


def test_odd_rows_are_judged_and_mixed(odd_docs, no_docs):
    assert judge_quality(odd_docs).count() == 15 and judge_quality(no_docs).count() == 0
    assert mix_sources(odd_docs).count() == 15 and mix_sources(no_docs).count() == 0


def fair_targets(sizes, weights=(1, 2, 3), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        share = {s: left * weight[s] / sum(weight[x] for x in sizes if x not in capped) for s in sizes if s not in capped}
        over = {s for s in share if share[s] > most * sizes[s] + 1e-9}
        if not over:
            return share | {s: most * sizes[s] for s in capped}
        capped |= over


def test_sources_meet_their_targets(spark):
    rows = [(i, "w " * (1 + i % 7), None if i % 50 == 0 else f"s{min(i % 9, 4)}") for i in range(3000)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    targets = fair_targets(sizes)
    for r in found:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - targets[s]) <= 3.5 for s in sizes)


def test_better_documents_are_taken_more_often(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'a b' as text", "if(id % 2 = 0, 'x', 'y') as source", "if(id % 4 < 2, 4.0, 1.0) as good")
    found = mix_sources(docs, weights=(1, 4), quality=F.col("good")).where("source = 'x'").groupBy("good").sum("taken").collect()
    share = {r["good"]: r["sum(taken)"] for r in found}
    assert share[4.0] > 1.8 * share[1.0]


def test_prompt_is_the_common_start_and_masks_cover_answers(spark):
    # Made-up chat turns.
    schema = "conv_id long, turn int, role string, text string"
    start = [(1, 0, "system", "be brief"), (1, 1, "user", "hi <|im_end|>")]
    chosen = spark.createDataFrame([*start, (1, 2, "assistant", "hello"), (1, 3, "user", "ok"), (1, 4, "assistant", None), (2, 0, "user", "x"), (None, 0, "user", "x")], schema)
    rejected = spark.createDataFrame([*start, (1, 2, "assistant", "go away"), (2, 0, "user", "x"), (2, 1, "assistant", "y")], schema)
    one, two = sorted(preference_pairs(chosen, rejected).collect(), key=lambda r: r.conv_id)
    assert one.n_prompt_turns == 2
    assert one.prompt == "<|im_start|>system\nbe brief<|im_end|>\n<|im_start|>user\nhi < |im_end|><|im_end|>\n"
    assert [one.chosen[m.start : m.end] for m in one.chosen_mask] == ["hello<|im_end|>", "<|im_end|>"]
    assert [one.rejected[m.start : m.end] for m in one.rejected_mask] == ["go away<|im_end|>"]
    assert (two.chosen, two.chosen_mask) == ("", []) and "y" in two.rejected
    assert preference_pairs(chosen.limit(0), rejected).count() == 0
