"""Tolerance matching and source statistics on hand-built signals."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from astrolabe.functions.tolerance import DEFAULT_TOLERANCES
from astrolabe.operators import proximity
from astrolabe.operators.versions import latest_versions

SIGNALS = [
    (10.00, 20.0, 0.0, 100.0),
    (10.15, 20.0, 2.0, 100.0),
    (10.30, 20.0, 4.0, 100.0),
    (50.00, 60.0, 7.0, 200.0),
    (50.00, 60.0, 9.0, 200.0),
    (10.15, 20.0, 5.0, 300.0),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, "ra double, dec double, t double, freq double")


def brute_pairs(rows, tol=0.2):
    out = []
    for a, b in itertools.product(rows, rows):
        if abs(a[0] - b[0]) < tol and abs(a[1] - b[1]) < tol and abs(a[3] - b[3]) < tol:
            out.append((a, b))
    return out


def test_pairs_golden(spark):
    pairs = proximity.tolerance_pairs(frame(spark, SIGNALS)).collect()
    assert sum(r["n_left"] * r["n_right"] for r in pairs) == 12
    assert len(brute_pairs(SIGNALS)) == 12
    keys = {(r["ra_l"], r["ra_r"]) for r in pairs}
    assert (10.0, 10.3) not in keys and (10.0, 10.15) in keys and (10.15, 10.3) in keys


def test_strongest_golden(spark):
    signals = frame(spark, SIGNALS)
    stats = proximity.source_statistics(signals)
    top = proximity.rank_sources(stats, "blip_count", 1).collect()[0]
    assert (top["ra"], top["dec"], top["freq"], top["blip_count"], top["time_span"]) == (50.0, 60.0, 200.0, 4, 2.0)
    top1 = proximity.rank_sources(stats, "blip_count", 1)
    times = proximity.source_blip_times(proximity.key_times(signals), top1).collect()
    assert sorted((r["t"], r["copies"]) for r in times) == [(7.0, 2), (9.0, 2)]
    distinct = proximity.rank_sources(stats, "match_count", 1).collect()[0]
    assert (distinct["ra"], distinct["freq"], distinct["match_count"], distinct["time_span"]) == (10.15, 100.0, 3, 4.0)


def test_threshold_is_strict_in_doubles(spark):
    rows = [(0.1, 0.0, 0.0, 0.0), (0.3, 0.0, 1.0, 0.0), (0.6, 10.0, 0.0, 0.0), (0.8, 10.0, 1.0, 0.0),
            (0.0, 20.0, 0.0, 0.0), (0.2, 20.0, 1.0, 0.0)]
    pairs = proximity.tolerance_pairs(frame(spark, rows)).collect()
    cross = {(r["ra_l"], r["ra_r"]) for r in pairs if r["ra_l"] != r["ra_r"]}
    assert cross == {p for p in {(a[0], b[0]) for a, b in brute_pairs(rows)} if p[0] != p[1]}
    assert cross == {(0.1, 0.3), (0.3, 0.1)}


def test_random_band_join_equals_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(300):
        rows.append((round(rng.uniform(-1, 3), 2), round(rng.uniform(-1, 1), 2), float(rng.randint(0, 9)),
                     round(rng.uniform(0, 2), 2)))
    rows += rows[:20]  # repeated keys
    rows += [(float("nan"), 0.0, 1.0, 1.0), (None, 0.0, 1.0, 1.0), (1.0, 0.0, None, float("inf"))]
    stats = {(r["ra"], r["dec"], r["freq"]): r for r in proximity.source_statistics(frame(spark, rows)).collect()}
    finite = [r for r in rows if all(v is not None and abs(v) < float("inf") for v in (r[0], r[1], r[3]))]
    expected = {}
    for a, b in brute_pairs(finite):
        k = (a[0], a[1], a[3])
        cnt, lo, hi = expected.get(k, (0, None, None))
        t = b[2]
        lo = t if lo is None or (t is not None and t < lo) else lo
        hi = t if hi is None or (t is not None and t > hi) else hi
        expected[k] = (cnt + 1, lo, hi)
    assert set(stats) == set(expected)
    for k, (cnt, lo, hi) in expected.items():
        assert stats[k]["blip_count"] == cnt
        assert (stats[k]["first_t"], stats[k]["last_t"]) == (lo, hi)


def test_band_join_plan_is_an_equi_join(spark):
    plan = proximity.tolerance_pairs(frame(spark, SIGNALS))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan


def test_latest_version_rule(spark):
    rows = [
        (1, 1, 1.0, 1.0, 1.0, 1.0, "2026-03-02 00:00:00"),
        (1, 1, 2.0, 1.0, 1.0, 1.0, "2026-03-02 00:00:05"),
        (1, 1, 3.0, 1.0, 1.0, 1.0, "2026-03-02 00:00:01"),
        (2, 1, 1.0, 1.0, 1.0, None, "2026-03-02 00:00:00"),
        (2, 1, 9.0, 1.0, 1.0, 5.0, "2026-03-02 00:00:00"),
        (3, 1, 1.0, 1.0, 1.0, float("nan"), "2026-03-02 00:00:00"),
        (3, 1, 9.0, 1.0, 1.0, 5.0, "2026-03-02 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "blip_id long, scan_id long, ra double, dec double, t double, freq double, s string")
    df = df.withColumn("logged_at", F.to_timestamp("s")).drop("s")
    got = {r["blip_id"]: r for r in latest_versions(df).collect()}
    assert got[1]["ra"] == 2.0  # latest logged_at wins
    assert got[2]["freq"] == 5.0  # null freq sorts lowest
    assert got[3]["ra"] == 1.0  # NaN freq sorts highest


# The lines below are made up for the test, including the malformed ones.
LINES = [
    (1, "f", 1, "1.5 2 3 4"),
    (2, "f", 2, "  +1.5\t-2e3 .5 4.  \r"),
    (3, "f", 3, "\t "),
    (4, "f", 4, "1 2 3"),
    (5, "f", 5, "1 2 3 4 5"),
    (6, "f", 6, "1,2 3 4 5"),
    (7, "f", 7, "nan 2 3 4"),
    (8, "f", 8, "0x1F 2 3 4"),
    (9, "f", 9, "1e999 2 3 4"),
    (10, "f", 10, "# ra dec t freq"),
    (11, "f", 1, "1.5 2 3 4"),
    (12, "f", 11, "1\x0b2\x0c3 4"),
]


def test_approx_key_count_is_close(spark):
    rows = [(float(i % 997), float(i % 13), 0.0, float(i % 7)) for i in range(20000)]
    est = proximity.approx_key_count(frame(spark, rows)).collect()[0][0]
    exact = len({(r[0], r[1], r[3]) for r in rows})
    assert abs(est - exact) <= 0.02 * exact


def test_defaults():
    assert DEFAULT_TOLERANCES == {"ra": 0.2, "dec": 0.2, "freq": 0.2}


def test_hot_keys_are_split_without_changing_results(spark):
    rows = [(1.0, 1.0, float(t), 1.0) for t in range(300)] + [(1.1, 1.0, 5.0, 1.0), (1.15, 1.0, None, 1.05)]
    df = frame(spark, rows)
    whole = sorted((tuple(r) for r in proximity.neighbor_times(df, hot_key_rows=10**9).collect()), key=repr)
    split = sorted((tuple(r) for r in proximity.neighbor_times(df, hot_key_rows=7).collect()), key=repr)
    assert split == whole
    assert sum(r[4] for r in whole if r[:3] == (1.0, 1.0, 1.0)) == 300 * 302
