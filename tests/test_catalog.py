"""Separate sources against the one-by-one procedure, and periods planted in made-up times."""

from __future__ import annotations

import itertools
import random

import pytest
from astrolabe.operators.proximity import materialise, source_keys
from astrolabe.plans import signals

from frames import duck


def one_by_one(rows, tol=0.2):
    """Catalogue rows from (ra, dec, freq, t) signals, going through the ranked keys in turn."""
    cells, by_source = {}, {}
    cell = lambda key: tuple(int(x // 0.25) for x in key)
    around = lambda key, index: (k for step in itertools.product((-1, 0, 1), repeat=3) for k in index.get(tuple(map(sum, zip(cell(key), step))), ()))
    near = lambda key, index: [k for k in around(key, index) if all(abs(x - y) < tol for x, y in zip(key, k))]
    keys = {}
    for ra, dec, freq, t in rows:
        keys.setdefault((ra, dec, freq), []).append(t)
    for key in keys:
        cells.setdefault(cell(key), []).append(key)
    counts = {a: len(keys[a]) * sum(len(keys[b]) for b in near(a, cells)) for a in keys}
    rank = lambda key: (-counts[key], key)
    sources = {}
    for key in sorted(keys, key=rank):
        owner = min(near(key, by_source), key=rank, default=key)
        if owner == key:
            by_source.setdefault(cell(key), []).append(key)
        sources.setdefault(owner, []).append(key)
    out = []
    for source, members in sources.items():
        times = [t for key in members for t in keys[key] if t is not None]
        out.append((*source, counts[source], len(members), sum(len(keys[k]) for k in members), min(times, default=None), max(times, default=None)))
    return sorted(out)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_catalog_of_the_tables(spark, request, tmp_path, which):
    tables = request.getfixturevalue(which)
    found = signals.source_catalog(spark, tables, str(tmp_path)).collect()
    current = [(r.ra, r.dec, r.freq, r.t) for r in signals.matchable_signals(spark, tables).collect()]
    assert sorted(map(tuple, found)) == one_by_one(current)
    blips = spark.read.parquet(str(tmp_path / "blips"))
    assert blips.count() == blips.select("blip_id").distinct().count() == len(current) == sum(r.n_signals for r in found)


def planted(draw, period, n, span=2.6e6, strays=0.0, noise=0.0004):
    start = draw.uniform(0, 100)
    pulses = draw.sample(range(int(span / period)), n)
    return [start + k * period + draw.uniform(-noise, noise) if draw.random() >= strays else draw.uniform(0, span) for k in pulses]


def test_strongest_source_has_the_period_of_its_pulsar(spark, small):
    (row,) = signals.source_periodicity(spark, small).collect()
    (key,) = signals.strongest_source(spark, small).collect()
    assert (row.ra, row.dec, row.freq) == (key.ra, key.dec, key.freq)
    times = [t for (t,) in duck(small).execute("SELECT DISTINCT t FROM blips WHERE ra = ? AND dec = ? AND freq = ? AND isfinite(t)", [row.ra, row.dec, row.freq]).fetchall()]
    phases = sorted((t / row.period) % 1 for t in times)
    width = 0.002 / row.period
    assert max(sum(1 for p in phases if (p - start) % 1 <= width) for start in phases[::40]) >= 0.94 * len(times)
    listed = {(r.ra, r.dec, r.freq): r for r in signals.pulsar_catalog(spark, small).collect()}
    assert listed[row.ra, row.dec, row.freq].period == pytest.approx(row.period, rel=1e-6)
    assert len(listed) >= 5 and all(r.n_times >= 20 for r in listed.values())


def test_no_blips_no_sources(spark, tiny, tmp_path):
    spark.read.parquet(f"{tiny}/blips.parquet").limit(0).write.parquet(str(tmp_path / "blips.parquet"))
    for job in (signals.source_catalog, signals.source_periodicity, signals.pulsar_catalog):
        assert job(spark, str(tmp_path)).count() == 0
