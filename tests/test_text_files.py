"""Text files cut into many splits; all their contents are made up."""

from __future__ import annotations

import random

import pytest

from astrolabe.plans import shapes, signals


@pytest.fixture
def small_splits(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "700")
    yield
    spark.conf.set(key, before)


def test_signal_files_keep_their_line_numbers(spark, tmp_path, small_splits):
    draw, expected, bad = random.Random(2), {}, {}
    for name in ("rx1/a b+c.dat", "rx1/deep/x.dat", "y.dat"):
        lines = []
        for number in range(1, 201):
            values = [round(draw.uniform(-400, 400), 3) for _ in range(4)]
            line, reason = draw.choice([("\t{} {}  {} {} \r", None), ("{} {} {} {}", None), ("", "blank"), ("{} {} {}", "field_count"), ("{} nan {} {}", "bad_number"), ("\r{} {} {}\r{}", None)])
            lines.append(line.format(*values))
            (bad if reason else expected)[name, number] = reason or tuple(values)
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\n".join(lines).encode() + b"\n" * (name == "y.dat"))
    (tmp_path / "in" / "notes.txt").write_text("1 2 3 4\n")
    found = signals.load_signal_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert found.columns == ["file_name", "line_no", "ra", "dec", "t", "freq"]
    assert {(r.file_name, r.line_no): (r.ra, r.dec, r.t, r.freq) for r in found.collect()} == expected
    assert {(r.file_name, r.line_no): r.reason for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()} == bad


def test_broken_lines_do_not_shift_the_points_after_them(spark, tmp_path, small_splits):
    lines = [["1,2, 3 ,4,5,6", "1,2,3,4,5,6,junk", "", "1,2,3,4,5", "1,2,,4,5,6", "1e3,.5,-2.,+4,5,6"][i % 6] for i in range(600)]
    for part, (begin, end) in enumerate([(0, 7), (7, 400), (400, 600)]):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / f"part{part}.csv").write_text("\n".join(lines[begin:end]) + "\n")
    found = {r.point_id: r.x for r in shapes.load_point_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    good = {0: [1, 2, 3, 4, 5, 6], 1: [1, 2, 3, 4, 5, 6], 5: [1000, 0.5, -2, 4, 5, 6]}
    assert found == {i + 1: good[i % 6] for i in range(600) if i % 6 in good}
    bad = {r.point_id: r.reason for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()}
    assert bad == {i + 1: {2: "blank", 3: "short", 4: "bad_number"}[i % 6] for i in range(600) if i % 6 not in good}
