"""Web archives read back exactly; nearest vectors against brute force."""

from __future__ import annotations

import base64
import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from astrolabe.llm.nearest_vectors import nearest_vectors
from astrolabe.llm.web_archive import capture_history, merge_runs, url_key, write_archives


def test_loser_tree_merges_like_sorting():
    draw = random.Random(1)
    for count in range(12):
        runs = [sorted(draw.choices(range(20), k=draw.randrange(9))) for _ in range(count)]
        assert list(merge_runs(runs, lambda x: x)) == sorted(x for run in runs for x in run)


def test_url_keys_sort_by_host():
    assert url_key("https://www.Example.com:80/A?b=C") == "com,example)/a?b=c"
    assert url_key("urn:page:7") == "urn:page:7"


def test_capture_times_are_utc_in_any_session(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.org/", "x", 1710054000), (2, "http://a.org/", "y", 1704067200)], "page_id long, url string, html string, s long")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        write_archives(pages.withColumn("captured_at", F.timestamp_seconds("s")), str(tmp_path / "archives"))
        found = {r.page_id: r.captured_at for r in capture_history(spark, str(tmp_path / "archives")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {1: "2024-03-10T07:00:00Z", 2: "2024-01-01T00:00:00Z"}


def test_archives_hold_every_page_in_order(spark, tmp_path):
    pages = [(7, "http://b.org/x", "same\r\n\r\ntext"), (3, "http://a.org/", "same\r\n\r\ntext"), (4, None, None), (9, "http://a.org/", ""), (5, "http://a.org/ q\n", "é" * 100000)]
    pages += [(100 + i, "http://hot.org/", f"WARC/1.1 page {i}") for i in range(300)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)
    write_archives(table, str(tmp_path / "archives"))
    found = capture_history(spark, str(tmp_path / "archives")).collect()
    keys = [(r.url_key, r.captured_at, r.page_id) for r in found]
    assert keys == sorted(keys) and len(keys) == len(pages)
    by_page = {r.page_id: r for r in found}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert by_page[page].payload_bytes == len(payload)
        assert by_page[page].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {p: r.refers_to for p, r in by_page.items() if r.record_type == "revisit"} == {7: 3, 9: 4}


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    points = {i: (draw.normal(size=16) + 3 * (i % 5)).tolist() for i in range(1, 800)}
    points |= {i: points[1] for i in range(900, 930)}
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [math.nan] * 16), (2003, [None] * 16), (None, points[1]), (2004, [1.0])]
    table = spark.createDataFrame([*points.items(), *odd, (5, points[5])], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()
    hits = total = 0
    for query in (i for i in points if i % 50 == 0):
        want = sorted((math.dist(points[query], v), i) for i, v in points.items() if i != query)[:10]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [rank for rank, _, _ in got] == list(range(1, 11))
        hits += len({i for _, i in want} & {i for _, i, _ in got})
        total += 10
        if query == 900:
            assert [i for _, i, _ in got] == [1, *range(901, 910)]
    assert hits >= 0.9 * total


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id, r.score) for r in nearest_vectors(table, F.col("vec_id") == 0).collect()] == [(0, 1, math.sqrt(2))]
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0
