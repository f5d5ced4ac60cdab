"""Web archives: writing pages as WARC records, reading them back, and one merged capture index.

Pages are written as WARC/1.1 files by Spark's text writer, whose record separator is the blank
lines that end a WARC record. A payload that an earlier page holds too is stored once; the other
pages get revisit records that refer to it.

Every archive, read back, yields a run of captures sorted by URL key and time. Captures are then
dealt over the cluster by ranges of (URL key, time, id), and each range merges its pieces of the
runs with a loser tree, so that the output is one globally ordered capture history. A range cuts
through the captures of a single address too, if that has very many.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.llm.frames import prepare, stored
from astrolabe.session import new_scratch_path
from astrolabe.sources.tables import read_table

RECORD_END = "\r\n\r\n"
FIRST_CAPTURE = "2024-01-01T00:00:00Z"
_BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
_CAPTURE = (
    "url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, archive_offset long"
)
_CAPTURE_SCHEMA = pa.schema(
    [("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("archive", pa.string()), ("archive_offset", pa.int64())]
)


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1, from four groups of forty bits."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), *_BASE32)


def _record(payload: Column) -> Column:
    """A WARC record without its end, from the columns of a page."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n")
    )
    block = F.when(revisit, http).otherwise(F.concat(http, payload))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.col("captured_at")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Writes one WARC record for each page to gzipped files in the new folder ``path``.

    Columns: ``page_id`` (unique, not null), ``url``, ``html`` and, if there, ``captured_at``
    (timestamp); without it, pages count as captured a second apart, in the order of their ids. Of
    equal payloads of at least ``min_revisit_bytes``, the smallest page_id is the response and the
    others revisit it. A null html is an empty payload. White space and control characters in an
    address are percent-encoded; a page without one gets ``urn:page:`` and its id.
    """
    if "captured_at" in pages.columns:
        captured = F.coalesce("captured_at", F.lit(FIRST_CAPTURE).cast("timestamp"))
    else:
        captured = F.timestamp_seconds(F.unix_timestamp(F.lit(FIRST_CAPTURE).cast("timestamp")) + F.pmod("page_id", F.lit(10**9)))
    # Whatever the session's time zone is.
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_timestamp(captured).cast("decimal(18,6)"))
    html = F.coalesce("html", F.lit(""))
    url = F.regexp_replace(F.coalesce("url", F.concat(F.lit("urn:page:"), F.col("page_id").cast("string"))), r"[\x00-\x20\x7F]", "%20")
    rows = pages.select(
        "page_id", html.alias("html"), url.alias("url"), F.concat(F.translate(utc.cast("string"), " ", "T"), F.lit("Z")).alias("captured_at"),
        F.octet_length(html).cast("long").alias("payload_bytes"), base32_sha1(html.cast("binary")).alias("payload_digest"),
    )
    firsts = rows.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    firsts = firsts.where("n > 1").select("payload_digest", "first")
    refers = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    records = rows.join(firsts, "payload_digest", "left").withColumn("refers_to", refers)
    records.select(_record(F.col("html")).alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").option(
        "zlib.compress.level", "BEST_SPEED"
    ).text(path)


def url_key(url: str) -> str:
    """Sort key of an address: host labels from the last to the first, then path and query, lower-cased.

    Scheme, port and a leading ``www`` do not count.
    """
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    if not host:
        return url.lower()
    labels = re.sub(r"^www\d*\.", "", host).split(".")
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(labels))}){(parts.path or '/').lower()}{query.lower()}"


class _Stream(io.RawIOBase):
    """The unpacked bytes of a gzip file that may hold several members."""

    def __init__(self, packed: bytes):
        self.rest, self.unpacker = memoryview(packed), zlib.decompressobj(31)
        self.at = 0

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        while True:
            if self.unpacker.eof:
                self.rest, self.unpacker = memoryview(self.unpacker.unused_data + bytes(self.rest)), zlib.decompressobj(31)
            source = self.unpacker.unconsumed_tail or bytes(self.rest[: 1 << 16])
            if not self.unpacker.unconsumed_tail:
                self.rest = self.rest[1 << 16 :]
            if not source:
                return 0
            data = self.unpacker.decompress(source, len(target))
            if data:
                target[: len(data)] = data
                return len(data)


def read_records(packed: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset in the unpacked archive, header fields and block of every record."""
    stream, at = io.BufferedReader(_Stream(packed), 1 << 16), 0
    while line := stream.readline():
        size, fields = len(line), {}
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at {at}: {line[:40]!r}")
        while (line := stream.readline()) != b"\r\n":
            size += len(line)
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if stream.read(4) != RECORD_END.encode():
            raise ValueError(f"the WARC record at {at} does not end where it says")
        yield at, fields, block
        at += size + len(line) + len(block) + 4


def _page(urn: str | None) -> int | None:
    return int(urn.removeprefix("<urn:page:").removesuffix(">")) if urn else None


def _capture(archive: str, at: int, fields: dict[str, str], block: bytes) -> tuple:
    """A row of the index; for responses, size and digest are those of the payload as read."""
    head, _, payload = block.partition(b"\r\n\r\n")
    digest, size = fields["warc-payload-digest"].removeprefix("sha1:"), int(re.search(rb"Content-Length: (\d+)", head)[1])
    if fields["warc-type"] == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (found, len(payload)) != (digest, size):
            raise ValueError(f"the payload at {at} of {archive} is not the one written")
    url, page = fields["warc-target-uri"], _page(fields["warc-record-id"])
    return (url_key(url), fields["warc-date"], page, url, size, digest, fields["warc-type"], _page(fields.get("warc-refers-to")), archive, at)


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted run of captures for each archive."""
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            archive = path.as_py().rpartition("/")[2]
            run = sorted(_capture(archive, *record) for record in read_records(content.as_py()))
            if run:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*run), _CAPTURE_SCHEMA)], schema=_CAPTURE_SCHEMA)


def merge_runs(runs: list[list], key: Callable) -> Iterator:
    """Merges sorted lists with a loser tree: each inner node remembers the loser of its match.

    Taking the next element replays only the matches on the path from its run to the root. Equal
    elements come in the order of their runs.
    """
    count = len(runs)
    heads = [0] * count
    keys = [(0, key(run[0]), i) if run else (1, None, i) for i, run in enumerate(runs)]
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        left, right = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (left, right) if _before(keys[left], keys[right]) else (right, left)
    winner = winners[1] if count > 1 else 0
    while count and not keys[winner][0]:
        yield runs[winner][heads[winner]]
        heads[winner] += 1
        more = heads[winner] < len(runs[winner])
        keys[winner] = (0, key(runs[winner][heads[winner]]), winner) if more else (1, None, winner)
        node = (winner + count) >> 1
        while node:
            if _before(keys[losers[node]], keys[winner]):
                losers[node], winner = winner, losers[node]
            node >>= 1


def _before(a: tuple, b: tuple) -> bool:
    return a[0] < b[0] or (a[0] == b[0] == 0 and a[1:] < b[1:])


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges one range; a run ends where the arriving captures are no longer ascending."""
    parts = [batch for batch in batches if batch.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    keys = list(zip(*(table.column(name).to_pylist() for name in ("url_key", "captured_at", "page_id"))))
    starts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
    order = merge_runs([range(a, b) for a, b in zip(starts, starts[1:])], keys.__getitem__)
    yield from table.take(pa.array(order, pa.int64())).combine_chunks().to_batches()


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """All captures in a folder of archives, ordered by URL key, time and page id.

    The order holds within each partition and from one partition to the next. An archive must fit
    in a task's memory; an empty folder gives no rows.
    """
    prepare(spark)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    runs = stored(archives.mapInArrow(_sorted_runs, _CAPTURE), "runs")
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(_merge_range, _CAPTURE)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page, then reports each record from the capture index of the archives."""
    path = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return capture_history(spark, path).select(*columns, "url_key", "captured_at", "archive", "archive_offset")
