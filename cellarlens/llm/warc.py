"""Web archives: WARC files written and read by Spark tasks, and one ordered capture index.

A page whose payload another page also has is stored once; the others become revisit
records that refer to it.  Every archive gives one locally sorted run of captures.  The
runs are cut into the same key ranges, and each range is merged from its runs with a
loser tree, which gives capture histories in global order of URL key and time.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote, unquote, urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from cellarlens.session import materialize

CAPTURES = ("url_key string, captured_at string, record_id string, record_type string, refers_to string, "
            "payload_bytes long, payload_digest string, url string, archive string, offset long, length long")
_MEMBER = (1 << 24) - 1  # bytes per gzip member: the last byte of its size field is then 0
_ORDER = ["url_key", "captured_at", "record_id"]


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the top domain down, then path and query, without scheme and fragment."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return (url or "").strip().lower()
    labels = ",".join(reversed(host.split(".")))
    return f"{labels}{f':{port}' if port not in (None, 80, 443) else ''}){parts.path or '/'}" \
           f"{f'?{parts.query}' if parts.query else ''}".lower()


def _record(page, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and no payload."""
    revisit = page.refers_to is not None
    payload = b"" if revisit else page.payload.encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page.payload_bytes}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{quote(page.record_id or '')}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda c: quote(c[0]), page.url or ""),
        "WARC-Payload-Digest": f"sha1:{page.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(payload)}
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{quote(page.refers_to)}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"{head}\r\n{http}".encode() + payload + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, archived_at: datetime, *, id_col: str = "page_id",
                   min_revisit_bytes: int = 1_000, file_bytes: int = 32 << 20) -> None:
    """Write one record per row of ``pages`` (``id_col``, ``url``, ``html``) as gzipped WARC files in a new ``folder``.

    The payload is the html in UTF-8, empty where null.  Of the pages with equal payloads
    of at least ``min_revisit_bytes``, the one with the largest id is the response and
    the others revisit it.  Each record is compressed by itself, so readers can seek to
    it.  A file ends with the record that takes it to ``file_bytes``, so that readers can
    hold one whole; no record is spread over two.  Spark's text writer stores the files, on
    any file system it knows: records end in the zero byte that it puts after lines.
    """
    rows = pages.select(id_col, F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumns({"payload_bytes": F.octet_length("payload"), "payload_digest": F.sha1("payload")})
    shared = (rows.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest")
              .agg(F.max(id_col).alias("response"), F.count("*").alias("n")).where("n > 1").drop("n"))
    copy = F.col("response").isNotNull() & ~F.col("response").eqNullSafe(F.col(id_col))
    records = rows.join(shared, "payload_digest", "left").select(
        F.col(id_col).cast("string").alias("record_id"), "url", "payload_bytes", "payload_digest",
        F.when(~copy, F.col("payload")).alias("payload"),
        F.when(copy, F.col("response").cast("string")).alias("refers_to"))
    date = archived_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        members, size = [], 0
        for batch in batches:
            for page in batch.itertuples():
                record = _record(page, date)
                for start in range(0, len(record), _MEMBER):
                    members.append(gzip.compress(record[start:start + _MEMBER], 6, mtime=0)[:-1])
                    size += len(members[-1]) + 1
                if size >= file_bytes:
                    yield pd.DataFrame({"archive": [b"\0".join(members)]})
                    members, size = [], 0
        if members:
            yield pd.DataFrame({"archive": [b"\0".join(members)]})

    (records.mapInPandas(compress, "archive binary").select(F.col("archive").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(folder))


def read_records(archive: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """``(offset, length, header fields, content)`` of each record of a gzipped WARC file."""
    at, view = 0, memoryview(archive)
    while at < len(view):
        start, record, end = at, bytearray(), None
        while end is None or len(record) < end:
            member = zlib.decompressobj(wbits=31)
            while not member.eof:
                if at >= len(view):
                    raise ValueError(f"the record at byte {start} is cut off")
                chunk = view[at:at + (1 << 16)]
                record += member.decompress(chunk)
                at += len(chunk) - len(member.unused_data)
            if end is None and (head := record.find(b"\r\n\r\n")) >= 0:
                fields = dict(line.split(": ", 1) for line in record[:head].decode().split("\r\n")[1:])
                end = head + 4 + int(fields["Content-Length"]) + 4
        yield start, at - start, fields, bytes(record[head + 4:end - 4])


def _name(field: str | None) -> str | None:
    return unquote(field[len("<urn:page:"):-1]) if field else None


def _capture(archive: str, offset: int, length: int, fields: dict[str, str], content: bytes) -> tuple:
    http, _, payload = content.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if fields["WARC-Type"] == "response" and (hashlib.sha1(payload).hexdigest(), len(payload)) != (digest, size):
        raise ValueError(f"{archive}: the payload at byte {offset} doesn't match its digest")
    url = fields.get("WARC-Target-URI", "")
    return (url_key(url), fields["WARC-Date"], _name(fields["WARC-Record-ID"]), fields["WARC-Type"],
            _name(fields.get("WARC-Refers-To")), size, digest, url, archive, offset, length)


def capture_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of every archive in ``folder``, each archive's sorted by URL key, time and record."""
    names = [column.split()[0] for column in CAPTURES.split(", ")]

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                found = [_capture(path, *record) for record in read_records(content)]
                yield pd.DataFrame(sorted(found, key=lambda x: x[:3]), columns=names)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
            .select("path", "content").mapInPandas(index, CAPTURES))


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """The rows of sorted ``runs`` in order, by a loser tree: one comparison per level and row.

    Node ``i`` holds the loser of the match between its children ``2i`` and ``2i + 1``;
    run ``r`` is leaf ``len(runs) + r``.  The winner's next row replays its path to the root.
    """
    waiting = [iter(run) for run in runs]
    heads = [next(rows, None) for rows in waiting]

    def beats(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a] <= heads[b])

    n = len(runs)
    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if n > 1 else 0
    while n and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(waiting[winner], None)
        node = (n + winner) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def capture_history(runs: DataFrame, rows_per_range: int = 200_000) -> DataFrame:
    """All captures in global order of URL key, time and record.

    The stored ``runs`` are cut into ranges of about ``rows_per_range`` captures, by the
    whole key, so that even a single URL's history is spread over tasks.
    """
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sorted_runs: list[list[tuple]] = []
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                key = tuple(value or "" for value in row[:3])
                if not sorted_runs or key < sorted_runs[-1][-1][0]:  # the next run's slice begins
                    sorted_runs.append([])
                sorted_runs[-1].append((key, len(sorted_runs), len(sorted_runs[-1]), row))
        merged = [row for *_, row in merge_runs(sorted_runs)]
        yield pd.DataFrame(merged, columns=names)

    names = runs.columns
    ranges = max(1, -(-runs.count() // rows_per_range))
    return runs.repartitionByRange(ranges, *_ORDER).mapInPandas(merge, runs.schema)


def archive_pages(pages: DataFrame, folder: str, archived_at: datetime, **options) -> DataFrame:
    """Write ``pages`` to archives in ``folder``, read those back and return their capture history."""
    write_archives(pages, folder, archived_at, **options)
    return capture_history(materialize(capture_runs(pages.sparkSession, folder), "captures"))
