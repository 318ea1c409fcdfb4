"""WARC archives of crawled pages, and one ordered index over all of them.

Every page becomes a record.  Of records with equal payloads one is a
``response`` with the payload, the others are ``revisit`` records that refer to
it.  Reading an archive gives its captures sorted by URL key and time: a run.
The runs are merged into one index, which says where each record lies.  Key ranges
of about ``RANGE_ROWS`` captures are dealt to tasks, and each task merges its
part of every run with a loser tree, so that the result is in order within and
across its partitions.  A range may divide one URL's captures, so a page captured
very often is no single task's load.

Archives are written and read by Spark's own sources, and so may lie in any
file system that Spark reaches.  Every record is compressed on its own, so that it
can be read without the others.  A file is read by one task and holds about
``FILE_BYTES`` of pages.

Defined results: a NULL payload is empty, a NULL URL has an empty key and comes
first; line breaks in a URL are percent-encoded.  Repeated pages give repeated records.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 64 << 20
RANGE_ROWS = 100_000
MEMBER_BYTES = (1 << 24) - 1
CHUNK = 1 << 16
END = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured_at string, page_id bigint, url string, record_type string, refers_to bigint, "
           "payload_bytes bigint, payload_digest string, archive string, offset bigint, length bigint")
ORDER = ["url_key", "captured_at", "page_id"]


def _headers(*pairs: tuple[str, Column]) -> Column:
    """Header lines, without those whose value is NULL."""
    return F.concat_ws("\r\n", *(F.concat(F.lit(name + ": "), value.cast("string")) for name, value in pairs))


def compressed(record: Column) -> Column:
    """Records as gzip members without the last byte.

    A member ends with the size of its content, lowest byte first.  Below 16 MiB the last
    byte is zero, and the text sink puts it behind each record as its line separator.
    """
    @F.pandas_udf("binary")
    def members(batch: pd.Series) -> pd.Series:
        texts = (one.encode("utf-8", "surrogatepass") for one in batch)
        return pd.Series([b"".join(gzip.compress(data[at:at + MEMBER_BYTES], 6, mtime=0) for at in range(0, len(data), MEMBER_BYTES))[:-1]
                          for data in texts], dtype=object)

    return members(record)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000) -> None:
    """Write ``pages (page_id, url, captured_at, html)`` as compressed WARC files in the new folder ``path``.

    Payloads of ``least_bytes`` or more are stored once, in the record with the largest page id.
    """
    payload = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", "captured_at", payload.alias("payload"),
                         F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    large = sized.where(F.col("bytes") >= least_bytes).select("page_id", "digest")
    kept = large.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = (large.join(kept, "digest").where("page_id < kept").distinct()
               .select(F.col("page_id").alias("repeat"), F.col("digest").alias("same"), "kept"))
    told = sized.join(repeats, (F.col("page_id") == F.col("repeat")) & (F.col("digest") == F.col("same")), "left")
    again = F.col("kept").isNotNull()
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _headers(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("bytes"))), F.lit(END))
    block = F.when(again, http).otherwise(F.concat(http, "payload"))
    at = F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    head = _headers(
        ("WARC-Type", F.when(again, "revisit").otherwise("response")), ("WARC-Record-ID", name(F.col("page_id"))),
        ("WARC-Date", at), ("WARC-Target-URI", url), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(again, IDENTICAL)), ("WARC-Refers-To", name(F.col("kept"))),
        ("Content-Type", F.lit("application/http; msgtype=response")), ("Content-Length", F.octet_length(block)))
    mean = pages.agg(F.avg(F.octet_length(payload))).first()[0] or 0
    (told.select(compressed(F.concat(F.lit("WARC/1.1\r\n"), head, F.lit(END), block, F.lit(END))).cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", max(1, int(FILE_BYTES / (mean + 500)))).text(path))


def url_key(url: str | None) -> str:
    """The host's labels from the last to the first, then path and query: pages of one site sort together."""
    if not url:
        return ""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def read_records(archive: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset and length in the file, headers and block of each record, one at a time."""
    at = begin = 0
    record = b""
    while at < len(archive):
        member = zlib.decompressobj(wbits=31)
        while not member.eof and at < len(archive):
            record += member.decompress(archive[at:at + CHUNK])
            at += CHUNK
        if not member.eof:
            raise ValueError("the archive ends within a record")
        at = min(at, len(archive)) - len(member.unused_data)
        head, _, rest = record.partition(END.encode())
        headers = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogateescape").split("\r\n")[1:])
        size = int(headers["Content-Length"])
        if len(rest) >= size + len(END):  # else it goes on in the next member
            yield begin, at - begin, headers, rest[:size]
            begin, record = at, b""


def _capture(offset: int, length: int, headers: dict[str, str], block: bytes, archive: str) -> tuple:
    http, payload = block.split(END.encode(), 1)
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", headers.get(name, ""))) else None
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged record {headers.get('WARC-Record-ID')} in {archive}")
    url = headers.get("WARC-Target-URI")
    return (url_key(url), headers.get("WARC-Date", ""), number("WARC-Record-ID"), url, headers["WARC-Type"], number("WARC-Refers-To"), size, digest, archive, offset, length)


def _key(row: tuple) -> tuple:
    return row[0], row[1], row[2] is not None, row[2] or 0


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures of every archive in ``path``, each archive's rows in order of URL key, time and page."""
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                yield _frame(sorted((_capture(*record, archive) for record in read_records(content)), key=_key))

    return _files(spark, path).mapInPandas(runs, CAPTURE)


def _files(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.format("binaryFile").load([*paths]).select("path", "content")


def read_payloads(spark: SparkSession, captures: list[Row]) -> DataFrame:
    """``(page_id, payload)`` of some rows of the index, read from where the index says; revisits have no payload."""
    wanted: dict[str, list[Row]] = {}
    for row in captures:
        wanted.setdefault(row.archive, []).append(row)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                for row in wanted[archive]:
                    (_, _, headers, block), = read_records(content[row.offset:row.offset + row.length])
                    payload = block.split(END.encode(), 1)[1] if headers["WARC-Type"] == "response" else None
                    yield pd.DataFrame({"page_id": pd.array([row.page_id], "Int64"), "payload": [payload]})

    if not wanted:
        return spark.createDataFrame([], "page_id bigint, payload binary")
    return _files(spark, *wanted).mapInPandas(read, "page_id bigint, payload binary")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in CAPTURE.split(", ")])
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})


def merge_sorted(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Each inner node holds the run that lost there, so the next row is found by
    playing only the matches between the last winner's leaf and the root.
    """
    sources = [iter(r) for r in runs]
    heads = [next(s, None) for s in sources]
    keys = [(h is None, _key(h) if h else ()) for h in heads]
    n = len(runs)
    losers = [-1] * n

    def play(run: int) -> int:
        node = (run + n) // 2
        while node:
            if losers[node] < 0:  # the first to arrive waits for the other side
                losers[node] = run
                return -1
            if (keys[losers[node]], losers[node]) < (keys[run], run):
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(n):
        winner = max(winner, play(run))
    while n and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = head = next(sources[winner], None)
        keys[winner] = (head is None, _key(head) if head else ())
        winner = play(winner)


def merge_index(runs: DataFrame) -> DataFrame:
    """All captures in order of URL key, time and page, within and across partitions.

    ``runs`` is read several times, to find the ranges and to deal them out, and should be a saved table.
    """
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[list[tuple]] = []
        for batch in batches:
            for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None):
                if not parts or _key(row) < _key(parts[-1][-1]):  # rows arrive in order until the next run begins
                    parts.append([])
                parts[-1].append(row)
        merged = merge_sorted(parts)
        while out := [*islice(merged, 10_000)]:
            yield _frame(out)

    return runs.repartitionByRange(1 + runs.count() // RANGE_ROWS, *ORDER).mapInPandas(merge, CAPTURE)
