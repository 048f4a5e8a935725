"""Web archives (WARC): written from pages, read back, and indexed in global order."""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from riskfold.session import cut_lineage

# Equal payloads below this size are stored again instead of referred to.
LEAST_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 16 << 20
ROWS_PER_RANGE = 200_000
RECORD_URN = "urn:x-page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE_SCHEMA = ("url_key string, captured_at string, page_id long, url string, record_type string, "
                  "payload_bytes long, payload_digest string, refers_to long, archive string, record_offset long")
ORDER = ["url_key", "captured_at", "page_id"]
# The blank lines after a record, as a gzip member: the same bytes every time.
RECORD_END = gzip.compress(b"\r\n\r\n", mtime=0)
PACKED_CHUNK = 1 << 14


def plan_records(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Which pages are stored whole and which refer to an equal payload.

    Of equal payloads of at least ``least_bytes``, the one with the largest ``page_id`` is a
    ``response`` and the others are its ``revisit``s.  Payloads are compared by size and SHA-1.
    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to`` per page.
    """
    payload = F.coalesce("html", F.lit(""))
    sums = cut_lineage(pages.select(
        "page_id", F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("payload_digest")))
    key = ["payload_digest", "payload_bytes"]
    groups = (sums.where(F.col("payload_bytes") >= least_bytes).groupBy(*key)
              .agg(F.max("page_id").alias("_last"), F.count("*").alias("_n")).where("_n > 1"))
    revisit = F.col("page_id") < F.col("_last")
    return sums.join(groups, key, "left").select(
        "page_id", *reversed(key), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("_last")).alias("refers_to"))


def capture_time(page_id: Column) -> Column:
    """A made-up time for pages that carry none: one second per id from 2024 on."""
    return F.timestamp_seconds(F.lit(1704067200) + F.coalesce(page_id, F.lit(0)))


@F.pandas_udf(BinaryType())
def pack(records: pd.Series) -> pd.Series:
    """Each record as a gzip member of its own."""
    return records.map(lambda r: gzip.compress(r.encode(), compresslevel=5, mtime=0))


def write_archives(pages: DataFrame, folder: str, captured_at: Column | None = None) -> None:
    """Writes one WARC/1.1 record per page to gzipped files under the new path ``folder``.

    ``pages`` has ``page_id, url, html``; null html is an empty payload, a null url becomes the
    record's own URN.  Every record begins a gzip member, so a reader can start at any of them.
    Spark's text writer makes the files, so any store that it reaches will do: it writes the
    packed bytes as they are, and its line separator is the packed end of a record.
    """
    when = capture_time(F.col("page_id")) if captured_at is None else captured_at
    wanted = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), when.alias("captured_at"))
    plan = cut_lineage(plan_records(pages))
    total = plan.agg(F.sum("payload_bytes")).first()[0] or 0
    n = total // ARCHIVE_BYTES + 1
    urn = lambda c: F.concat(F.lit(f"<{RECORD_URN}"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("payload_bytes").cast("string")), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    uri = F.coalesce(F.regexp_replace("url", r"\s", "%20"), F.concat(F.lit(RECORD_URN), F.col("page_id").cast("string")),
                     F.lit(RECORD_URN))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", urn(F.col("page_id"))),
        line("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")), line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(PROFILE)), line("WARC-Refers-To", urn(F.col("refers_to")))))
        .otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    # Both sides are dealt alike once, so the payloads move a single time.
    key = F.coalesce("page_id", F.lit(-(1 << 63)))
    plans = (plan.withColumn("_key", key).repartition(n, "_key").groupBy("_key")
             .agg(F.collect_set(F.struct(*plan.columns)).alias("_plans")))
    own = F.filter("_plans", lambda p: p["payload_digest"] == F.sha1(F.col("html")))[0]
    (wanted.withColumn("_key", key).repartition(n, "_key").join(plans, "_key")
     .withColumn("_plan", own).select("page_id", "url", "html", "captured_at", "_plan.payload_bytes",
                                      "_plan.payload_digest", "_plan.record_type", "_plan.refers_to")
     .select(pack(record).cast("string").alias("value"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", RECORD_END.decode("latin-1")).text(folder))


def url_key(url: str) -> str:
    """Sortable form of a URL: host labels from the right, no scheme, ``www.`` or fragment."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    if not host:
        return url.lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _page(urn: str | None) -> int | None:
    digits = (urn or "").strip("<>").removeprefix(RECORD_URN)
    return int(digits) if digits else None


def unpack(content: bytes, start: int = 0) -> tuple[bytes, int]:
    """The unpacked gzip member that begins at ``start``, and where the next one begins."""
    packed, member, parts = memoryview(content), zlib.decompressobj(wbits=31), []
    while not member.eof:
        if start >= len(packed):
            raise ValueError("the archive ends inside a record")
        chunk = packed[start:start + PACKED_CHUNK]
        parts.append(member.decompress(chunk))
        start += len(chunk)
    return b"".join(parts), start - len(member.unused_data)


def read_records(content: bytes, archive: str) -> Iterator[tuple]:
    """Captures of one archive; sizes and digests are those of the payloads as read.

    ``record_offset`` is the packed byte at which a record's gzip member begins.
    """
    end = 0
    while end < len(content):
        offset = end
        record, end = unpack(content, offset)
        if not record.strip(b"\r\n"):
            continue
        stream = io.BytesIO(record)
        if not stream.readline().startswith(b"WARC/"):
            raise ValueError(f"{archive}: no record at byte {offset}")
        head = _headers(stream)
        block = io.BytesIO(stream.read(int(head["content-length"])))
        block.readline()
        size = int(_headers(block)["content-length"])
        payload, digest = block.read(), head["warc-payload-digest"].removeprefix("sha1:")
        if head["warc-type"] == "response":
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        url = head["warc-target-uri"]
        yield (url_key(url), head["warc-date"], _page(head["warc-record-id"]), url, head["warc-type"], size, digest,
               _page(head.get("warc-refers-to")), archive, offset)


class LoserTree:
    """Merges sorted runs; each next row costs one comparison per level of the tree."""

    def __init__(self, runs: list[list], key):
        self.runs = [iter(run) for run in runs]
        self.key = key
        self.k = len(runs)
        self.heads = [self._next(i) for i in range(self.k)]
        self.losers = [-1] * self.k
        for i in range(self.k):
            self._play(i)

    def _next(self, i: int):
        row = next(self.runs[i], None)
        return None if row is None else (self.key(row), i, row)

    def _beats(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None and self.heads[a] is not None
        return self.heads[a][:2] < self.heads[b][:2]

    def _play(self, winner: int) -> None:
        """Sends run ``winner`` up the tree; losers stay at the nodes, the last winner at node 0."""
        node = (winner + self.k) // 2
        while node > 0:
            if self.losers[node] == -1:
                self.losers[node] = winner
                return
            if self._beats(self.losers[node], winner):
                self.losers[node], winner = winner, self.losers[node]
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator:
        while self.k and self.heads[self.losers[0]] is not None:
            top = self.losers[0]
            yield self.heads[top][2]
            self.heads[top] = self._next(top)
            self._play(top)


def _order_of(row: tuple) -> tuple:
    return row[0], row[1], row[2] is not None, row[2] or 0


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of the archives under ``folder``, in order of URL key, time and page id.

    No archives or no records give an empty history; pages without an id come first among equals.

    Each archive gives a run sorted by that order.  The runs are dealt to ranges of it, and every
    range merges its parts of all runs with a loser tree, so the partitions of the result,
    read one after another, are the captures' global history.  A hot URL is spread over ranges
    by time.  Columns are those of ``CAPTURE_SCHEMA``.
    """
    names = [c.split()[0] for c in CAPTURE_SCHEMA.split(", ")]

    def sorted_run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                run = sorted(read_records(content, path.rpartition("/")[2]), key=_order_of)
                yield pd.DataFrame(run, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: list[list] = []
        for batch in batches:
            batch = batch.astype({"page_id": "Int64", "refers_to": "Int64"}).astype(object)
            for row in batch.where(batch.notna(), None).itertuples(index=False, name=None):
                # Rows of one run arrive together; a step down in order begins the next.
                if not runs or _order_of(row) < _order_of(runs[-1][-1]):
                    runs.append([])
                runs[-1].append(row)
        rows = iter(LoserTree(runs, _order_of))
        while part := [row for _, row in zip(range(10_000), rows)]:
            yield pd.DataFrame(part, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    runs = cut_lineage(files.mapInPandas(sorted_run, CAPTURE_SCHEMA))
    ranges = runs.count() // ROWS_PER_RANGE + 1
    return runs.repartitionByRange(int(ranges), *ORDER).mapInPandas(merged, CAPTURE_SCHEMA)
