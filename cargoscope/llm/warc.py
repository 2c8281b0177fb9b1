"""Web archives and their capture index.

Pages are written as gzip-compressed WARC records.  Reading an archive back gives a run of
captures sorted by URL key and time; runs are then merged, range by range, with a loser
tree into one globally ordered capture history.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from typing import BinaryIO
from urllib.parse import urlsplit

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
import pyspark.sql.functions as F

from cargoscope.llm.storage import open_shard, publish, written
from cargoscope.session import new_work_dir

# Shorter payloads are always stored in full.
MIN_REVISIT_BYTES = 1000
# An archive is closed once it holds so many compressed bytes.
ARCHIVE_BYTES = 1 << 30
FIRST_CAPTURE = datetime(2024, 1, 1, tzinfo=timezone.utc)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long,"
                  " url_key string, captured_at string, archive string, offset long")


def url_key(url: str) -> str:
    """Sortable key of a URL: host labels reversed, then path and query, without fragment."""
    try:
        parts = urlsplit(url.strip().lower())
        host = parts.hostname or ""
    except ValueError:
        return url.strip().lower()
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + query


def record_bytes(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record.  A revisit keeps the HTTP headers of the payload but not the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    label = base64.b32encode(bytes.fromhex(digest)).decode()
    when = (FIRST_CAPTURE + timedelta(seconds=page_id % (10 ** 10))).strftime("%Y-%m-%dT%H:%M:%SZ")
    clean = "".join(c for c in url if c >= " ")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {when}", f"WARC-Target-URI: {clean}",
            f"WARC-Payload-Digest: sha1:{label}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _members(source: BinaryIO, chunk: int = 1 << 20) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each gzip member of an archive, one at a time."""
    data, offset = source.read(chunk), 0
    while data:
        unzip, out, used = zlib.decompressobj(31), io.BytesIO(), 0
        while True:
            out.write(unzip.decompress(data))
            used += len(data) - len(unzip.unused_data)
            if unzip.eof:
                break
            data = source.read(chunk)
            if not data:
                raise ValueError(f"archive ends within the record at {offset}")
        yield offset, out.getvalue()
        offset += used
        data = unzip.unused_data or source.read(chunk)


def _headers(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def read_archive(path: str) -> Iterator[tuple]:
    """The captures of one archive in the order of their records, digests checked."""
    with open_shard(path) as source:
        for offset, record in _members(source):
            head, block = record.split(b"\r\n\r\n", 1)
            warc = _headers(head)
            http, payload = block[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
            digest = base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            kind, size = warc["WARC-Type"], int(_headers(http)["Content-Length"])
            if kind == "response" and (hashlib.sha1(payload).hexdigest() != digest or len(payload) != size):
                raise ValueError(f"{path} at {offset}: payload does not match its digest")
            number = lambda name: int(warc[name].removeprefix("<urn:page:").removesuffix(">"))
            yield (number("WARC-Record-ID"), size, digest, kind,
                   number("WARC-Refers-To") if kind == "revisit" else None,
                   url_key(warc.get("WARC-Target-URI", "")), warc["WARC-Date"], path, offset)


class LoserTree:
    """Merges sorted runs with one comparison per level for each row taken.

    Inner nodes keep the loser of their match; the overall winner is replaced by the next row
    of its run, which then plays its way up.
    """

    def __init__(self, runs: list[Iterator[tuple]]):
        self._runs = runs
        self._heads = [next(r, None) for r in runs]
        self._losers = [-1] * max(1, len(runs))
        for leaf in range(len(runs)):
            self._play(leaf)

    def _less(self, a: int, b: int) -> bool:
        x, y = self._heads[a], self._heads[b]
        return y is None if x is None or y is None else (x, a) < (y, b)

    def _play(self, winner: int) -> None:
        node = (winner + len(self._runs)) // 2
        while node > 0:
            other = self._losers[node]
            if other < 0:  # the opponent has yet to arrive
                self._losers[node] = winner
                return
            if self._less(other, winner):
                self._losers[node], winner = winner, other
            node //= 2
        self._losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self._runs and self._heads[best := self._losers[0]] is not None:
            yield self._heads[best]
            self._heads[best] = next(self._runs[best], None)
            self._play(best)


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as WARC archives and return their paths.

    Of payloads that are equal and have at least 1000 bytes, the one with the largest
    ``page_id`` is stored in full and the others as revisits of it.  A null text is an empty
    payload, a null URL an empty one; rows without an identifier are left out.
    """
    pages = (pages.where(F.col("page_id").isNotNull())
             .select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                     F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
             .withColumn("digest", F.sha1("payload")))
    stored = (pages.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.min("page_id").alias("first"))
              .where("stored > first").select("digest", "stored"))
    marked = pages.join(stored, "digest", "left").withColumn(
        "refers_to", F.when(F.col("stored") != F.col("page_id"), F.col("stored")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number = TaskContext.get().partitionId(), 0
        rows = (row for b in batches for row in zip(b.page_id, b.url, b.payload, b.digest, b.refers_to))
        row = next(rows, None)
        while row is not None:
            path = f"{folder}/pages-{task:06d}-{number:04d}.warc.gz"

            def fill(out: BinaryIO) -> None:
                nonlocal row
                size = 0
                while row is not None and size < archive_bytes:
                    page_id, url, payload, digest, refers_to = row
                    known = None if pd.isna(refers_to) else int(refers_to)
                    zipper = zlib.compressobj(3, wbits=31)
                    data = zipper.compress(record_bytes(page_id, url, payload, digest, known)) + zipper.flush()
                    out.write(data)
                    size += len(data)
                    row = next(rows, None)

            publish(path, fill)
            yield pd.DataFrame({"archive": [path]})
            number += 1

    # As text, since pandas holds integers with nulls as floats.
    columns = marked.select("page_id", "url", "payload", "digest", F.col("refers_to").cast("string"))
    return written(columns.mapInPandas(write, "archive string"), "archives")


def capture_runs(archives: DataFrame) -> DataFrame:
    """Read archives back; each gives a run of captures sorted by URL key and time."""
    columns = [c.split()[0] for c in CAPTURE_SCHEMA.split(",")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch.archive:
                run = pd.DataFrame(read_archive(path), columns=columns)
                run["refers_to"] = run["refers_to"].astype("Int64")
                yield run.sort_values(["url_key", "captured_at", "page_id"])

    return (archives.repartitionByRange(max(1, archives.count()), "archive")
            .mapInPandas(read, CAPTURE_SCHEMA))


def merged_history(runs: DataFrame) -> DataFrame:
    """Merge capture runs into one order by URL key, time and page.

    Ranges of the key are dealt to tasks, a much-captured URL being split by time; each task
    merges its part of every run.
    """
    order = ["url_key", "captured_at", "page_id"]
    columns = runs.columns
    place = [columns.index(c) for c in order]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: dict[str, list[pd.DataFrame]] = {}
        for batch in batches:
            for archive, part in batch.groupby("archive", sort=True):
                parts.setdefault(archive, []).append(part)

        def run(frames: list[pd.DataFrame]) -> Iterator[tuple]:
            for frame in frames:
                for row in frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None):
                    yield tuple(row[k] for k in place), row

        taken = []
        for _, row in LoserTree([run(frames) for frames in parts.values()]):
            taken.append(row)
            if len(taken) == 10_000:
                yield pd.DataFrame(taken, columns=columns)
                taken = []
        if taken:
            yield pd.DataFrame(taken, columns=columns)

    dealt = runs.repartitionByRange(*order)
    # Rows of one archive arrive together and in the order of its run.
    return dealt.sortWithinPartitions("archive", *order).mapInPandas(merge, CAPTURE_SCHEMA)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages in the work folder and return their capture history from the files.

    One row for each page: ``page_id, payload_bytes, payload_digest, record_type, refers_to``
    and the place of its record.  An empty table gives an empty result.
    """
    archives = write_archives(pages, new_work_dir(pages.sparkSession, "warc"))
    return merged_history(written(capture_runs(archives), "capture-runs"))
