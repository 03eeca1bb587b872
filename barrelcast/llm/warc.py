"""WARC archives: written with repeated payloads as revisits, and read in byte ranges."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes after which a task begins another archive, bytes of a range, and bytes that a reading task scans at most, about.
ARCHIVE, RANGE, TASK = 256 * 2**20, 4 * 2**20, 64 * 2**20
CHUNK = 2**18

_MAGIC = b"\x1f\x8b\x08"
_ID = "<urn:x-page:{}>"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary, "
    "payload_bytes bigint, payload_digest string"
)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, with the names that Spark has for some of them."""
    known = re.sub(r"^s3[an]://", "s3://", re.sub(r"^dbfs:/+", "/dbfs/", path))
    return fs.FileSystem.from_uri(known)


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A gzip member with one response, or with a revisit that leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    target = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url) if url else f"urn:x-page:{page_id}"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _ID.format(page_id),
        "WARC-Target-URI": target,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _ID.format(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page to new archives in ``folder``; returns their ``path`` and ``bytes``.

    Takes ``page_id`` (bigint), ``url`` and ``html``; other columns are ignored. A null html is an
    empty payload. Of pages with equal payloads, that with the smallest page_id is a response
    and the others revisit it. Rows with a null page_id are left out; an empty table gives no archives.
    ``folder`` is an absolute path or URI that all executors reach. A task that runs again
    writes files of other names, and only those of the run that counted are returned, so
    evaluate the result once and keep it.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.where("page_id is not null").selectExpr("page_id", "url", "coalesce(html, '') html")
    rows = rows.withColumn("content", F.sha1("html"))
    # Only ids and digests of equal pages meet; the pages themselves are then joined by their own ids.
    ids = rows.select("page_id", "content").distinct()
    first = ids.groupBy("content").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    revisits = ids.join(first.drop("copies"), "content").where("first < page_id")
    pointed = rows.join(revisits, ["page_id", "content"], "left").selectExpr(
        "page_id", "url", "html", "cast(first as string) refers_to"
    )

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = _file_system(folder)
        system.create_dir(root, recursive=True)
        path = out = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    path = f"{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{root}/{path}", compression=None)
                refers_to = int(row.refers_to) if row.refers_to else None
                out.write(record(row.page_id, row.url, row.html.encode(), refers_to, date))
                if out.tell() >= ARCHIVE:
                    size = out.tell()
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path], "bytes": [size]})
        if out is not None:
            size = out.tell()
            out.close()
            yield pd.DataFrame({"path": [path], "bytes": [size]})

    written = pointed.mapInPandas(run, "path string, bytes bigint")
    return written.withColumn("path", F.concat(F.lit(f"{folder.rstrip('/')}/"), "path"))


class _Archive:
    """A window over an open archive that moves forward."""

    def __init__(self, file, start: int) -> None:
        self.file, self.start, self.data = file, start, bytearray()
        file.seek(start)

    def more(self) -> bool:
        chunk = self.file.read(CHUNK)
        self.data += chunk
        return bool(chunk)

    def skip(self, position: int) -> None:
        del self.data[: position - self.start]
        self.start = position

    def find(self, end: int) -> int | None:
        """The next position of a gzip magic before ``end``."""
        while True:
            at = self.data.find(_MAGIC)
            if at >= 0:
                return self.start + at if self.start + at < end else None
            self.skip(self.start + max(0, len(self.data) - len(_MAGIC) + 1))
            if self.start >= end or not self.more():
                return None

    def member(self) -> tuple[dict[str, str], bytes, int] | None:
        """Fields, block and end of the record whose member begins here; None if there isn't one."""
        unzip, text, used = zlib.decompressobj(31), bytearray(), 0
        while not unzip.eof:
            if used == len(self.data) and not self.more():
                return None
            piece = self.data[used : used + CHUNK]
            try:
                text += unzip.decompress(piece)
            except zlib.error:
                return None
            used += len(piece)
            if not text.startswith(b"WARC/1."[: len(text)]):
                return None
        head, found, rest = bytes(text).partition(b"\r\n\r\n")
        if not found or not head.startswith(b"WARC/1."):
            return None
        fields = dict(line.split(": ", 1) for line in head.decode(errors="replace").split("\r\n")[1:] if ": " in line)
        fields = {name.lower(): value for name, value in fields.items()}
        return fields, rest[: int(fields.get("content-length", 0))], self.start + used - len(unzip.unused_data)


def _row(fields: dict[str, str], block: bytes) -> tuple:
    def number(name: str) -> int | None:
        found = re.fullmatch(_ID.format(r"(-?\d+)"), fields.get(name, ""))
        return int(found[1]) if found else None

    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields.get("warc-type")
    if kind == "response":
        return number("warc-record-id"), fields.get("warc-target-uri"), kind, None, payload, len(payload), digest(payload)
    length = re.search(rb"(?i)\r\ncontent-length: (\d+)", http)
    return (
        number("warc-record-id"), fields.get("warc-target-uri"), kind, number("warc-refers-to"), None,
        int(length[1]) if length else 0, fields.get("warc-payload-digest", "").removeprefix("sha1:"),
    )


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of gzipped archives, given by ``path`` and ``bytes``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null for revisits),
    ``payload_bytes`` and ``payload_digest``, both of the full payload. Each task scans a byte range
    for gzip magic, accepts a position where a member decodes to a record, and owns the records that
    begin in its range, up to their ends. So one large archive is read by many tasks.
    Records that other tools wrote have no page_id. No archives give no rows. Stored payloads that are themselves archives can't be told apart
    from records at the start of a range.
    """
    ranges = archives.where("bytes > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("bytes") - 1, F.lit(RANGE).cast("bigint"))).alias("start")
    )

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"].tolist(), strict=True):
                system, name = _file_system(path)
                rows, held = [], 0
                with system.open_input_file(name) as file:
                    archive = _Archive(file, start)
                    while (at := archive.find(start + RANGE)) is not None:
                        archive.skip(at)
                        if (found := archive.member()) is None:
                            archive.skip(at + 1)
                            continue
                        rows.append(_row(*found[:2]))
                        held += len(found[1])
                        archive.skip(found[2])
                        if held > ARCHIVE // 16:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns)

    columns = [field.split()[0] for field in RECORDS.split(", ")]
    size = archives.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(1, min(size // RANGE + 1, max(size // TASK, archives.sparkSession.sparkContext.defaultParallelism)))
    return ranges.repartition(tasks, "path", "start").mapInPandas(run, RECORDS)
