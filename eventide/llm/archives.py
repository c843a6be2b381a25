"""WARC archives: write one record per page, and read damaged files back.

Records are gzip members in part files written by Spark, so archives can lie
in any storage Spark writes to. The reader checks each record; after a
failed check it looks for the next valid member or version line, goes on
from there, and reports the bytes it had to skip.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_folder
from eventide.tables import read_table

MAGIC = b"\x1f\x8b\x08"
#: An empty gzip member, which readers skip: it takes the place of line ends.
SEPARATOR = gzip.compress(b"", mtime=0)
RECORDS_PER_FILE = 2_000
#: A task converts so many pages, or payload bytes, at a time.
ROWS_AT_ONCE = 100
BYTES_AT_ONCE = 2_000_000
DATE = "2026-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit without it."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {DATE}",
             f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%')}",
             f"WARC-Payload-Digest: sha1:{_digest(payload)}", f"WARC-Block-Digest: sha1:{_digest(block)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines[2:2] = [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   body_col: str = "html", min_bytes: int = 0) -> None:
    """Write one record per page into gzip archives under ``folder``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest id is written whole and the others refer to it. A NULL body
    is an empty payload. Rows that share an id are separate records, each with
    its own body. Rows with a NULL id are written whole and read back with a NULL id.
    """
    body = F.coalesce(F.col(body_col), F.lit(""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), body.alias("body")).withColumn(
        "sha", F.sha1(F.col("body").cast("binary")))
    keys = pages.select("id", "sha", F.octet_length("body").alias("n"))
    # One row per distinct payload and then per repeated page: ids only, no bodies.
    first = keys.where(F.col("n") >= min_bytes).groupBy("sha").agg(F.min("id").alias("first"),
                                                                  F.count("*").alias("copies"))
    repeats = (keys.join(first.where("copies > 1"), "sha").where("id > first")
               .select("id", "sha", F.col("first").alias("refers_to")).distinct())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                columns = (c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns)
                yield pa.RecordBatch.from_arrays([pa.array(
                    [gzip.compress(warc_record(i, u, b.encode(), r), 3, mtime=0)
                     for i, u, b, r in zip(*columns)], pa.binary())], names=["member"])

    (pages.join(repeats, ["id", "sha"], "left").select("id", "url", "body", "refers_to")
     .mapInArrow(write, "member binary").select(F.col("member").cast("string").alias("value"))
     .write.option("lineSep", SEPARATOR.decode("latin-1")).option("encoding", "ISO-8859-1")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def _member(data: memoryview, at: int) -> tuple[bytes, int] | None:
    """The content and end of the gzip member at ``at``, or None if it is damaged."""
    unpack, parts = zlib.decompressobj(31), []
    try:
        while not unpack.eof:
            if at >= len(data):
                return None
            piece = data[at:at + 65_536]
            parts.append(unpack.decompress(piece))
            at += len(piece)
    except zlib.error:
        return None
    return b"".join(parts), at - len(unpack.unused_data)


def _plain_record(data: bytes, at: int) -> tuple[dict, bytes, int] | None:
    """Headers, block and end of the record at ``at``, or None if a check fails."""
    if not re.compile(rb"WARC/\d\.\d\r\n").match(data, at):
        return None
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        return None
    headers = {k.strip().lower(): v.strip() for k, _, v in
               (line.partition(":") for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:])}
    if not headers.get("content-length", "").isdigit():
        return None
    start, size = end + 4, int(headers["content-length"])
    block = data[start:start + size]
    if len(block) != size or data[start + size:start + size + 4] != b"\r\n\r\n":
        return None
    if "warc-block-digest" in headers and headers["warc-block-digest"] != f"sha1:{_digest(block)}":
        return None
    return headers, block, start + size + 4


def _plain_records(data: bytes) -> Iterator[tuple[dict | None, bytes, int, int]]:
    at = 0
    while at < len(data):
        record = _plain_record(data, at)
        if record:
            yield record[0], record[1], at, record[2]
            at = record[2]
            continue
        start, at = at, at + 1
        while (at := data.find(b"WARC/", at)) >= 0 and not _plain_record(data, at):
            at += 1
        at = at if at >= 0 else len(data)
        yield None, b"", start, at


def salvage(data: bytes) -> Iterator[tuple[dict | None, bytes, int, int]]:
    """Records of an archive in order: headers, block, start and end byte.

    Takes gzip members, plain records or both. Headers are None for a gap:
    bytes that belong to no valid record. Gaps inside a damaged member's
    content are reported at the place of the member.
    """
    view, at = memoryview(data), 0
    while at < len(data):
        if data[at:at + 3] == MAGIC and (member := _member(view, at)):
            for headers, block, _, _ in _plain_records(member[0]):
                yield headers, block, at, member[1]
            at = member[1]
        elif record := _plain_record(data, at):
            yield record[0], record[1], at, record[2]
            at = record[2]
        else:
            start, at = at, at + 1
            while at < len(data):
                places = [p for p in (data.find(MAGIC, at), data.find(b"WARC/", at)) if p >= 0]
                at = min(places, default=len(data))
                if at == len(data) or _member(view, at) or _plain_record(data, at):
                    break
                at += 1
            yield None, b"", start, at


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record and every gap of the archives under ``folder``.

    Returns ``file``, ``start``, ``end`` (byte range), ``record_type``
    (``gap`` for skipped bytes), ``record_id``, ``refers_to``, ``url``,
    ``payload_digest``, ``payload_bytes`` (both of the full payload) and
    ``payload`` (NULL for revisits and gaps). A file is read by one task.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, held = [], 0
                for headers, block, start, end in salvage(content.as_py()):
                    if headers is None:
                        rows.append((path, start, end, "gap", None, None, None, None, None, None))
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
                    revisit = headers.get("warc-type") == "revisit"
                    rows.append((path, start, end, headers.get("warc-type"), headers.get("warc-record-id"),
                                 headers.get("warc-refers-to"), headers.get("warc-target-uri"),
                                 headers.get("warc-payload-digest", "").removeprefix("sha1:"),
                                 int(size[1]) if size else len(payload), None if revisit else payload))
                    held += len(payload)
                    if len(rows) >= 1_000 or held >= BYTES_AT_ONCE:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["file", "start", "end", "record_type", "record_id", "refers_to", "url", "payload_digest",
             "payload_bytes", "payload"]
    types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
            .select("path", "content").mapInArrow(
                read, "file string, start long, end long, record_type string, record_id string, refers_to string, "
                      "url string, payload_digest string, payload_bytes long, payload binary"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list what they hold."""
    folder = run_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    page = lambda c: F.regexp_extract(c, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    return read_archives(spark, folder).where("record_type <> 'gap'").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
