"""WARC archives of web pages: written as one gzip member per record, and read back in splits.

A payload that occurs more than once is stored once; the other pages get revisit
records that refer to it. Because every record is a gzip member of its own, a
reader can start anywhere: it looks for the next member that begins like a
record, and owns the records that start inside its byte range.
"""

from __future__ import annotations

import datetime as dt
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlake.session import scratch_folder
from ledgerlake.sources.tables import bounded_broadcast, store

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
UNPACKED_BYTES = 1 << 14  # at a time, so that little of the next records is copied along
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def warc_record(page: dict, date: str) -> bytes:
    """One record as a gzip member; the block of a revisit is the HTTP header alone."""
    payload = page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n"
    block = http.encode() + (payload or b"")
    revisit = page["refers_to"] is not None
    header = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{RECORD_ID}{page['page_id']}>",
              "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if page["url"]:
        header["WARC-Target-URI"] = quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]")
    if revisit:
        header |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{RECORD_ID}{page['refers_to']}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(record: bytes) -> dict:
    """The fields of an unpacked record of any type, None where it lacks one."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    headers = [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines)]
    header = {name.lower(): value for name, value in headers}
    length = int(header["content-length"])
    if rest[length:].strip():
        raise ValueError("a gzip member holds more than one record")
    http, payload = b"", rest[:length]
    if header.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    size = len(payload)
    if header.get("warc-type") == "revisit":
        stated = re.search(rb"(?im)^content-length:[ \t]*(\d+)", http)
        payload, size = None, int(stated[1]) if stated else None
    return {"record_id": header.get("warc-record-id"), "record_type": header.get("warc-type"),
            "url": header.get("warc-target-uri"), "payload": payload, "payload_bytes": size,
            "payload_digest": header.get("warc-payload-digest"), "refers_to": header.get("warc-refers-to"),
            "headers": [{"name": name, "value": value} for name, value in headers]}


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 100, date: dt.datetime | None = None) -> DataFrame:
    """Write a record per page into archives below ``folder``; returns ``path`` and ``size`` of each archive.

    Of pages with the same html of at least ``min_revisit_bytes`` bytes, the one
    with the smallest ``page_id`` holds the payload and the others revisit it. A
    null html is empty. ``folder`` must be one that all executors share. Each
    attempt of a task writes a file of its own, and only files of finished tasks
    are returned. Pages need a ``page_id``; columns but ``url`` and ``html`` are
    not read.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    pages = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long"), "url", html.alias("html"), F.octet_length(html).cast("long").alias("payload_bytes"),
        F.sha2(html, 256).alias("payload_digest"))
    first = store(pages.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest").agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")).where(F.col("first") != F.col("last")).drop("last"),
        "page-payloads")
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    records = pages.join(bounded_broadcast(first, 100_000), "payload_digest", "left").select(
        "page_id", "url", "payload_bytes", "payload_digest", refers_to.alias("refers_to"),
        F.when(refers_to.isNull(), F.col("html").cast("binary")).alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        path = f"{folder}/pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        system, place = fs.FileSystem.from_uri(path)
        size = 0
        with system.open_output_stream(place, compression=None) as archive:
            for batch in batches:
                for first_row in range(0, batch.num_rows, 256):
                    for page in batch.slice(first_row, 256).to_pylist():
                        size += archive.write(warc_record(page, stamp))
        yield pa.RecordBatch.from_pydict({"path": [path], "size": [size]})

    return store(records.mapInArrow(write, "path string, size long"), "page-archives")


def _records_from(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The unpacked records whose gzip member starts in ``start`` to ``end``."""
    buffer, at, offset = b"", 0, start  # the buffer begins at this offset of the file
    source.seek(start)
    while offset + at < end:
        # Between records this finds the next one at once; at the start of a split it passes over the rest of a record.
        found = buffer.find(MAGIC, at)
        if found < 0:
            at = max(at, len(buffer) - 2)
            more = source.read(READ_BYTES)
            if not more:
                return
            buffer, at, offset = buffer[at:] + more, 0, offset + at
            continue
        at = found
        if offset + at >= end:
            return
        member, parts, head, used, valid = zlib.decompressobj(31), [], b"", at, True
        while valid and not member.eof:
            if used == len(buffer):
                buffer += source.read(READ_BYTES)
            data = buffer[used:used + UNPACKED_BYTES]
            try:
                parts.append(member.decompress(data))
            except zlib.error:
                valid = False
                break
            used += len(data)
            head = (head + parts[-1][:5])[:5]
            valid = bool(data) and b"WARC/".startswith(head)
        if valid:
            yield b"".join(parts)
            at = used - len(member.unused_data)
        else:
            at += 1


def read_archives(archives: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """One row per record of the archives (``path``, ``size``), which are read in splits of ``split_bytes``.

    Records may be of any type and origin, each a gzip member of its own. Columns:
    ``record_id``, ``record_type``, ``url``, ``payload`` (what follows the HTTP
    header, or the whole block where there is none; null for a revisit),
    ``payload_bytes`` and ``payload_digest`` of the full payload, ``refers_to``,
    the record that a revisit refers to, and all ``headers``. Header values are as
    they stand in the record, and null where it lacks them.
    """
    splits = archives.where("size > 0").select("path", "size", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    splits = splits.repartition(max(1, splits.count()), "path", "start")
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("refers_to", pa.string()),
                        ("headers", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                system, place = fs.FileSystem.from_uri(split["path"])
                rows, held = [], 0
                with system.open_input_file(place) as source:
                    for record in _records_from(source, split["start"], min(split["start"] + split_bytes, split["size"])):
                        rows.append(parse_record(record))
                        held += len(record)
                        if held > 8 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return splits.mapInArrow(read, "record_id string, record_type string, url string, payload binary, payload_bytes long, "
                                   "payload_digest string, refers_to string, headers array<struct<name: string, value: string>>")


def page_records(records: DataFrame) -> DataFrame:
    """The records that ``write_archives`` made, by ``page_id``; ``refers_to`` is a page too and the digest plain SHA-256."""
    def page(column: str) -> Column:
        return F.regexp_extract(column, f"^<{RECORD_ID}(-?[0-9]+)>$", 1)

    return records.where(page("record_id") != "").select(
        page("record_id").cast("long").alias("page_id"), "url", "record_type", "payload", "payload_bytes",
        F.regexp_replace("payload_digest", "^sha256:", "").alias("payload_digest"),
        F.when(page("refers_to") != "", page("refers_to")).cast("long").alias("refers_to"))


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives below the shared checkpoint folder."""
    return scratch_folder(pages.sparkSession, "warc")
