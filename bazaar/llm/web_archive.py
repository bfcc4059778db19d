"""Web pages in WARC records inside ZIP packages, written and read by many tasks.

A package holds two stored members: the records, each gzipped on its own, and an index with
their places. The reader never unpacks it. It finds the central directory from the end of the
file, in the 64-bit form if there is one, locates the stored members, reads the index and then
exactly the bytes of each record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import ship_by_value, work_dir

ship_by_value(__name__)

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.txt"
LEAST_REVISIT = 100
"""Bytes from which an equal payload is stored once and then only referred to."""
PAGE = "urn:page:"
RESULT = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":" in path.split("/")[0] else f"file://{os.path.abspath(path)}")


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> bytes:
    """One gzipped WARC record. A revisit keeps the HTTP headers, with the payload's length, and its digest."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{PAGE}{'' if page_id is None else page_id}>"),
               ("WARC-Target-URI", " ".join((url or "").split())), ("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}")]
    if refers_to is not None:
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", f"<{PAGE}{refers_to}>")]
    block = http + (payload if refers_to is None else b"")
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0)


def headers_of(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode().split("\r\n")[1:] if line)
    return {name.lower(): value.strip() for name, _, value in pairs}


def parsed(data: bytes) -> dict:
    """What a record says of its page, the payload's size and digest counted from its bytes if it has them."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    warc = headers_of(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    page = lambda name: int(number) if (number := warc.get(name, "").strip("<>").removeprefix(PAGE)) else None
    whole = warc["warc-type"] == "response"
    return {"page_id": page("warc-record-id"), "record_type": warc["warc-type"], "refers_to": page("warc-refers-to"),
            "payload_bytes": len(payload) if whole else int(headers_of(http)["content-length"]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if whole else warc["warc-payload-digest"].removeprefix("sha256:")}


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and size of the content of every stored member of a ZIP file."""
    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of central directory: this is not a whole ZIP file")
    entries, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        at, = struct.unpack("<Q", tail[end - 12:end - 4])
        entries, length, start = struct.unpack("<QQQ", file.read_at(56, at)[32:56])
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(entries):
        method, stored, whole, name, extra, comment, offset = struct.unpack("<10xH8xIIHHH8xI", directory[at:at + 46])
        fields = directory[at + 46 + name:at + 46 + name + extra]
        while len(fields) >= 4:
            kind, n = struct.unpack("<HH", fields[:4])
            if kind == 1:  # 64-bit values stand here in this order, each only if its short field is full
                wide = iter(struct.unpack(f"<{n // 8}Q", fields[4:4 + n // 8 * 8]))
                whole, stored, offset = (next(wide) if v == 0xFFFFFFFF else v for v in (whole, stored, offset))
            fields = fields[4 + n:]
        if method == 0:
            name_length, extra_length = struct.unpack("<HH", file.read_at(4, offset + 26))
            found[directory[at + 46:at + 46 + name].decode()] = (offset + 30 + name_length + extra_length, stored)
        at += 46 + name + extra + comment
    return found


def places(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Absolute offset and length of each record of a package, from its index."""
    found = members(file)
    offset, size = found[INDEX]
    for line in io.BytesIO(file.read_at(size, offset)):
        at, length = map(int, line.split())
        yield found[RECORDS][0] + at, length


def revisits(pages: DataFrame) -> DataFrame:
    """url, html and page_id of each row, and as refers_to the page that already holds an equal payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    known = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha2(payload, 256).alias("digest"))
    large = known.where(F.octet_length(F.coalesce("html", F.lit(""))) >= LEAST_REVISIT)
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return known.join(first, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, manifest: str) -> DataFrame:
    """Write one package per task to a folder shared by all executors; returns the stored list of those
    that count (`path`). A task that runs again writes a new file, and only one of them is listed."""

    def write(batches):
        system, inside = opened(folder)
        system.create_dir(inside)
        name, index, at = f"{uuid.uuid4().hex}.zip", [], 0
        with system.open_output_stream(f"{inside}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                for batch in batches:
                    for page in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                        data = record(*(value.as_py() for value in page))
                        records.write(data)
                        index.append(f"{at} {len(data)}\n")
                        at += len(data)
            package.writestr(INDEX, "".join(index))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    revisits(pages).mapInArrow(write, "path string").write.parquet(manifest)
    return pages.sparkSession.read.parquet(manifest)


def read_archives(paths: DataFrame) -> DataFrame:
    """One row per record of the packages listed in `path`."""

    def read(batches):
        kinds = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                           ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for path in batch["path"]:
                system, inside = opened(path.as_py())
                with system.open_input_file(inside) as file:
                    rows = []
                    for at, length in places(file):
                        rows.append(parsed(file.read_at(length, at)))
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    return paths.mapInArrow(read, RESULT)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then read the packages back."""
    folder = work_dir(spark, "web_archive")
    return read_archives(write_archives(spark.read.parquet(f"{root}/pages.parquet"), f"{folder}/packages", f"{folder}/manifest"))
