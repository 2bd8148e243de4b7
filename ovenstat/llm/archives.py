"""Web pages as WARC records in ZIP packages, read back in place.

A package holds two members stored without compression: the records, each
gzip-compressed by itself, and an index of their offsets and lengths. A reader
finds both through the ZIP directories (ZIP64 ones included) and then reads
just the byte ranges it needs; nothing is extracted.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenstat.llm.tables import read_table, shared_dir, stored

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.tsv"
MIN_REVISIT_BYTES = 1000
# Written into every record; pages carry no fetch time of their own.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

END, END64, LOCATOR64, ENTRY = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02"


def record_bytes(row_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One gzip-compressed WARC record; a revisit keeps the HTTP headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{quote(row_id, safe='')}>",
        f"WARC-Date: {UNKNOWN_DATE}",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [
            f"WARC-Refers-To: <urn:page:{quote(refers_to, safe='')}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and body of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    warc = headers(head)
    http, _, body = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, headers(http), body


def headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Name -> (offset, length) of each stored member, from the central directory at the end of a ZIP file."""
    tail_at = max(0, size - 65_557)  # the end record and the longest possible comment
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("no ZIP directory")
    count, length, start = struct.unpack("<HLL", tail[end + 10 : end + 20])
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        if tail[end - 20 : end - 16] != LOCATOR64:
            raise ValueError("no ZIP64 locator")
        file.seek(struct.unpack("<Q", tail[end - 12 : end - 4])[0])
        record = file.read(56)
        if record[:4] != END64:
            raise ValueError("no ZIP64 directory")
        count, length, start = struct.unpack("<QQQ", record[32:56])
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    for _ in range(count):
        if directory[at : at + 4] != ENTRY:
            raise ValueError("damaged ZIP directory")
        method, = struct.unpack("<H", directory[at + 10 : at + 12])
        packed, full = struct.unpack("<LL", directory[at + 20 : at + 28])
        name_len, extra_len, comment_len = struct.unpack("<HHH", directory[at + 28 : at + 34])
        offset, = struct.unpack("<L", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + name_len].decode()
        extra = directory[at + 46 + name_len : at + 46 + name_len + extra_len]
        _, packed, offset = zip64_values(extra, full, packed, offset)
        at += 46 + name_len + extra_len + comment_len
        if method == zipfile.ZIP_STORED:
            file.seek(offset + 26)
            found[name] = (offset + 30 + sum(struct.unpack("<HH", file.read(4))), packed)
    return found


def zip64_values(extra: bytes, *values: int) -> list[int]:
    """Replace each value that is all ones by the next 64-bit one of the ZIP64 extra field."""
    at, wide = 0, b""
    while at + 4 <= len(extra):
        kind, length = struct.unpack("<HH", extra[at : at + 4])
        if kind == 1:
            wide = extra[at + 4 : at + 4 + length]
        at += 4 + length
    out = []
    for value in values:
        if value == 0xFFFFFFFF:
            value, wide = struct.unpack("<Q", wide[:8])[0], wide[8:]
        out.append(value)
    return out


def mark_revisits(pages: DataFrame, page_id: str, payload: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``: the largest id with an equal payload of at least ``min_bytes``, where that is another row's.

    Rows that share that largest id are all kept as responses.
    """
    content = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    keyed = pages.withColumn("payload_key", F.when(F.length(content) >= min_bytes, F.sha1(content)))
    kept = (
        keyed.where("payload_key is not null")
        .groupBy("payload_key")
        .agg(F.max(page_id).alias("kept_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return (
        keyed.join(kept, "payload_key", "left")
        .withColumn("refers_to", F.when(~F.col("kept_id").eqNullSafe(F.col(page_id)), F.col("kept_id")))
        .drop("payload_key", "kept_id")
    )


def write_packages(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write one package per partition and return their paths.

    ``pages`` needs a ``refers_to`` column. Each attempt of a task writes a file
    of its own and only those of successful attempts are returned.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        path, index, offset = f"{root}/{uuid.uuid4().hex}.zip", [], 0
        with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                for batch in batches:
                    for row in batch.itertuples(index=False):
                        data = record_bytes(row.id or "", row.url, (row.payload or "").encode("utf-8", "replace"), row.refers_to)
                        member.write(data)
                        index.append(f"{offset}\t{len(data)}\n")
                        offset += len(data)
            package.writestr(INDEX, "".join(index))
        yield pd.DataFrame({"path": [path], "records": [len(index)]})

    rows = pages.select(
        F.col(page_id).cast("string").alias("id"), F.col(url).alias("url"), F.col(payload).alias("payload"),
        F.col("refers_to").cast("string").alias("refers_to"),
    )
    return stored(rows.mapInPandas(write, "path string, records long"))


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """Every record of the packages: id, url, type, refers_to, payload (null for a revisit), its full size and digest."""
    columns = ["id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
    urn = re.compile(r"<urn:page:(.*)>")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from urllib.parse import unquote

        store, _ = fs.FileSystem.from_uri(folder)
        row_id = lambda value: unquote(urn.fullmatch(value)[1]) or None
        for batch in batches:
            for path in batch["path"]:
                with store.open_input_file(path) as file:
                    found = members(file, file.size())
                    start, length = found[INDEX]
                    file.seek(start)
                    ranges = [tuple(map(int, line.split(b"\t"))) for line in file.read(length).splitlines()]
                    start, _ = found[RECORDS]
                    for at in range(0, len(ranges), 256):
                        rows = []
                        for offset, size in ranges[at : at + 256]:
                            file.seek(start + offset)
                            warc, http, body = parse_record(file.read(size))
                            full = warc["warc-type"] == "response"
                            rows.append((
                                row_id(warc["warc-record-id"]),
                                unquote(warc["warc-target-uri"]) if "warc-target-uri" in warc else None,
                                warc["warc-type"],
                                None if full else row_id(warc["warc-refers-to"]),
                                body if full else None,
                                len(body) if full else int(http["content-length"]),
                                hashlib.sha1(body).hexdigest() if full else warc["warc-payload-digest"].removeprefix("sha1:"),
                            ))
                        yield pd.DataFrame(rows, columns=columns)

    tasks = max(1, packages.count())
    return packages.repartition(tasks, "path").mapInPandas(
        read,
        "id string, url string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with repeated payloads as revisits, and report each record as read back.

    A null page is an empty payload; an empty table makes no records.
    """
    folder = shared_dir(spark)
    if ":" not in folder:
        # A path without a scheme lies in Spark's default file system, for Python workers as well.
        folder = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///").rstrip("/") + folder
        folder = folder.replace("file:/", "file:///", 1) if re.match("file:/[^/]", folder) else folder
    pages = mark_revisits(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), "page_id", "html")
    records = read_packages(write_packages(pages, folder), folder)
    return records.select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
