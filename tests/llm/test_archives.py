"""Archives are read back exactly as written, and their directories as the ZIP format has them."""

from __future__ import annotations

import hashlib
import io
import struct
import zipfile

from ovenstat.llm import archives as a


def test_round_trip_with_revisits(spark, tmp_path):
    long = "é" * 600
    rows = [
        (1, "http://a.example/ü?q=1 2", long), (9, "http://b.example", long), (4, None, long),
        (2, "x", "short"), (3, "x", "short"), (5, "x", None), (6, "x", ""), (7, "x", "<p>\r\n\r\n</p>" * 5000), (7, "x", "<p>\r\n\r\n</p>" * 5000),
    ]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted(map(tuple, a.archived_pages(spark, str(tmp_path)).collect()), key=str)
    expected = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        revisit = page_id in (1, 4)
        expected.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 9 if revisit else None))
    assert got == sorted(expected, key=str)


def test_records_keep_payload_and_url(spark, tmp_path):
    pages = spark.createDataFrame([(None, "http://a.example/ü", "text\x00é"), (3, None, "b")], "page_id long, url string, html string")
    marked = a.mark_revisits(pages, "page_id", "html")
    folder = f"file://{tmp_path}/packages"
    rows = {r.id: r for r in a.read_packages(a.write_packages(marked, folder), folder).collect()}
    assert bytes(rows[None].payload).decode() == "text\x00é"
    assert rows[None].url == "http://a.example/ü"
    assert rows["3"].url is None


def test_members_match_the_standard_reader():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        package.comment = b"a comment PK"
        with package.open("big", "w", force_zip64=True) as member:
            member.write(b"0123456789")
        package.writestr("packed", b"x" * 100, zipfile.ZIP_DEFLATED)
        package.writestr("é/small", b"abc")
    found = a.members(data, len(data.getvalue()))
    assert {name: data.getvalue()[at : at + n] for name, (at, n) in found.items()} == {"big": b"0123456789", "é/small": b"abc"}


def test_zip64_directory():
    """A directory whose counts and offsets only fit in the 64-bit records."""
    local = b"PK\x03\x04" + bytes(22) + struct.pack("<HH", 1, 0) + b"n" + b"hello"
    extra = struct.pack("<HHQQQ", 1, 24, 5, 5, 0)
    entry = a.ENTRY + bytes(16) + struct.pack("<LLHHH", 0xFFFFFFFF, 0xFFFFFFFF, 1, len(extra), 0) + bytes(8) + struct.pack("<L", 0xFFFFFFFF) + b"n" + extra
    end64 = a.END64 + struct.pack("<QHHLLQQQQ", 44, 45, 45, 0, 0, 1, 1, len(entry), len(local))
    locator = a.LOCATOR64 + struct.pack("<LQL", 0, len(local) + len(entry), 1)
    end = a.END + struct.pack("<HHHHLLH", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    data = local + entry + end64 + locator + end
    at, length = a.members(io.BytesIO(data), len(data))["n"]
    assert data[at : at + length] == b"hello"


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert a.archived_pages(spark, str(tmp_path)).count() == 0
