"""Tests for ZIP-packaged web archives: directory parsing, round trips and third-party packages."""

import gzip
import hashlib
import io
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from candlemill.llm import warc_records
from candlemill.llm.web_archive import read_index, read_records, write_packages
from candlemill.llm.zip_directory import ArchiveError, iter_members
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.prose import with_clashing_columns

CAPTURED_AT = datetime(2025, 6, 1, tzinfo=UTC)


def make_pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(
            2
        )
    )


@pytest.mark.parametrize("zip64_from", [1 << 31, 0, 40])
def test_reads_members_from_zip_and_zip64_directories(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {"empty": b"", "dir/größe.txt": b"PK\x05\x06" * 50, "last": b"tiny"}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = (
            b"a comment that holds PK\x05\x06 and then goes on for a while longer"
        )
        for compression, (name, content) in zip(
            [0, 8, 0], contents.items(), strict=True
        ):
            archive.writestr(name, content, compression)
    reader = pa.BufferReader(buffer.getvalue())
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_from < 1 << 31)
    assert {
        member.name: member.read(reader) for member in iter_members(reader)
    } == contents


@pytest.mark.parametrize("content", [b"", b"PK\x05\x06", b"not a zip file" * 10])
def test_invalid_zip_raises_archive_error(content):
    with pytest.raises(ArchiveError):
        list(iter_members(pa.BufferReader(content)))


def test_pages_round_trip_as_response_and_revisit_records(
    spark, like_a_cluster, tmp_path, prose
):
    large_html = "é" * 500
    small_html = "x" * 999
    tied_html = prose.text(300)
    cases = [
        ((1, "http://a.example/1", large_html), 9),
        ((9, "http://a.example/line\r\nWARC-Type: revisit", large_html), None),
        ((None, "http://a.example/no id", large_html), 9),
        ((2, None, small_html), None),
        ((3, "", small_html), None),
        ((4, "http://b.example/ü", None), None),
        ((5, "http://b.example/5", "\r\n\r\nWARC/1.1\r\n" + prose.text(200_000)), None),
        *[((7, "http://b.example/7", tied_html), None)] * 2,
        ((6, "http://b.example/6", tied_html), 7),
    ]
    packages_df = write_packages(
        make_pages(spark, [row for row, _ in cases]),
        str(tmp_path),
        CAPTURED_AT,
        package_bytes=1000,
    )
    records_df = read_records(read_index(packages_df), read_bytes=700)

    def build_expected_row(row, original_id):
        payload = (row[2] or "").encode()
        record_fields = (
            ("revisit", original_id, None)
            if original_id
            else ("response", None, payload)
        )
        return (
            row[0],
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *record_fields,
            None,
        )

    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
        "error",
    )
    assert collect_sorted_rows(records_df, *columns) == sort_rows(
        build_expected_row(*case) for case in cases
    )
    record_ids, referenced_ids = zip(
        *collect_sorted_rows(records_df, "record_id", "refers_to_record"), strict=True
    )
    assert set(referenced_ids) - {None} < set(record_ids)
    files = list((tmp_path / "packages").iterdir())
    assert len(files) == packages_df.count() > 2 and all(
        zipfile.ZipFile(path).testzip() is None for path in files
    )


def test_reads_only_requested_byte_ranges_and_reports_corruption(
    spark, tmp_path, prose
):
    rows = [
        (page_id, f"http://a.example/{page_id}", prose.text(300))
        for page_id in range(3)
    ]
    index_df = read_index(
        write_packages(make_pages(spark, rows).coalesce(1), str(tmp_path), CAPTURED_AT)
    )
    ((offset, length),) = collect_sorted_rows(
        index_df.filter("url LIKE '%/1'"), "offset", "length"
    )
    with next((tmp_path / "packages").iterdir()).open("r+b") as package:
        # Deliberately corrupt this record.
        package.seek(offset + 20)
        package.write(bytes(length - 20))
    assert collect_sorted_rows(
        read_records(index_df.filter("url LIKE '%/2'")), "payload"
    ) == [(rows[2][2].encode(),)]
    assert collect_sorted_rows(
        read_records(index_df).filter("error IS NOT NULL"), "url"
    ) == [("http://a.example/1",)]


def test_reads_third_party_packages_and_reports_unreadable_ones(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhe\r\n3;x\r\nllo\r\n0\r\n\r\n"
    header = "WARC/1.0\r\nwarc-type: response\r\nContent-Type:\r\n application/http\r\n"
    record = (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )
    index_line = warc_records.format_index_line(
        "http://c.example/",
        "2020",
        filename="x.warc",
        offset="0",
        length=str(len(record)),
    )
    for name, compression in [
        ("good", zipfile.ZIP_STORED),
        ("deflated", zipfile.ZIP_DEFLATED),
    ]:
        with zipfile.ZipFile(tmp_path / name, "w") as archive:
            archive.writestr(
                "indexes/index.cdx.gz",
                gzip.compress(f"!meta 0 {{}}\n{index_line}".encode()),
            )
            archive.writestr("archive/x.warc", record, compression)
    (tmp_path / "cut").write_bytes((tmp_path / "good").read_bytes()[:-30])
    paths = [
        (f"file:{tmp_path}/{name}",) for name in ("good", "deflated", "cut", "absent")
    ]
    records_df = read_records(
        read_index(spark.createDataFrame([*paths, (None,)], "package string"))
    )
    assert collect_sorted_rows(records_df.selectExpr("payload", "error IS NULL")) == [
        (b"hello", True),
        *[(None, False)] * 4,
    ]


def test_empty_input_produces_no_packages(spark, tmp_path):
    assert read_records(
        read_index(write_packages(make_pages(spark, []), str(tmp_path), CAPTURED_AT))
    ).isEmpty()
