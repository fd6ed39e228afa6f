"""Web archives packaged as ZIP files, in the WACZ layout: WARC files in ``archive/``, CDXJ indexes in ``indexes/``.

Packages are never extracted. ``read_index`` parses their ZIP directories and indexes into a DataFrame of byte ranges,
which can be filtered as usual, and ``read_records`` reads only those ranges. Tasks open files through Arrow, so
packages must be stored on a local or shared disk, HDFS, S3, GCS or Azure.
"""

import gzip
import hashlib
import json
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.filesystem import get_arrow_fs_and_path, qualified, escape_glob
from candlemill.functions.sql import columns, with_columns
from candlemill.llm import warc_records, zip_directory
from candlemill.llm.tasks import map_groups
from candlemill.llm.zip_directory import ArchiveError
from candlemill.sinks.scratch import materialize

MIN_REVISIT_BYTES = 1000
PACKAGE_BYTES = 256 << 20
READ_BYTES = 1 << 20

_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_ROWS = 256
_READ_ERRORS = (OSError, EOFError, KeyError, TypeError, ValueError, zlib.error)

_INDEX_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_packages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write a WARC record for each row (``page_id``, ``url``, ``html``) and return one row per ``package`` written.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the highest id is written as a
    response record and the others as revisit records. Rows tied for that id are all responses, and null ids sort
    lowest. Null html becomes an empty payload, a null url becomes ``about:blank``, and other columns are ignored.

    The result is also saved as ``manifest`` in ``output_dir``. It omits packages from failed or duplicate task attempts.
    """
    base_uri = qualified(pages.sparkSession, output_dir)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + _BATCH_ROWS]
            for batch in batches
            for i in range(0, len(batch), _BATCH_ROWS)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for first_row in rows:
            package = f"{base_uri}/packages/{uuid.uuid4().hex}.wacz"
            record_count = _write_package(
                package, chain([first_row], rows), date, package_bytes
            )
            yield pa.record_batch({"package": [package], "records": [record_count]})

    manifest = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "package string, records bigint"
    )
    manifest.write.parquet(f"{base_uri}/manifest")
    return pages.sparkSession.read.schema(manifest.schema).parquet(
        escape_glob(f"{base_uri}/manifest")
    )


def read_index(packages: DataFrame) -> DataFrame:
    """Read the ``url``, ``offset`` and ``length`` of every indexed record in each ``package`` (a fully qualified URI).

    An unreadable package or invalid index line produces a row with ``error`` set instead of failing the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for path in batch["package"].to_pylist()
            for entry in _read_index_entries(path)
        )
        return (
            pa.RecordBatch.from_pylist(list(rows), _INDEX_SCHEMA)
            for rows in batched(entries, 16 * _BATCH_ROWS)
        )

    return packages.select("package").mapInArrow(
        read_partition, from_arrow_schema(_INDEX_SCHEMA)
    )


def read_records(index: DataFrame, read_bytes: int = READ_BYTES) -> DataFrame:
    """Read the record for each index row, coalescing reads of records that start in the same ``read_bytes`` range.

    The size and SHA-1 are computed from the ``payload`` and validated against the record's header. A revisit has no
    payload and reports those of the record it ``refers_to``. A corrupt record produces a row with ``error`` set.
    """

    def read_ranges(
        entries: pa.RecordBatch, group_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start, stop in pairwise(group_offsets):
            yield pa.RecordBatch.from_pylist(
                _read_record_range(entries[start:stop].to_pylist()), _RECORD_SCHEMA
            )

    keyed_index = with_columns(
        index.select(*_INDEX_SCHEMA.names),
        stretch=f"xxhash64(package, offset DIV {read_bytes})",
    )
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_groups(
        keyed_index,
        "stretch",
        read_ranges,
        from_arrow_schema(_RECORD_SCHEMA).toDDL(),
        num_partitions,
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each revisit's ``original``. Aggregates digests, not payloads; frequent digests are split as skewed keys."""
    payloads = pages.selectExpr(
        "bigint(page_id)", "string(url)", "binary(coalesce(html, '')) AS payload"
    )
    hashed = with_columns(payloads, digest="sha1(payload)")
    by_digest = hashed.where(f"octet_length(payload) >= {min_revisit_bytes}").groupBy(
        "digest"
    )
    originals = by_digest.agg(
        *columns(original="max(struct(page_id, url))", copies="count(*)")
    ).where("copies > 1")
    joined = hashed.join(materialize(originals.drop("copies")), "digest", "left")
    return with_columns(
        joined, original="if(page_id <=> original.page_id, NULL, original)"
    )


def _write_package(
    package: str, pages: Iterator[dict], date: str, package_bytes: int
) -> int:
    """Write pages until the package is full. The WARC file is stored uncompressed, as records are already gzipped."""
    fs, path = get_arrow_fs_and_path(package)
    fs.create_dir(posixpath.dirname(path))
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    with fs.open_output_stream(path, compression=None) as stream, zipfile.ZipFile(
        stream, "w"
    ) as archive:
        with archive.open(_WARC_MEMBER, "w", force_zip64=True) as member:
            for page in pages:
                uri, record = warc_records.encode_target_uri(page["url"]), _format_page(
                    page, date
                )
                location = {
                    "filename": posixpath.basename(_WARC_MEMBER),
                    "offset": size,
                    "length": len(record),
                }
                index_lines.append(
                    warc_records.format_index_line(uri, date, **location)
                )
                size += member.write(record)
                checksum.update(record)
                if size >= package_bytes:
                    break
        index = "".join(sorted(index_lines)).encode()
        archive.writestr(_INDEX_MEMBER, index, zipfile.ZIP_DEFLATED)
        contents = {
            _WARC_MEMBER: (checksum, size),
            _INDEX_MEMBER: (hashlib.sha256(index), len(index)),
        }
        resources = [
            {
                "name": posixpath.basename(name),
                "path": name,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": length,
            }
            for name, (digest, length) in contents.items()
        ]
        archive.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    return len(index_lines)


def _format_page(page: dict, date: str) -> bytes:
    def make_record_id(row: dict) -> str:
        name = f"{row['url']} {date} {row['page_id']} {page['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": warc_records.encode_target_uri(page["url"]),
        "WARC-Payload-Digest": warc_records.to_labelled_digest(page["digest"]),
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": warc_records.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": warc_records.encode_target_uri(
                original["url"]
            ),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    block = _HTTP_HEADER_TEMPLATE % len(page["payload"]) + (
        b"" if original else page["payload"]
    )
    return warc_records.format_record(fields, block)


def _open_package(package: str | None) -> pa.NativeFile:
    fs, path = get_arrow_fs_and_path(package or "")
    return fs.open_input_file(path)


def _read_index_entries(package: str | None) -> Iterator[dict]:
    try:
        with _open_package(package) as file:
            members = list(zip_directory.iter_members(file))
            warc_ranges = {
                member.name.removeprefix("archive/"): (
                    member.data_offset(file),
                    member.size,
                )
                for member in members
                if member.name.startswith("archive/")
                and member.method == zip_directory.STORED
            }
            indexes = [
                member
                for member in members
                if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
            ]
            if not indexes:
                raise ArchiveError("the package has no index")
            for index in indexes:
                data = (
                    gzip.decompress(index.read(file))
                    if index.name.endswith(".gz")
                    else index.read(file)
                )
                index_lines = (
                    line
                    for line in data.splitlines()
                    if line and not line.startswith(b"!")
                )
                yield from (
                    {"package": package, **_parse_index_entry(line, warc_ranges)}
                    for line in index_lines
                )
    except _READ_ERRORS as error:
        yield {"package": package, "error": repr(error)}


def _parse_index_entry(line: bytes, warc_ranges: dict[str, tuple[int, int]]) -> dict:
    try:
        entry = warc_records.parse_index_line(line)
        if entry["filename"] not in warc_ranges:
            raise ArchiveError(
                f"{entry['filename']} is missing, or is not stored uncompressed"
            )
        (start, size), offset, length = (
            warc_ranges[entry["filename"]],
            int(entry["offset"]),
            int(entry["length"]),
        )
        if not 0 <= offset < offset + length <= size:
            raise ArchiveError(
                f"the range at {offset} lies outside {entry['filename']}"
            )
        return {"offset": start + offset, "length": length, "url": str(entry["url"])}
    except _READ_ERRORS as error:
        return {"error": repr(error)}


def _read_record_range(entries: list[dict]) -> list[dict]:
    """Fetch records in one range read. Error entries have no offset, so they form their own group and pass through."""
    if entries[0]["offset"] is None:
        return entries
    start = min(row["offset"] for row in entries)
    stop = max(row["offset"] + row["length"] for row in entries)
    try:
        with _open_package(entries[0]["package"]) as file:
            data = file.read_at(stop - start, start)
    except _READ_ERRORS as error:
        return [{**row, "error": repr(error)} for row in entries]
    return [
        {
            **row,
            **_record_to_row(
                data[row["offset"] - start : row["offset"] - start + row["length"]]
            ),
        }
        for row in entries
    ]


def _record_to_row(data: bytes) -> dict:
    try:
        fields, block = warc_records.parse_record(data)
        is_http = fields.get("content-type", "").startswith("application/http")
        headers, payload = warc_records.parse_http(block) if is_http else ({}, block)
        declared_digest = warc_records.to_hex_digest(fields.get("warc-payload-digest"))
        if fields["warc-type"] == "revisit":
            content = {
                "payload_bytes": _parse_bigint(headers.get("content-length")),
                "payload_digest": declared_digest,
            }
        else:
            digest = hashlib.sha1(payload).hexdigest()
            mismatch = (
                None
                if declared_digest in (None, digest)
                else "the payload does not match its digest"
            )
            content = {
                "payload_bytes": len(payload),
                "payload_digest": digest,
                "payload": payload,
                "error": mismatch,
            }
    except _READ_ERRORS as error:
        return {"error": repr(error)}
    return content | {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "date": fields.get("warc-date"),
        "page_id": _parse_bigint(fields.get("warc-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _parse_bigint(fields.get("warc-refers-to-page-id")),
    }


def _parse_bigint(text: str | None) -> int | None:
    is_integer = (
        text is not None and text.removeprefix("-").isdecimal() and len(text) <= 20
    )
    return int(text) if is_integer and -(1 << 63) <= int(text) < 1 << 63 else None
