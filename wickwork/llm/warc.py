"""Write web pages as WARC records in WACZ-style ZIP packages, and read them without extraction.

A package stores its WARC files as uncompressed ZIP members, with each record gzipped individually,
alongside a CDXJ offset index. The ZIP central directory and the index are enough to locate every
record. The index is exposed as a DataFrame: filter it to fetch only the matching byte ranges.

Tasks open packages through Arrow's file systems: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from operator import itemgetter
from posixpath import basename
from urllib.parse import quote

import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from wickwork.llm import zips
from wickwork.llm.frames import (
    Batches,
    Columns,
    map_batches,
    explode_salts,
    salt,
    collect_salt_mask,
    slice_batches,
    stored,
    sanitize_text,
)

_INDEX_SCHEMA = "package string, offset long, length long, url string, timestamp string, mime string"
_RECORDS_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long,"
    " url string, record_id string, refers_to_record string, payload binary"
)

_RECORD_FILE = "archive/data.warc.gz"
_INDEX_FILE = "indexes/index.cdx"
_INDEX_NAME = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HEADER_TERMINATOR = b"\r\n\r\n"

# Adjacent records are assigned to the same task and fetched in one range request, up to this size.
_MAX_REQUEST_BYTES = 1 << 20


def mark_revisits(pages_df: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``original`` to (page_id, url, html) rows: the page whose payload they duplicate, or null.

    Among identical payloads of at least ``least_bytes``, the smallest ID is the original (nulls
    last). Rows that tie for that ID are all originals. Null HTML is treated as an empty payload.
    """
    html = sanitize_text("html")
    page_id = col("page_id").cast("long")
    hashed_df = pages_df.select(
        page_id.alias("page_id"),
        coalesce("url", lit("")).alias("url"),
        html.alias("html"),
        sha2(html, 256).alias("content"),
        salt(page_id),
    )
    page = struct(isnull("page_id").alias("has_no_id"), "page_id", "url")
    originals_df = hashed_df.groupBy("content").agg(
        F.min(page).alias("original"), collect_salt_mask()
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    is_revisit &= octet_length("html") >= least_bytes
    hashed_df = hashed_df.join(explode_salts(originals_df), ["content", "salt"]).drop(
        "salt"
    )
    original = col("original").dropFields("has_no_id")
    return hashed_df.withColumn("original", when(is_revisit, original))


def write_packages(
    pages_df: DataFrame,
    output_dir: str,
    least_bytes: int = 0,
    package_bytes: int = 256 << 20,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per row to new packages in ``output_dir`` and return their ``package`` paths.

    See ``mark_revisits`` for which records are responses. Extra columns are ignored, and empty
    input produces no packages. Each package is moved to its final path only once complete. Task
    retries are idempotent: they write the same packages to the same paths.
    """
    run_id, date = uuid.uuid4().hex, (date or datetime.now(UTC)).astimezone(UTC)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        rows = (
            row for batch in slice_batches(batches, "html") for row in batch.to_pylist()
        )
        for package_index, first_row in enumerate(rows):
            path = f"{output_dir.rstrip('/')}/{run_id}-{TaskContext.get().partitionId()}-{package_index}.wacz"
            records = (
                _build_record(row, date) for row in itertools.chain([first_row], rows)
            )
            _write_package(path, records, package_bytes)
            yield [[path]]

    sorted_df = mark_revisits(pages_df, least_bytes).sortWithinPartitions(
        "content", "page_id", "url"
    )
    return stored(map_batches(sorted_df, write_partition, "package string"))


def list_packages(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the ``package`` path of every ``.wacz`` file under ``input_dir`` without opening it."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return reader.load(input_dir, pathGlobFilter="*.wacz").select(
        col("path").alias("package")
    )


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return one row per indexed record with its package, byte range, URL, timestamp and MIME type."""

    def read_partition(batches: Batches) -> Iterator[Columns]:
        paths = (path for batch in batches for path in batch["package"].to_pylist())
        entries = itertools.chain.from_iterable(map(_read_index_entries, paths))
        while rows := list(itertools.islice(entries, 10_000)):
            yield list(zip(*rows))

    return map_batches(
        packages_df.select("package").repartition(_tasks(packages_df)),
        read_partition,
        _INDEX_SCHEMA,
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch and parse the records referenced by rows from ``read_index``.

    Revisit records have a null ``payload`` but report the original payload's length and digest. A
    digest mismatch or any other corruption raises an error that includes the package path.
    """

    def read_partition(batches: Batches) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, package_rows in itertools.groupby(rows, itemgetter(0)):
            with _open_package(path) as file:
                for request in _coalesce_ranges(row[1:] for row in package_rows):
                    start = request[0][0]
                    data = file.read_at(sum(request[-1]) - start, start)
                    records = (
                        _parse_record(data[offset - start : offset - start + size])
                        for offset, size in request
                    )
                    yield list(zip(*records))

    offset_bucket = floor(col("offset") / _MAX_REQUEST_BYTES)
    ranges_df = index_df.select("package", "offset", "length")
    ranges_df = ranges_df.repartition(_tasks(index_df), "package", offset_bucket)
    return map_batches(
        ranges_df.sortWithinPartitions("package", "offset"),
        read_partition,
        _RECORDS_SCHEMA,
    )


def _tasks(df: DataFrame) -> int:
    """Return an explicit partition count, as Spark would size tasks by metadata, not data read."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _resolve_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return pyarrow.fs.FileSystem.from_uri(path)


@contextmanager
def _open_package(package: str) -> Iterator[pyarrow.NativeFile]:
    fs, path = _resolve_file_system(package)
    with fs.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, KeyError, zlib.error) as error:
            raise ValueError(f"cannot read {package}: {error!r}") from error


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_headers(first_line: str, headers: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body."""
    header_block, _, body = message.partition(_HEADER_TERMINATOR)
    fields = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _build_record(page: dict, date: datetime) -> tuple[bytes, dict]:
    """Build the gzipped WARC record and index entry for a page."""

    def build_record_id(page_ref: dict) -> str:
        name = f"{page_ref['url']}#{page_ref['page_id']}-{page['content']}-{date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def build_target_uri(page_ref: dict) -> str:
        return (
            re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page_ref["url"])
            or "about:blank"
        )

    payload = page["html"].encode()
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers)
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": f"{date:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{_compute_digest(payload)}",
        "Page-ID": page["page_id"],
    }
    if original:
        warc_headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        warc_headers["WARC-Refers-To"] = build_record_id(original)
        warc_headers["WARC-Refers-To-Target-URI"] = build_target_uri(original)
        warc_headers["WARC-Refers-To-Date"] = warc_headers["WARC-Date"]
        warc_headers["Refers-To-Page-ID"] = original["page_id"]
    else:
        block += payload
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    entry = {
        "url": warc_headers["WARC-Target-URI"],
        "timestamp": f"{date:%Y%m%d%H%M%S}",
        "mime": "warc/revisit" if original else "text/html",
        "status": 200,
        "digest": warc_headers["WARC-Payload-Digest"],
    }
    return (
        zlib.compress(
            _encode_headers("WARC/1.1", warc_headers) + block + _HEADER_TERMINATOR,
            3,
            zips.GZIP,
        ),
        entry,
    )


def _to_surt_key(url: str) -> str:
    """Convert a URL to the SURT key used to sort indexes, e.g. ``org,example)/path``."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"


def _write_package(
    package: str, records: Iterator[tuple[bytes, dict]], target_bytes: int
) -> None:
    """Write one package, consuming ``records`` until their total size reaches ``target_bytes``."""

    def stream_and_index_records() -> Iterator[bytes]:
        offset = 0
        for record, entry in records:
            key = f"{_to_surt_key(entry['url'])} {entry.pop('timestamp')}"
            entry |= {
                "filename": basename(_RECORD_FILE),
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(f"{key} {json.dumps(entry)}\n".encode())
            yield record
            if (offset := offset + len(record)) >= target_bytes:
                return

    def write_member(name: str, chunks: Iterable[bytes]) -> dict:
        digest = hashlib.sha256()
        with archive.open(name, "w", force_zip64=True) as member:
            for chunk in chunks:
                member.write(chunk)
                digest.update(chunk)
        metadata = {
            "hash": f"sha256:{digest.hexdigest()}",
            "bytes": archive.getinfo(name).file_size,
        }
        return {"name": basename(name), "path": name} | metadata

    index_lines: list[bytes] = []
    fs, path = _resolve_file_system(package)
    temp_path = f"{path}.{uuid.uuid4().hex}.partial"
    fs.create_dir(path.rpartition("/")[0])
    with (
        fs.open_output_stream(temp_path, buffer_size=_MAX_REQUEST_BYTES) as stream,
        zipfile.ZipFile(stream, "w") as archive,
    ):
        resources = [
            write_member(_RECORD_FILE, stream_and_index_records()),
            write_member(_INDEX_FILE, sorted(index_lines)),
        ]
        manifest = {"profile": "data-package", "resources": resources}
        write_member("datapackage.json", [json.dumps(manifest).encode()])
    fs.move(temp_path, path)


def _read_index_entries(package: str) -> Iterator[tuple]:
    with _open_package(package) as file:
        reader = zips.ZipReader(file)
        data_offsets = {}
        for name, member in reader.members.items():
            if name.startswith("archive/") and member.packed_size:
                if member.method != zips.STORED:
                    raise ValueError(
                        f"{name} is compressed as a whole and cannot be read in place"
                    )
                data_offsets[name.removeprefix("archive/")] = reader.data_offset(member)
        if not (index_names := list(filter(_INDEX_NAME.fullmatch, reader.members))):
            raise ValueError("it has no index")
        for name in index_names:
            chunks = reader.chunks(reader.members[name])
            for line in _iter_lines(
                zips.inflate(chunks, zips.GZIP) if name.endswith(".gz") else chunks
            ):
                _, timestamp, entry_json = line.decode().split(" ", 2)
                if "offset" in (entry := json.loads(entry_json)):
                    offset = data_offsets[entry["filename"]] + int(entry["offset"])
                    metadata = entry["url"], timestamp, entry.get("mime")
                    yield package, offset, int(entry["length"]), *metadata


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in itertools.chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from filter(bytes.strip, lines)


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted, contiguous (offset, length) ranges into read requests of bounded size."""
    request: list[tuple[int, int]] = []
    for offset, length in ranges:
        if request and (
            offset != sum(request[-1]) or offset - request[0][0] >= _MAX_REQUEST_BYTES
        ):
            yield request
            request = []
        request.append((offset, length))
    yield request


def _parse_record(record: bytes) -> tuple:
    """Parse an uncompressed or gzipped WARC record into a tuple matching ``_RECORDS_SCHEMA``."""

    def parse_optional_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    is_uncompressed = record.startswith(b"WARC/")
    warc_headers, body = _split_headers(
        record if is_uncompressed else zlib.decompress(record, zips.GZIP)
    )
    length = int(warc_headers["content-length"])
    if len(body) < length:
        raise ValueError(f"record {warc_headers['warc-record-id']} is cut short")
    is_http = warc_headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_headers(body[:length]) if is_http else ({}, body[:length])
    )

    digest_match = re.fullmatch(
        "sha1:([A-Z2-7]{32})", warc_headers.get("warc-payload-digest", "")
    )
    if warc_headers["warc-type"] == "revisit":
        payload = None
        size = parse_optional_int(http_headers.get("content-length"))
        digest = digest_match and digest_match[1]
    else:
        size = len(payload)
        digest = _compute_digest(payload)
        if digest_match and digest_match[1] != digest:
            raise ValueError(
                f"the payload of {warc_headers['warc-record-id']} does not match its digest"
            )
    return (
        parse_optional_int(warc_headers.get("page-id")),
        size,
        digest,
        warc_headers["warc-type"],
        parse_optional_int(warc_headers.get("refers-to-page-id")),
        warc_headers.get("warc-target-uri"),
        warc_headers["warc-record-id"],
        warc_headers.get("warc-refers-to"),
        payload,
    )
