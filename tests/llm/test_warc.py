from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from wickwork.llm import jobs, warc, zips
from wickwork.sources.literal import create_literal_df

SCHEMA = "page_id long, url string, html string"

# Synthetic pages, including a URL and a payload that attempt WARC header injection.
PAGES = [
    *(
        (n, f"https://www.a.example/{n}", html)
        for n, html in enumerate(EDGE_CASE_TEXTS)
    ),
    *((n, None, "<p>copy</p>") for n in range(140, 20, -1)),
    (None, "http://b.example/", "<p>copy</p>"),
    (None, "http://b.example/é", "only without an id"),
    *[(200, "http://c.example/", "the same row twice")] * 2,
    (
        201,
        "http://d.example/a b\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (202, "http://e.example/", generate_text(0, 600_000)),
]


def build_zip(members: dict[str, tuple[bytes, int]], comment: bytes = b"") -> bytes:
    with io.BytesIO() as stream:
        with zipfile.ZipFile(stream, "w") as archive:
            archive.comment = comment
            for name, (data, method) in members.items():
                archive.writestr(name, data, method)
        return stream.getvalue()


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 100])
def test_zip_reader_reads_standard_and_zip64_archives(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {
        "a": (b"a" * 500, zips.STORED),
        "é": (b"e", zips.STORED),
        "c": (b"c" * 900, zips.DEFLATED),
    }
    data = build_zip(members, comment=b"PK\5\6" + bytes(30))
    assert (b"PK\6\6" in data) == (zip64_from == 100)
    reader = zips.ZipReader(pa.BufferReader(data))
    assert {
        n: (b"".join(reader.chunks(m)), m.method) for n, m in reader.members.items()
    } == members


def test_zip_reader_rejects_missing_or_corrupt_central_directory():
    assert zips.ZipReader(pa.BufferReader(build_zip({}))).members == {}
    valid_zip = build_zip({"a": (b"a", zips.STORED)})
    # Intentionally corrupt inputs.
    for data in (b"", b"text", valid_zip[:-5], valid_zip.replace(b"PK\1\2", b"PK\0\0")):
        with pytest.raises(ValueError, match="ZIP"):
            zips.ZipReader(pa.BufferReader(data))


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    pages_df = with_conflicting_columns(
        create_literal_df(spark, PAGES, SCHEMA), "content", "original"
    )
    written_df = warc.write_packages(
        pages_df, str(tmp_path / "new folder"), package_bytes=20_000
    )
    packages_df = warc.list_packages(spark, str(tmp_path))
    assert packages_df.count() == written_df.count() > 1
    records = warc.read_records(warc.read_index(packages_df)).collect()

    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = min(
            {p[0] for p in PAGES if (p[2] or "") == (html or "")} - {None}, default=None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None, payload)
            if page_id == original_id
            else ("revisit", original_id, None)
        )
        expected.append((page_id, len(payload), digest, *record_fields))
    assert to_sorted_tuples(
        [(*record[:5], record.payload) for record in records]
    ) == to_sorted_tuples(expected)
    response_page_ids = {
        r.record_id: r.page_id for r in records if r.record_type == "response"
    }
    assert all(
        response_page_ids.get(r.refers_to_record) == r.refers_to for r in records
    )

    with zipfile.ZipFile(written_df.first().package) as archive:
        for resource in json.loads(archive.read("datapackage.json"))["resources"]:
            assert resource["hash"].endswith(
                hashlib.sha256(archive.read(resource["path"])).hexdigest()
            )
        assert gzip.decompress(archive.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )


def test_payloads_below_min_size_are_not_marked_as_revisits(spark):
    marked_df = warc.mark_revisits(
        create_literal_df(spark, PAGES[:10], SCHEMA), least_bytes=1
    )
    assert to_sorted_tuples(
        marked_df.filter("original IS NOT NULL").select("page_id")
    ) == [(139,), (140,)]


def test_reads_only_selected_byte_ranges_from_third_party_package(spark, tmp_path):
    # A synthetic uncompressed WARC file whose second record is intentionally corrupt.
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <a>\r\nContent-Length: 2"
    )
    record = header + b"\r\n\r\nhi\r\n\r\n"
    entries = [("good", 0, len(record)), ("bad", len(record), 7)]
    lines = (
        "key 2024 "
        + json.dumps(
            {"url": url, "offset": str(offset), "length": size, "filename": "x.warc"}
        )
        for url, offset, size in entries
    )
    index = b"".join(gzip.compress(f"{line}\n".encode()) for line in lines)
    members = {
        "indexes/i.cdx.gz": (index, zips.DEFLATED),
        "archive/x.warc": (record + b"garbage", zips.STORED),
    }
    Path(tmp_path, "other.wacz").write_bytes(build_zip(members))

    index_df = warc.read_index(warc.list_packages(spark, str(tmp_path)))
    (actual,) = warc.read_records(index_df.filter("url = 'good'")).collect()
    assert (actual.record_type, actual.payload) == ("resource", b"hi")
    with pytest.raises(Exception, match="cannot read .*other.wacz"):
        warc.read_records(index_df).collect()


def test_round_trip_handles_sample_data_and_empty_input(spark, data_dir, tmp_path):
    expected_df = jobs.read_table(spark, data_dir / "sf0.01", "pages").selectExpr(
        "page_id", "octet_length(html)"
    )
    actual_df = jobs.warc_round_trip(spark, data_dir / "sf0.01").select(
        "page_id", "payload_bytes"
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)
    written_df = warc.write_packages(
        create_literal_df(spark, [], SCHEMA), str(tmp_path)
    )
    assert warc.read_records(warc.read_index(written_df)).isEmpty()
