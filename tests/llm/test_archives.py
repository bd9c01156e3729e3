"""Test lossless web archive round trips and reading archives written by ``zipfile``. All pages are synthetic."""

import gzip
import io
import json
import random
import zipfile
from datetime import UTC, datetime
from itertools import accumulate, batched

import pyarrow as pa
import pytest

from shufflescope.llm import archive_reader, queries, warc, zip_directory
from shufflescope.llm.archive_writer import write_archives
from shufflescope.llm.sql import ARCHIVED_PAGES_SQL
from shufflescope.llm.tables import CORPUS_SCHEMAS
from shufflescope.sources.literals import create_dataframe
from shufflescope.workspace import materialize
from tests.llm.corpora import with_conflicting_columns, write_corpus
from tests.support.results import assert_matches_sql

CAPTURED_AT = datetime(2026, 3, 9, 14, 5, 31, tzinfo=UTC)

EDGE_CASE_PAGES = [
    (1, "http://a.example/", "é" * 500),
    (9, "http://b.example/x y\r\nWARC-Type: revisit", "é" * 500),
    (5, None, "é" * 500),
    (2, "", "x" * 999),
    (3, "http://a.example/", "x" * 999),
    (4, "http://c.example/ü", None),
    (-6, "not a url", ""),
    (10, "@looks-like-metadata", "a"),
    (11, "http://!too/", "b"),
    (
        7,
        "http://c.example/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nPK\x05\x06\x00",
    ),
    (8, "http://c.example/long", random.Random(1).randbytes(3_000_000).hex()),
]


def make_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, data, method in members:
            archive.writestr(name, data, method)
    return buffer.getvalue()


def resource(url, body):
    return warc.format_record(
        {"WARC-Type": "resource", "warc-target-uri": url, "Note": "two\r\n lines"}, body
    )


def make_index_line(url, file_name, offset, length):
    fields = {
        "url": url,
        "filename": file_name,
        "offset": str(offset),
        "length": str(length),
    }
    return f"key 20260309140531 {json.dumps(fields)}\n"


def read_archive_records(spark, archive_dir, where="true", **options):
    locations = archive_reader.locate_records(
        archive_reader.find_archives(spark, str(archive_dir))
    )
    return archive_reader.read_records(locations.filter(where), **options)


@pytest.mark.parametrize("zip64_from", [0, 100, zipfile.ZIP64_LIMIT])
@pytest.mark.parametrize("comment", [b"", b"PK\x05\x06" + b"\x01" * 60_000])
def test_locates_members_in_zip_and_zip64_directories(monkeypatch, zip64_from, comment):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {"first": b"a" * 300, "empty": b"", "földer/last": b"PK\x01\x02"}
    content = make_zip(
        [(name, data, zipfile.ZIP_STORED) for name, data in members.items()], comment
    )
    assert (b"PK\x06\x06" in content) == (zip64_from <= 100)
    actual = zip_directory.list_members(pa.BufferReader(content))
    assert {
        member.name: content[member.offset : member.offset + member.length]
        for member in actual
    } == members


def test_rejects_corrupt_zip_file():
    valid = make_zip([("name", b"content", zipfile.ZIP_STORED)])
    assert not list(zip_directory.list_members(pa.BufferReader(make_zip([]))))
    for corrupt in (
        b"",
        valid[:-1],
        valid[10:],
        valid.replace(b"PK\x01\x02", b"????"),
        b"?" + valid[1:],
    ):
        with pytest.raises(ValueError, match="ZIP"):
            list(zip_directory.list_members(pa.BufferReader(corrupt)))


def test_rejects_truncated_record():
    with pytest.raises(ValueError, match="cut off"):
        list(warc.parse_records(io.BytesIO(resource("urn:a", b"a whole body")[:-8])))


@pytest.mark.parametrize(
    ("header", "body", "payload"),
    [
        (
            b"Transfer-Encoding: chunked",
            b"3\r\nabc\r\nA;note=1\r\n\r\n0\r\nvwxyz\r\n0\r\n\r\n",
            b"abc\r\n0\r\nvwxyz",
        ),
        (b"transfer-encoding:Chunked", b"0\r\n\r\n", b""),
        (
            b"Transfer-Encoding: chunked",
            b"<p>already joined</p>",
            b"<p>already joined</p>",
        ),
        (b"Transfer-Encoding: chunked", b"ff\r\ncut off", b"ff\r\ncut off"),
        (
            b"X-Transfer-Encoding: chunked",
            b"1\r\na\r\n0\r\n\r\n",
            b"1\r\na\r\n0\r\n\r\n",
        ),
    ],
)
def test_decodes_chunked_transfer_encoding(header, body, payload):
    record = warc.Record(
        {"content-type": "application/http"},
        b"HTTP/1.1 200 OK\r\n%b\r\n\r\n%b" % (header, body),
    )
    assert record.status_and_payload() == (200, payload)


def test_pages_round_trip_and_are_readable_by_stdlib(spark, tmp_path):
    archive_dir = tmp_path / "new folder"
    rows = [*EDGE_CASE_PAGES, EDGE_CASE_PAGES[0], EDGE_CASE_PAGES[1]]
    pages = create_dataframe(
        spark, [*rows, (None, "http://a.example/", "no id")], CORPUS_SCHEMAS["pages"]
    )
    stats = write_archives(
        with_conflicting_columns(pages).coalesce(2),
        str(archive_dir),
        CAPTURED_AT,
        member_records=4,
    )
    assert sum(row.records for row in stats.collect()) == len(rows)

    records = materialize(read_archive_records(spark, archive_dir, split_bytes=500))
    resolved = archive_reader.resolve_revisits(records, "payload").collect()
    assert sorted(
        (int(row.headers["warc-page-id"]), row.payload.decode(), row.record_type)
        for row in resolved
    ) == sorted(
        (page_id, html or "", "revisit" if page_id in (1, 5) else "response")
        for page_id, _, html in rows
    )
    assert {"urn:page:5", "http://b.example/x%20y%0D%0AWARC-Type:%20revisit"} <= {
        row.url for row in resolved
    }
    assert {(row.http_status, row.headers["warc-date"]) for row in resolved} == {
        (200, "2026-03-09T14:05:31Z")
    }

    extracted = b""
    for path in archive_dir.iterdir():
        with zipfile.ZipFile(path) as archive:
            assert archive.testzip() is None
            extracted += b"".join(
                archive.read(name)
                for name in archive.namelist()
                if name.startswith("archive/")
            )
    assert gzip.decompress(extracted).count(b"WARC-Record-ID") == len(rows)
    with pytest.raises(FileExistsError):
        write_archives(pages, str(archive_dir), CAPTURED_AT)


def test_reads_only_selected_byte_ranges_from_third_party_archive(spark, tmp_path):
    first = resource("urn:a", b"A")
    second = resource("urn:b", b"B")
    invalid = b"not a record"
    entries = [
        ("urn:a", 0, len(first)),
        ("urn:bad", len(first), 12),
        ("urn:b", len(first) + 12, len(second)),
    ]
    index = "!meta 0 {}\n" + "".join(
        make_index_line(url, "plain.warc", *span) for url, *span in entries * 2
    )
    members = [
        ("archive/plain.warc", first + invalid + second, zipfile.ZIP_STORED),
        (
            "archive/unindexed.warc.gz",
            gzip.compress(resource("urn:c", b"C") * 2),
            zipfile.ZIP_STORED,
        ),
        ("indexes/index.cdx.gz", gzip.compress(index.encode()), zipfile.ZIP_STORED),
        ("datapackage.json", b"{}", zipfile.ZIP_DEFLATED),
    ]
    (tmp_path / "crawl.wacz").write_bytes(make_zip(members))
    records = read_archive_records(
        spark, tmp_path, where="url IS DISTINCT FROM 'urn:bad'"
    ).collect()
    assert sorted((row.url, row.payload, row.headers["note"]) for row in records) == [
        (f"urn:{name}", name.upper().encode(), "two lines") for name in "abcc"
    ]
    with pytest.raises(Exception, match="Expected a WARC record"):
        read_archive_records(spark, tmp_path).collect()


@pytest.mark.parametrize(
    ("gzipped", "split_bytes"), [(False, 1), (False, 700), (True, 200)]
)
def test_splits_large_index_and_locates_each_record_once(
    spark, tmp_path, gzipped, split_bytes
):
    urls = [f"urn:page:{page_id}" for page_id in range(60)]
    records = [resource(url, url.encode()) for url in urls]
    entries = zip(urls, accumulate(map(len, records), initial=0), map(len, records))
    lines = [make_index_line(url, "a.warc", *span).encode() for url, *span in entries]
    members = {"indexes/index.cdxj": b"".join(lines)}
    if gzipped:
        blocks = [gzip.compress(b"".join(block)) for block in batched(lines, 4)]
        offsets = accumulate(map(len, blocks), initial=0)
        summary = "".join(
            make_index_line("", "index.cdx.gz", *span)
            for span in zip(offsets, map(len, blocks))
        )
        members = {
            "indexes/index.cdx.gz": b"".join(blocks),
            "indexes/index.idx": "!meta 0 {}\n" + summary,
        }
    members["archive/a.warc"] = b"".join(records)
    content = make_zip(
        (name, data, zipfile.ZIP_STORED) for name, data in members.items()
    )
    (tmp_path / "crawl.wacz").write_bytes(content)

    archives = archive_reader.find_archives(spark, str(tmp_path))
    locations = (
        archive_reader.locate_records(archives, split_bytes).orderBy("offset").collect()
    )
    assert [
        (row.url, content[row.offset : row.offset + row.length]) for row in locations
    ] == list(zip(urls, records))
    index = (
        archive_reader._indexes_with_summaries(archive_reader.list_members(archives))
        .first()
        .asDict(True)
    )
    assert (
        len(
            list(
                archive_reader._find_split_offsets(
                    pa.BufferReader(content), index, split_bytes
                )
            )
        )
        >= 5
    )


@pytest.mark.parametrize(
    ("method", "length", "complaint"),
    [(zipfile.ZIP_DEFLATED, 10, "not stored"), (zipfile.ZIP_STORED, 9999, "outside")],
)
def test_rejects_deflated_warc_or_out_of_bounds_range(
    spark, tmp_path, method, length, complaint
):
    index = (
        "indexes/index.cdxj",
        make_index_line("urn:a", "a.warc", 0, length),
        zipfile.ZIP_STORED,
    )
    (tmp_path / "crawl.zip").write_bytes(
        make_zip([("archive/a.warc", resource("urn:a", b"A"), method), index])
    )
    with pytest.raises(Exception, match=complaint):
        read_archive_records(spark, tmp_path).collect()


def test_archived_pages_matches_sql_on_stored_edge_case_and_empty_tables(
    spark, stored_lab, tmp_path
):
    for data_dir in (
        stored_lab,
        write_corpus(tmp_path / "odd", pages=EDGE_CASE_PAGES),
        write_corpus(tmp_path / "empty"),
    ):
        assert_matches_sql(
            queries.archived_pages(spark, data_dir), data_dir, ARCHIVED_PAGES_SQL
        )
