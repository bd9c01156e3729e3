"""Write pages to ZIP files as WARC records, deduplicating payloads.

The layout follows WACZ: ``STORED`` members at ``archive/*.warc.gz`` with individually compressed records, and a
sorted CDXJ index for each member in ``indexes/``. This allows random access to any record by byte range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, unhex

from shufflescope.llm import warc
from shufflescope.operators.batches import Batches, Columns, map_batches
from shufflescope.sources.folders import (
    get_qualified_uri,
    path_exists,
    resolve_hadoop_path,
)
from shufflescope.workspace import materialize, release_materialized

PAGE_ID_HEADER = "WARC-Page-ID"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COMPRESSION_LEVEL = 4


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    member_records: int = 50_000,
) -> DataFrame:
    """Write ``(page_id, url, html)`` to a new folder, one ZIP file per task, and return ``(archive, records)``.

    The payload is the full HTML in UTF-8, or empty if ``html`` is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ID becomes a response record, and the others
    become revisit records that refer to it. Each member holds at most ``member_records`` records, which bounds
    the size of a task's in-memory index.

    Missing URLs default to ``urn:page:<id>``, and spaces and line breaks in URLs are percent-encoded. Duplicate
    rows each produce a record. Rows with a null ID are dropped, extra columns are ignored, and empty input produces
    no archives. Files are written to a temporary path and renamed when complete, so task retries do not create
    duplicate archives.
    """
    spark = pages.sparkSession
    if member_records < 1:
        raise ValueError("A member must hold at least one record.")
    if path_exists(spark, folder):
        raise FileExistsError(folder)
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)

    payload = coalesce(col("html"), lit("")).cast("binary")
    # Deduplicate on SHA-256: the SHA-1 digest used in the record headers has known collisions.
    pages = pages.filter(col("page_id").isNotNull()).select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals = materialize(
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    pages_with_original_id = pages.join(originals, "content", "left").select(
        "page_id", "url", "payload", "original_id"
    )
    write_partition = partial(
        _write_archive,
        get_qualified_uri(spark, folder),
        captured_at.astimezone(UTC),
        member_records,
    )
    archives = materialize(
        map_batches(
            pages_with_original_id, write_partition, "archive STRING, records BIGINT"
        )
    )
    release_materialized(originals)
    return archives


def _write_archive(
    folder: str, captured_at: datetime, member_records: int, batches: Batches
) -> Iterator[Columns]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    file_system, path = FileSystem.from_uri(folder)
    name = f"pages-{TaskContext.get().partitionId():05d}.zip"
    temp_path = f"{path}/_{uuid.uuid4().hex}.unfinished"
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    records_written = 0
    with file_system.open_output_stream(
        temp_path, buffer_size=1 << 20
    ) as file, zipfile.ZipFile(file, "w") as archive:
        while first_page is not None:
            stem, offset, index_lines = (
                f"data-{records_written // member_records:05d}",
                0,
                [],
            )
            with archive.open(
                zipfile.ZipInfo(f"archive/{stem}.warc.gz"), "w", force_zip64=True
            ) as member:
                for page in chain([first_page], islice(pages, member_records - 1)):
                    url, record = _build_page_record(page, date)
                    length = member.write(
                        gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)
                    )
                    location = {
                        "filename": f"{stem}.warc.gz",
                        "offset": offset,
                        "length": length,
                    }
                    index_lines.append(
                        warc.format_index_line(url, timestamp, **location)
                    )
                    offset += length
            archive.writestr(
                zipfile.ZipInfo(f"indexes/{stem}.cdxj"),
                "".join(sorted(index_lines)),
                zipfile.ZIP_DEFLATED,
            )
            records_written, first_page = records_written + len(index_lines), next(
                pages, None
            )
    file_system.move(temp_path, f"{path}/{name}")
    yield {"archive": [f"{folder}/{name}"], "records": [records_written]}


def _build_page_record(page: dict, date: str) -> tuple[str, bytes]:
    """Return a page's target URI and serialized WARC record."""
    payload = page["payload"]
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    url = (
        quote(page["url"], safe=string.punctuation)
        if page["url"]
        else f"urn:page:{page['page_id']}"
    )
    is_revisit = page["original_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        PAGE_ID_HEADER: str(page["page_id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(page["original_id"], digest),
        }
    return url, warc.format_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _make_record_id(page_id: int, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{digest}').urn}>"
