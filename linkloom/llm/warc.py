"""WARC source and sink. Each task reads or writes whole archives sequentially."""

from __future__ import annotations

import io
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.filesystem import OwnedFolder
from linkloom.llm.arrays import chunk_by_size
from linkloom.llm.rows import map_batches, text_or_empty
from linkloom.llm.warc_format import encode_record, read_records, sha1_base32
from linkloom.plans.skew import lookup_join
from linkloom.validation import require_integer, require_path

ARCHIVE_BYTES = 2**26

_EPOCH = datetime.fromtimestamp(0, UTC)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_URN = "urn:linkloom:page"
_BATCH_BYTES = 2**22
_BATCH_RECORDS = 2_000
_RECORD_SCHEMA = (
    "archive string, offset bigint, headers map<string,string>, payload binary,"
    " payload_bytes bigint, payload_digest string, error string"
)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    captured_at: datetime = _EPOCH,
) -> None:
    """Write one record per ``page_id, url, html`` row to ``.warc.gz`` files in the new directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is written as a response record, and the others as revisit records that refer to it. Each
    file holds at most ``archive_bytes``, or a single oversized record.

    A null ``html`` becomes an empty payload, and a null or empty ``url`` becomes ``about:blank``. A null
    ``page_id`` sorts lowest. Duplicate rows produce duplicate records, empty input produces an empty
    directory, and other columns are ignored. ``path`` must be on a file system that PyArrow can write to.
    """
    require_path("path", path)
    require_integer("min_revisit_bytes", min_revisit_bytes)
    require_integer("archive_bytes", archive_bytes, minimum=1)
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        hashed_pages.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    write_partition = partial(
        _write_archives,
        folder=str(OwnedFolder(pages.sparkSession, path)),
        archive_bytes=archive_bytes,
        date=captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
    )
    # Sort to make task retries idempotent: they write the same bytes to the same file names.
    sorted_pages = lookup_join(
        hashed_pages, originals, ["content"], "left"
    ).sortWithinPartitions("page_id", "content", "url")
    archive_names = map_batches(
        sorted_pages.drop("content"), write_partition, "archive string"
    )
    archive_names.write.format("noop").mode("append").save()


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    buffered_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Read the ``.gz`` archives at ``path`` into one row per record, verifying all declared digests.

    The columns are ``archive, offset, headers, payload, payload_bytes, payload_digest, error,
    record_type, url, page_id, refers_to``. A revisit has no payload, but reports the length and digest of
    the original. The last two columns are page ids, null unless :func:`write_warc` wrote the record.

    Corrupt data fails the job if ``strict``; otherwise it yields a row with an ``error`` and reading
    continues. An uncompressed ``.warc`` file is treated as corrupt rather than skipped.
    Spark loads archives of up to ``buffered_bytes`` from any store. Larger ones are streamed by
    PyArrow, so no archive needs to fit in memory. Empty files and directories yield no rows.
    """
    require_path("path", path)
    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.{gz,warc}").drop(
        "modificationTime"
    )
    is_small = F.col("length") <= buffered_bytes
    archives = files.filter(is_small).unionByName(
        files.filter(~is_small).drop("content"), allowMissingColumns=True
    )
    records = map_batches(
        archives, partial(_read_archives, strict=strict), _RECORD_SCHEMA
    )
    headers = F.col("headers")
    return records.withColumns(
        {
            "record_type": headers["warc-type"],
            "url": headers["warc-target-uri"],
            "page_id": _parse_page_id(headers["warc-record-id"]),
            "refers_to": _parse_page_id(headers["warc-refers-to"]),
        }
    )


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<{_PAGE_URN}:{'' if page_id is None else page_id}:{digest}>"


def _parse_page_id(record_id: Column) -> Column:
    return F.regexp_extract(record_id, f"^<{_PAGE_URN}:(-?[0-9]+):", 1).try_cast(
        "bigint"
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and path."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _encode_page_record(
    page_id: int | None, url: str, payload: bytes, original: int | None, date: str
) -> bytes:
    digest = sha1_base32(payload)
    is_revisit = original not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(original, digest),
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return encode_record(
        headers, http_header.encode() + (b"" if is_revisit else payload)
    )


def _write_archives(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int, date: str
) -> Iterator[list[list[str]]]:
    task = TaskContext.get()
    fs, base_path = _resolve_filesystem(folder)
    members = (
        _encode_page_record(**page, date=date)
        for batch in batches
        for chunk in chunk_by_size(batch["payload"], _BATCH_BYTES)
        for page in batch[chunk].to_pylist()
    )
    file_names = (
        f"part-{task.partitionId():05d}-{index:05d}.warc.gz" for index in count()
    )
    member = next(members, None)
    while member:
        file_name = next(file_names)
        # Readers skip names with a leading underscore, so a failed task never exposes a partial archive.
        temp_path = f"{base_path}/_attempt-{task.taskAttemptId()}-{file_name}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as archive:
            bytes_written = archive.write(member)
            while (member := next(members, None)) and bytes_written + len(
                member
            ) <= archive_bytes:
                bytes_written += archive.write(member)
        fs.move(temp_path, f"{base_path}/{file_name}")
        yield [[file_name]]


def _open_archive(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    fs, file_path = _resolve_filesystem(path)
    return io.BufferedReader(fs.open_input_file(file_path), _BATCH_BYTES)


def _read_archives(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[list[tuple]]:
    rows, batch_bytes = [], 0
    for file in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        with _open_archive(file["path"], file["content"]) as archive:
            for record in read_records(archive, file["length"]):
                if strict and record.error:
                    raise ValueError(
                        f"{file['path']} at byte {record.offset}: {record.error}"
                    )
                rows.append((file["path"], *record))
                batch_bytes += len(record.payload or b"")
                if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield list(zip(*rows))
                    rows, batch_bytes = [], 0
    if rows:
        yield list(zip(*rows))
