import base64
import gzip
import hashlib
import io
from random import Random

import pytest
from pyspark.errors import PythonException

from linkloom.llm.warc import read_warc, write_warc
from linkloom.llm.warc_format import encode_record, read_records
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_df,
    with_conflicting_columns,
)

SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages, some of which mimic WARC headers and record delimiters.
PAGES = [
    *((n, f"http://example.com/{n}", html) for n, html in enumerate(EDGE_CASE_TEXTS)),
    *((100 + n, "http://example.com/copy", "<p>the same page</p>") for n in range(30)),
    (-5, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (2**62, "http://example.com/a b\r\nWARC-Type: é", generate_text(1, 400_000)),
    (None, "", "<p>the same page</p>"),
    (None, "", "a page without an id"),
    (50, "twice", "a repeated row"),
    (50, "twice", "a repeated row"),
]
COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "payload",
)


def expected_records(min_revisit_bytes):
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        canonical_id = max(
            (
                n
                for n, _, other_html in PAGES
                if (other_html or "") == (html or "") and n is not None
            ),
            default=None,
        )
        if canonical_id == page_id or len(payload) < min_revisit_bytes:
            yield page_id, len(payload), digest, "response", None, payload
        else:
            yield page_id, len(payload), digest, "revisit", canonical_id, None


def read_bytes(archive):
    return list(read_records(io.BytesIO(archive), len(archive)))


def encode_resource_record(block):
    return encode_record({"WARC-Type": "resource"}, block)


@pytest.mark.parametrize("min_revisit_bytes", [0, 21])
def test_write_read_round_trip(spark, tmp_path, min_revisit_bytes):
    output_dir = f"{tmp_path}/web archives"
    write_warc(
        with_conflicting_columns(create_df(spark, PAGES, SCHEMA)),
        output_dir,
        min_revisit_bytes,
    )
    assert_same_rows(
        read_warc(spark, output_dir).select(*COLUMNS).collect(),
        expected_records(min_revisit_bytes),
    )


def test_streams_rolled_over_archives_with_skewed_payloads(
    spark, tmp_path, as_if_large
):
    write_warc(create_df(spark, PAGES, SCHEMA), f"{tmp_path}/out", archive_bytes=2_000)
    files = list((tmp_path / "out").iterdir())
    assert len(files) > 8
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    streamed_df = read_warc(spark, f"{tmp_path}/out", buffered_bytes=1_500)
    assert_same_rows(streamed_df.select(*COLUMNS).collect(), expected_records(0))


def test_empty_input_writes_no_records_and_existing_output_raises(spark, tmp_path):
    write_warc(create_df(spark, [], SCHEMA), f"{tmp_path}/out")
    assert read_warc(spark, f"{tmp_path}/out").count() == 0
    with pytest.raises(FileExistsError):
        write_warc(create_df(spark, PAGES[:1], SCHEMA), f"{tmp_path}/out")


def test_record_offsets_point_to_gzip_members_of_any_size():
    blocks = [
        Random(size).randbytes(size) for size in (0, 1, *range(8_000, 8_200), 3_000_000)
    ] + [bytes(5_000_000)]
    members = [encode_resource_record(block) for block in [*blocks, b"last"]]
    archive = b"".join(members)
    records = read_bytes(archive)
    assert [record.payload for record in records] == [*blocks, b"last"]
    assert all(
        archive.startswith(member, record.offset)
        for member, record in zip(members, records)
    )


def test_reads_records_from_third_party_writers():
    digest = hashlib.sha256(b"abc").hexdigest()
    header = f"WARC/1.0\r\nwarc-type: metadata\r\nX-Note: a\r\n\tb\r\nWARC-Block-Digest: sha256:{digest}"
    [record] = read_bytes(
        gzip.compress(f"{header}\r\ncontent-length:3\r\n\r\nabc\r\n\r\n".encode())
    )
    assert (record.payload, record.headers["x-note"], record.error) == (
        b"abc",
        "a b",
        None,
    )


# Each case deliberately corrupts the record.
@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"middle", b"muddle", "block digest does not match"),
        (
            b"WARC-Type",
            b"WARC-Payload-Digest: sha1:AAAA\r\nWARC-Type",
            "payload digest does not match",
        ),
        (b"Length: 6", b"Length: 5", "where Content-Length says"),
        (b"Length: 6", b"Length: 999999999999", "where Content-Length says"),
        (b"Length: 6", b"Length: six", "Content-Length is missing"),
        (b"WARC/1.1", b"HTTP/1.1", "version line"),
    ],
)
def test_reports_corrupt_record_and_continues_reading(old, new, error):
    corrupt_member = gzip.compress(
        gzip.decompress(encode_resource_record(b"middle")).replace(old, new)
    )
    first, middle, last = read_bytes(
        encode_resource_record(b"first")
        + corrupt_member
        + encode_resource_record(b"last")
    )
    assert error in middle.error
    assert (first.payload, first.error, last.payload, last.error) == (
        b"first",
        None,
        b"last",
        None,
    )


def test_corrupt_gzip_raises_only_in_strict_mode(spark, tmp_path):
    # Deliberately insert invalid bytes between two gzip members and truncate the last member.
    (tmp_path / "a.warc.gz").write_bytes(
        encode_resource_record(b"one")
        + b"junk"
        + encode_resource_record(b"two")
        + encode_resource_record(b"three")[:-5]
    )
    rows = read_warc(spark, str(tmp_path), strict=False).orderBy("offset").collect()
    assert [row.payload for row in rows] == [b"one", None, b"two", None]
    assert rows[3].error == "the archive is cut off"
    with pytest.raises(PythonException, match="a.warc.gz at byte"):
        read_warc(spark, str(tmp_path)).collect()


def test_uncompressed_archive_is_reported_instead_of_skipped(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    [record] = read_warc(spark, str(tmp_path), strict=False).collect()
    assert record.error and record.archive.endswith("plain.warc")
