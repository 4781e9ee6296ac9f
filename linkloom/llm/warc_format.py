"""Encode and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**13
_INFLATE_BYTES = 2**20
_MAX_HEADER_BYTES = 2**24
_DIGEST_ALGORITHMS = ("sha1", "sha256", "sha512", "md5")


class Record(NamedTuple):
    """A parsed WARC record. If the data at ``offset`` is invalid, ``error`` gives the reason."""

    offset: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    error: str | None = None


class _CorruptRecordError(Exception):
    """Raised when the input cannot be parsed as a WARC record."""


def sha1_base32(data: bytes) -> str:
    """Return the SHA-1 digest in the Base32 encoding used by WARC files."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as one gzip member, adding the block's digest and length to the headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return zlib.compress(
        b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        wbits=_GZIP_WBITS,
    )


def read_records(archive: BinaryIO, size: int) -> Iterator[Record]:
    """Yield the records of an archive of ``size`` bytes in order, holding only one in memory at a time.

    Each corrupt byte range yields one error record, and reading resumes at the next valid member.
    """
    offset, is_resyncing = 0, False
    while offset < size:
        reader = _GzipMemberReader(archive, offset)
        try:
            headers, block = _parse_record(reader)
        except (_CorruptRecordError, zlib.error) as exc:
            if not is_resyncing:
                yield Record(offset, error=str(exc))
            offset, is_resyncing = (
                _find_next_gzip_magic(archive, offset + 1, size),
                True,
            )
        else:
            yield _verify_record(offset, headers, block)
            offset, is_resyncing = reader.end, False


class _GzipMemberReader:
    """Reads a single gzip member, decompressing it on demand."""

    def __init__(self, archive: BinaryIO, offset: int) -> None:
        archive.seek(offset)
        self._archive = archive
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._ready = bytearray()

    @property
    def end(self) -> int:
        """The offset of the next member. Only valid once this member has been fully read."""
        return self._archive.tell() - len(self._inflater.unused_data)

    def take(self, count: int) -> bytes:
        """Read the next ``count`` bytes, or all remaining bytes if there are fewer."""
        while len(self._ready) < count and not self._inflater.eof:
            self._inflate()
        data = bytes(self._ready[:count])
        del self._ready[:count]
        return data

    def take_header(self) -> bytes:
        """Read up to and including the next blank line."""
        while (header_end := self._ready.find(_BLANK_LINE)) < 0:
            if self._inflater.eof or len(self._ready) > _MAX_HEADER_BYTES:
                raise _CorruptRecordError("the header does not end")
            self._inflate()
        return self.take(header_end + len(_BLANK_LINE))

    def _inflate(self) -> None:
        compressed = self._inflater.unconsumed_tail or self._archive.read(_READ_BYTES)
        decompressed = self._inflater.decompress(compressed, _INFLATE_BYTES)
        if not (compressed or decompressed or self._inflater.eof):
            raise _CorruptRecordError("the archive is cut off")
        self._ready += decompressed


def _parse_record(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    raw_header = reader.take_header()
    if not raw_header.startswith(b"WARC/"):
        raise _CorruptRecordError("the version line is missing")
    headers = _parse_headers(raw_header)
    length = _content_length(headers)
    if length is None:
        raise _CorruptRecordError("Content-Length is missing")
    block = reader.take(length)
    if reader.take(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise _CorruptRecordError("the member does not end where Content-Length says")
    return headers, block


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    """Parse the fields after the first line into a dict keyed by lowercase name, joining folded lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = (line.partition(":") for line in lines if line)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _content_length(headers: Mapping[str, str]) -> int | None:
    raw_length = headers.get("content-length", "")
    return int(raw_length) if re.fullmatch("[0-9]{1,18}", raw_length) else None


def _verify_record(offset: int, headers: dict[str, str], block: bytes) -> Record:
    http_header, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    declared_digest = headers.get("warc-payload-digest")
    error = _digest_error("block", headers.get("warc-block-digest"), block)
    if headers.get("warc-type") == "revisit":
        length = _content_length(_parse_headers(http_header))
        return Record(
            offset,
            headers,
            None,
            length,
            declared_digest and declared_digest.partition(":")[2],
            error,
        )
    error = error or _digest_error("payload", declared_digest, payload)
    return Record(offset, headers, payload, len(payload), sha1_base32(payload), error)


def _digest_error(section: str, declared_digest: str | None, data: bytes) -> str | None:
    if declared_digest is None:
        return None
    algorithm, _, value = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return f"the {section} digest is of an unknown kind"
    digest = hashlib.new(algorithm, data).digest()
    encoded_digests = digest.hex(), base64.b32encode(digest).decode().lower().rstrip(
        "="
    )
    return (
        None
        if value.rstrip("=") in encoded_digests
        else f"the {section} digest does not match"
    )


def _find_next_gzip_magic(archive: BinaryIO, offset: int, size: int) -> int:
    for start in range(offset, size, _READ_BYTES):
        archive.seek(start)
        if (
            index := archive.read(_READ_BYTES + len(_GZIP_MAGIC) - 1).find(_GZIP_MAGIC)
        ) >= 0:
            return start + index
    return size
