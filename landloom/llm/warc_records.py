"""Serialize and scan the records of a WARC file (ISO 28500), uncompressed or with one gzip member per record."""

import struct
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with the conventional "sl" extra field, which holds the member's compressed and uncompressed sizes.
_SIZED_MEMBER_PREFIX = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + b"\x0c\0sl\x08\0"
_UINT32_PAIR_FORMAT = "<II"
_MEMBER_HEADER_BYTES = len(_SIZED_MEMBER_PREFIX) + struct.calcsize(_UINT32_PAIR_FORMAT)
_HEADER_CHUNK_BYTES = 1 << 9
_READ_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24


def serialize_record(headers: dict[str, str], block: bytes) -> bytes:
    """Serialize a WARC record. Line breaks in a header are percent-encoded so that they don't terminate it."""
    fields = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in headers.items()
    )
    header = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its own size, so that readers can seek past it."""
    compressed = zlib.compress(record, level, wbits=-15)
    trailer = struct.pack(_UINT32_PAIR_FORMAT, zlib.crc32(record), len(record))
    sizes = struct.pack(
        _UINT32_PAIR_FORMAT,
        _MEMBER_HEADER_BYTES + len(compressed) + len(trailer),
        len(record),
    )
    return b"".join([_SIZED_MEMBER_PREFIX, sizes, compressed, trailer])


class _DecompressedStream:
    """A reader for a plain or gzipped file that decompresses only as many bytes as are requested."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._size = file.seek(0, 2)
        file.seek(0)
        self._packed = file.read(2) == _GZIP_MAGIC
        file.seek(0)
        self._ready = b""
        self._inflater = None
        self._member_end = self._member_left = 0

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(_MEMBER_HEADER_BYTES)
        self._file.seek(start)
        flags = header[3:4]
        extra_field = header[10:-8]
        sizes = header[-8:]
        has_sizes = (
            flags == _SIZED_MEMBER_PREFIX[3:4]
            and extra_field == _SIZED_MEMBER_PREFIX[10:]
        )
        compressed_size, self._member_left = (
            struct.unpack(_UINT32_PAIR_FORMAT, sizes) if has_sizes else (0, 0)
        )
        self._member_end = start + compressed_size
        self._inflater = zlib.decompressobj(wbits=31) if header else None
        return bool(header)

    def _more(self, max_bytes: int) -> bytes:
        """Read between 1 and ``max_bytes`` decompressed bytes, or return empty bytes at EOF."""
        if not self._packed:
            return self._file.read(max_bytes)
        while self._inflater or self._open_member():
            compressed = self._inflater.unconsumed_tail or self._file.read(
                min(max_bytes + _HEADER_CHUNK_BYTES, _READ_BYTES)
            )
            data = self._inflater.decompress(compressed, max_bytes)
            self._member_left -= len(data)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), 1)
                self._inflater = None
            elif not compressed and not data:
                raise ValueError("the file ends inside a gzip member")
            if data:
                return data
        return b""

    def header(self) -> bytes | None:
        """Read the next record's header, or return None at EOF."""
        buffer = bytearray(self._ready.lstrip())
        search_start = 0
        while (end := buffer.find(_BLANK_LINE, search_start)) < 0:
            chunk = self._more(_HEADER_CHUNK_BYTES)
            if not chunk and not buffer:
                return None
            if not chunk or len(buffer) > _MAX_HEADER_BYTES:
                raise ValueError("a record's header doesn't end")
            search_start = max(len(buffer) - len(_BLANK_LINE), 0)
            buffer += chunk if buffer else chunk.lstrip()
        self._ready = bytes(buffer[end + len(_BLANK_LINE) :])
        return bytes(buffer[:end])

    def pieces(self, size: int) -> Iterator[bytes]:
        """Yield the next ``size`` bytes in chunks of bounded size."""
        while size:
            self._ready = self._ready or self._more(min(size, 1 << 20))
            chunk, self._ready = self._ready[:size], self._ready[size:]
            if not chunk:
                raise ValueError("the file ends inside a record")
            size -= len(chunk)
            yield chunk

    def skip(self, size: int) -> None:
        """Skip a block by seeking if its end offset is known, otherwise by decompressing and discarding it."""
        unread = size - len(self._ready)
        ends_member = self._inflater and self._member_left == unread + len(_BLANK_LINE)
        if unread > 0 and (ends_member or not self._packed):
            end = self._member_end if self._packed else self._file.tell() + unread
            if end > self._size:
                raise ValueError("the file ends inside a record")
            self._file.seek(end)
            self._ready, self._inflater = b"", None
        else:
            for _ in self.pieces(size):
                pass


def _parse_header(header: bytes) -> dict[str, str]:
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"no WARC record starts with {header[:40]!r}")
    return fields


def scan_records(
    file: BinaryIO, predicate: Callable[[dict[str, str]], bool], with_block: bool
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield ``(headers, block)`` for each record whose headers satisfy ``predicate``.

    Header names are lowercased. The block is None unless ``with_block`` is set.
    """
    stream = _DecompressedStream(file)
    while (header := stream.header()) is not None:
        headers = _parse_header(header)
        size = int(headers["content-length"])
        is_match = predicate(headers)
        if is_match and with_block:
            yield headers, b"".join(stream.pieces(size))
        else:
            stream.skip(size)
            if is_match:
                yield headers, None


def split_block(headers: dict[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP header and payload. The header is None if the block is not an HTTP message."""
    if not block or not headers.get("content-type", "").lower().startswith(
        "application/http"
    ):
        return None, block
    http_header, _, payload = block.partition(_BLANK_LINE)
    return http_header.decode("latin-1"), payload


def join_block(http_header: str | None, payload: bytes | None) -> bytes:
    """Combine an optional HTTP header and a payload into a block. This is the inverse of ``split_block``."""
    return (http_header.encode("latin-1") + _BLANK_LINE if http_header else b"") + (
        payload or b""
    )
