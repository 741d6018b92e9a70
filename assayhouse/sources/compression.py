"""Strict streaming decompression of text files: truncated or corrupt files raise instead of ending silently."""

import bz2
import gzip
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa

# File extensions of Hadoop and other common compression codecs. Matching files are never read as plain text.
COMPRESSED_PATTERN = (
    r"(?i)\.(gz|bz2|deflate|zst|zstd|lz4|snappy|lzo|lzo_deflate|br|xz|zip)\z"
)

_READ_BYTES = 512 * 1024


class UnreadableFileError(ValueError):
    """Raised when a landed file cannot be read without losing or corrupting records."""


def iter_line_chunks(raw: pa.NativeFile, path: str) -> Iterator[str]:
    """Yield chunks of complete lines from a compressed UTF-8 file, each without its trailing line feed."""
    pending, encoding = [], "utf-8-sig"
    try:
        for block in _decompress(raw, path.rpartition(".")[2].lower()):
            lines, line_feed, partial_line = block.rpartition(b"\n")
            if line_feed:
                yield b"".join([*pending, lines]).decode(encoding)
                pending, encoding = [], "utf-8"
            pending.append(partial_line)
        if any(pending):
            yield b"".join(pending).decode(encoding)
    except UnicodeDecodeError:
        raise UnreadableFileError("it is not UTF-8") from None


def _decompress(raw: pa.NativeFile, extension: str) -> Iterator[bytes]:
    if extension not in _READERS:
        raise UnreadableFileError(f".{extension} compression is not supported")
    source = _SourceReader(raw)
    try:
        yield from _READERS[extension](source)
    except (EOFError, OSError, zlib.error) as error:
        if source.failed:
            raise
        raise UnreadableFileError("it does not decompress completely") from error
    if not source.bytes_read:
        raise UnreadableFileError("it does not decompress completely")


class _SourceReader:
    """File wrapper that distinguishes storage I/O errors, which require a task retry, from file corruption."""

    closed = False

    def __init__(self, raw: pa.NativeFile):
        self._raw = raw
        self.failed = False
        self.bytes_read = 0

    def read(self, size: int) -> bytes:
        self.failed = True
        data = self._raw.read(size)
        self.failed = False
        self.bytes_read += len(data)
        return data

    def close(self) -> None:
        self.closed = True


def _iter_blocks(stream) -> Iterator[bytes]:
    return iter(partial(stream.read, _READ_BYTES), b"")


def _inflate(source: _SourceReader) -> Iterator[bytes]:
    inflater = zlib.decompressobj()
    for data in _iter_blocks(source):
        while data:
            if inflater.eof:
                inflater = zlib.decompressobj()
            yield inflater.decompress(data, _READ_BYTES)
            data = inflater.unused_data or inflater.unconsumed_tail
    yield inflater.flush()
    if not inflater.eof:
        raise EOFError


_READERS = {
    "gz": lambda source: _iter_blocks(gzip.GzipFile(fileobj=source, mode="rb")),
    "bz2": lambda source: _iter_blocks(bz2.BZ2File(source)),
    "zst": lambda source: _iter_blocks(
        pa.CompressedInputStream(pa.PythonFile(source, "r"), "zstd")
    ),
    "deflate": _inflate,
}
