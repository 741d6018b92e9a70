"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

_SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps the separators to spaces."""
    return bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


# Split on ASCII whitespace.
NON_SPACE = _build_translation_table(b" \t\n\v\f\r")
# Split on any ASCII character other than a letter or digit.
ALPHANUMERIC = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. Word ``i`` is ``distinct[codes[i]]``, at batch byte offset ``starts[i]``."""

    distinct: pa.StringArray
    codes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def distinct_hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each distinct word."""
        encoded = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        ).view(np.int64)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of an Arrow string or binary array's bytes, and the value offsets into that view."""
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )[values.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and value ``offsets`` without copying the bytes."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Tokenize texts using the ``NON_SPACE`` or ``ALPHANUMERIC`` table. ``texts`` must not contain nulls."""
    raw_bytes, text_offsets = get_bytes_and_offsets(texts)
    data = np.frombuffer(raw_bytes.tobytes().translate(translation_table), np.uint8)
    in_word = data != _SPACE
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])

    span_offsets = np.zeros(2 * len(starts) + 1, np.int32)
    span_offsets[1::2], span_offsets[2::2] = (
        starts,
        np.flatnonzero(in_word & ~is_continuation[1:]) + 1,
    )
    words = (
        build_string_array(data, span_offsets)
        .take(np.arange(1, len(span_offsets), 2))
        .dictionary_encode()
    )
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        starts,
        np.searchsorted(starts, text_offsets),
    )
