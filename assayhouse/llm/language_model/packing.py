"""Pack columns of small integers into one compressed binary value, so each shuffled row holds thousands of n-grams."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_CODEC = pa.Codec("zstd", 1)
_MIN_COMPRESSED_BYTES = 64


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize equal-length columns of non-negative integers, compressing each column's byte planes separately."""
    num_rows = len(columns[0])
    widths = [(int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns]
    planes = [
        _compress_plane((column >> 8 * byte).astype(np.uint8).tobytes())
        for column, width in zip(columns, widths)
        for byte in range(width)
    ]
    return b"".join(
        [
            np.array(
                [num_rows, len(columns), *widths, *map(len, planes)], "<u4"
            ).tobytes(),
            *planes,
        ]
    )


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize the output of ``pack`` into a matrix with one row per original column."""
    num_rows, num_columns = np.frombuffer(packed, "<u4", 2).tolist()
    widths = np.frombuffer(packed, "<u4", num_columns, 8).tolist()
    lengths = iter(
        np.frombuffer(packed, "<u4", sum(widths), 8 + 4 * num_columns).tolist()
    )
    offset = 8 + 4 * (num_columns + sum(widths))
    columns = np.zeros((num_columns, num_rows, 8), np.uint8)
    for column, width in zip(columns, widths):
        for byte in range(width):
            plane = packed[offset : offset + next(lengths)]
            column[:, byte] = np.frombuffer(
                plane if len(plane) == num_rows else _CODEC.decompress(plane, num_rows),
                np.uint8,
            )
            offset += len(plane)
    return columns.view("<i8").reshape(num_columns, num_rows)


def pack_sorted(columns: Sequence[np.ndarray]) -> bytes:
    """Like ``pack``, but delta-encode the first column, which must be non-decreasing."""
    return pack([np.diff(columns[0], prepend=0), *columns[1:]])


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Deserialize the output of ``pack_sorted``."""
    columns = unpack(packed)
    np.cumsum(columns[0], out=columns[0])
    return columns


def _compress_plane(plane: bytes) -> bytes:
    return (
        plane
        if len(plane) < _MIN_COMPRESSED_BYTES
        else min(plane, _CODEC.compress(plane, asbytes=True), key=len)
    )
