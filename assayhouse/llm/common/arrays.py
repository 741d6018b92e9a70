"""NumPy helpers for ragged arrays, stored as flat values plus ``offsets`` (each row's start, then the final end)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row sizes to row offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_chunk_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield row slices with at most ``max_elements`` elements in total. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two columns of non-negative 31-bit integers."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[changes(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def rank_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Dense-rank rows of non-negative integers. Return one index per distinct row in sort order, and all the ranks."""
    num_rows = len(columns[0])
    keys, key_range = np.zeros(num_rows, np.int64), 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if key_range > num_rows and key_range * radix >> (63 - num_rows.bit_length()):
            unique_indices, keys = _dense_rank(keys, key_range)
            key_range = len(unique_indices)
        keys = keys * radix + column
        key_range = key_range * radix
    return _dense_rank(keys, key_range)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def build_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Build an Arrow list array with ``num_rows`` rows from values sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def _dense_rank(keys: np.ndarray, key_range: int) -> tuple[np.ndarray, np.ndarray]:
    index_bits = len(keys).bit_length()
    if key_range >> (63 - index_bits):
        order = np.argsort(keys)
        sorted_keys = keys[order]
    else:
        # Sorting keys with their index packed into the low bits is several times faster than argsort.
        packed = np.sort(keys << index_bits | np.arange(len(keys)))
        order = packed & ((1 << index_bits) - 1)
        sorted_keys = packed >> index_bits
    is_new_key = changes(sorted_keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_new_key) - 1
    return order[is_new_key], ranks
