"""Vectorised helpers for ragged and columnar arrays, shared by the operators' tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive run as int64 or float64. Empty runs sum to 0."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def find_runs(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    num_rows = len(columns[0])
    is_run_start = np.arange(num_rows) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=num_rows)


def sort_order(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that stably sort rows by non-negative integer columns, most significant column first.

    Each pass packs as many key bits as fit, across columns, into one integer together with the row index. This is
    several times faster than `np.lexsort`.
    """
    row_indices = np.arange(len(columns[0]))
    index_bits = len(row_indices).bit_length()
    widths = [int(column.max(initial=1)).bit_length() for column in columns]
    if index_bits + max(widths) > 63:
        return np.lexsort(columns[::-1])
    if len(widths) == 1 and widths[0] <= 16:
        return np.argsort(columns[0].astype(np.uint16), kind="stable")
    order = row_indices
    bits_per_pass = 64 - index_bits
    for sorted_bits in range(0, sum(widths), bits_per_pass):
        key = np.zeros_like(row_indices)
        shift = sum(widths) - sorted_bits
        for column, width in zip(columns, widths):
            shift -= width
            if -width < shift < bits_per_pass:
                column = column.astype(np.int64, copy=False)
                key |= column << shift if shift >= 0 else column >> -shift
        key = key.take(order) if sorted_bits else key
        key <<= index_bits
        key |= row_indices
        key.view(np.uint64).sort()
        key &= (1 << index_bits) - 1
        order = order.take(key) if sorted_bits else key
    return order


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def flatten_bytes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of an Arrow string or binary array's bytes, and the length of each element."""
    _, offsets, data = array.buffers()
    if not len(array) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(array), np.int32)
    offsets = np.frombuffer(offsets, np.int32, len(array) + 1, 4 * array.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric Arrow list array and the length of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per consecutive run."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def as_binaries(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each consecutive run."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )
