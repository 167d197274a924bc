"""Helpers for ragged arrays, stored as a flat array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any of ``keys`` changes value."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return offsets that group each run of equal keys into a row."""
    return np.append(np.flatnonzero(is_run_start(keys)), len(keys))


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position within its run of equal keys."""
    return concat_ranges(0, np.diff(run_offsets(keys)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def from_binary(
    array: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (zero-copy) and offsets of an Arrow string or binary array that has no nulls."""
    array = array.cast(pa.large_binary())
    itemsize = np.dtype(dtype).itemsize
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype),
        (offsets - offsets[0]) // itemsize,
    )


def to_binary(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow binary array with one byte string per row. Offsets are optional for a matrix."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    data = np.ascontiguousarray(values).reshape(-1).view(np.uint8)
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_lists(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row lengths of an Arrow list array that has no nulls."""
    return (
        array.flatten().to_numpy(zero_copy_only=False),
        array.value_lengths().to_numpy(),
    )


def to_lists(
    values: np.ndarray | pa.Array, offsets: np.ndarray | None = None
) -> pa.Array:
    """Build an Arrow list array with one list per row. Offsets are optional for a matrix."""
    if offsets is None:
        values, offsets = values.ravel(), np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
