"""NumPy helpers for ragged arrays, represented as a flat array of values and the size of each list."""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the exact sum of each list of integers. An empty list sums to 0."""
    return np.diff(sizes_to_offsets(values)[sizes_to_offsets(sizes)])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list sizes of an Arrow list array. Null lists are treated as empty."""
    return (
        list_array.flatten().to_numpy(),
        list_array.value_lengths().fill_null(0).to_numpy(),
    )


def join_byte_lists(values: pa.BinaryArray, sizes: np.ndarray) -> pa.BinaryArray:
    """Concatenate the byte strings in each list without copying the data."""
    _, offsets, data = values.buffers()
    joined_offsets = np.frombuffer(offsets, np.int32, values.offset + len(values) + 1)[
        values.offset + sizes_to_offsets(sizes)
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(joined_offsets), data]
    )
