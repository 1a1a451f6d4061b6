"""NumPy and Arrow helpers for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    values = np.sort(values)
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    boundaries = is_boundary.nonzero()[0]
    return values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


def slice_by_bytes(texts: pa.Array, limit_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``limit_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop_at_limit = (
            int(np.searchsorted(offsets, offsets[start] + limit_bytes, "right")) - 1
        )
        stop = max(stop_at_limit, start + 1)
        yield slice(start, stop)
        start = stop


def pack(values: np.ndarray, offsets: Sequence[int] | np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one binary value, which Spark treats as opaque bytes."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(packed: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and offsets that were passed to ``pack``."""
    packed = packed.combine_chunks().cast(pa.binary())
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(packed)], packed), b"")[0]
    values = np.frombuffer(joined.as_buffer(), dtype)
    return values, lengths_to_offsets(
        pc.binary_length(packed).to_numpy() // values.itemsize
    )
