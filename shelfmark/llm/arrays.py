"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(lists), -1)


def slice_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray | pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive slices, each with total weight at most `limit` plus its first row's weight."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(weights, dtype=np.int64) // limit, prepend=-1)
    ).tolist()
    return (
        batch.slice(start, end - start)
        for start, end in zip(starts, [*starts[1:], len(batch)])
    )


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given lengths, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(offsets(lengths).astype(np.int32), values)


def to_binary_array(data: bytes | np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split a byte buffer into consecutive binary values of the given lengths."""
    buffers = [
        None,
        pa.py_buffer(offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + lengths[i])`."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def group_indices_by_key(keys: np.ndarray) -> list[np.ndarray]:
    """Return one ascending array of indices per distinct key, in key order."""
    order = np.argsort(keys, kind="stable")
    return (
        np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(keys) else []
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
