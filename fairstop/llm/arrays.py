"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 64


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def concat_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of non-null `values` and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        values.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )


def substrings(data: bytes, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Return `data[start[i]:end[i]]` for every `i`, as a binary array."""
    selected_bytes = np.frombuffer(data, np.uint8)[concat_ranges(start, end)]
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(end - start).astype(np.int32)),
        pa.py_buffer(selected_bytes),
    ]
    return pa.Array.from_buffers(pa.binary(), len(start), buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `sizes`: each item's start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start[i], end[i])` into one array."""
    sizes = end - start
    offsets = sizes_to_offsets(sizes)
    return np.repeat(start - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal `keys`, followed by the row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def group_values_by_row(
    row_ids: np.ndarray, values: pa.Array, num_rows: int
) -> pa.ListArray:
    """Group `values`, which must be sorted by `row_ids`, into one list for each of `num_rows` rows."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(num_rows + 1)).astype(np.int32), values
    )


def make_struct_array(**fields) -> pa.StructArray:
    """Build a struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def find_sorted_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_keys`, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def find_covered_spans(
    row_ids: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    weight: np.ndarray | int = 1,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the maximal spans `(row, start, end)` where the total weight of the input spans is positive."""
    weight = np.broadcast_to(weight, len(row_ids))
    row_prefix = row_ids.astype(np.int64) << 32
    endpoints, inverse = np.unique(
        np.concatenate([row_prefix + start, row_prefix + end]), return_inverse=True
    )
    is_covered = np.cumsum(np.bincount(inverse, np.concatenate([weight, -weight]))) > 0
    boundaries = endpoints[np.diff(is_covered, prepend=False)]
    return (
        boundaries[::2] >> 32,
        boundaries[::2] & 0xFFFFFFFF,
        boundaries[1::2] & 0xFFFFFFFF,
    )


def iter_slices(
    values: pa.Array, max_bytes: int = CHUNK_BYTES, boundaries: np.ndarray | None = None
) -> Iterator[slice]:
    """Yield slices of `values` of at most `max_bytes`, splitting only at `boundaries` if given.

    A single value, or a group between two boundaries, that exceeds the limit gets its own slice.
    """
    boundaries = np.arange(len(values) + 1) if boundaries is None else boundaries
    byte_offsets = sizes_to_offsets(byte_lengths(values) + _ROW_OVERHEAD_BYTES)[
        boundaries
    ]
    start = 0
    while start < len(boundaries) - 1:
        stop = max(
            start + 1,
            np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right") - 1,
        )
        yield slice(int(boundaries[start]), int(boundaries[stop]))
        start = stop


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into chunks that each hold about `max_bytes` of `column`."""
    for batch in batches:
        for row_slice in iter_slices(batch[column], max_bytes):
            yield batch[row_slice]


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch],
    key: str,
    column: str,
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Like `iter_chunks`, but keep rows with the same `key` in one chunk. The input must be sorted by `key`."""
    pending = []
    for batch in batches:
        if not len(batch):
            continue
        batch = pa.concat_batches([*pending, batch])
        boundaries = find_run_boundaries(batch[key].to_numpy())[:-1]
        for row_slice in iter_slices(batch[column], max_bytes, boundaries):
            yield batch[row_slice]
        pending = [batch[int(boundaries[-1]) :]]
    yield from pending
