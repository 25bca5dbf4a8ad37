"""Executor-side Arrow functions for the substring deduplication in `repeats`.

A *window* is a substring of `width` bytes, identified by its start offset. Its *anchor* is a content-defined
substring of about half its length, so equal windows have equal anchors. A *run* is a sequence of consecutive
windows whose anchor is at the same position.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from fairstop.llm import arrays
from fairstop.llm.hashing import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    sliding_uint64,
    hash_spans,
)
from fairstop.llm.suffix_array import (
    compute_lcp_array,
    find_cross_run_matches,
    build_suffix_array,
)

WINDOW_SCHEMA = "doc_id long, edition int, start int, end int"
ANCHOR_SCHEMA = f"{WINDOW_SCHEMA}, anchor long, runs int"
SHARD_RESULT_SCHEMA = (
    f"{WINDOW_SCHEMA}, anchor long, pivot int, data binary, ranked array<int>"
)
_SEED_BYTES = 8
_ANCHOR_CHUNK_BYTES = 1 << 17
_MERGE_CHUNK_BYTES = 1 << 18


class _WindowRuns(NamedTuple):
    """Parallel arrays of runs. Run `i` covers windows [`start[i]`, `end[i]`) of text `row[i]`, anchored at `pivot[i]`."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    pivot: np.ndarray
    anchor: np.ndarray


def count_anchor_positions(width: int) -> int:
    """Return the number of possible anchor offsets in a window, which is also the maximum windows per run."""
    return max((width - _SEED_BYTES + 1) // 2, 1)


def list_anchors(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the anchors of text segments as `ANCHOR_SCHEMA` rows.

    Adjacent runs with equal anchors, as in periodic text, are merged into one row.
    """
    for segments in arrays.iter_chunks(batches, "data", _ANCHOR_CHUNK_BYTES):
        data, offsets = arrays.concat_bytes(segments["data"])
        runs = _compute_runs(data, offsets, width)
        boundaries = arrays.find_run_boundaries(runs.row, runs.anchor)
        first, last = boundaries[:-1], boundaries[1:] - 1
        window_columns = _to_document_windows(
            segments, offsets, runs.row[first], runs.start[first], runs.end[last]
        )
        yield pa.record_batch(
            {
                **window_columns,
                "anchor": runs.anchor[first],
                "runs": np.diff(boundaries).astype(np.int32),
            }
        )


def search_shards(
    batches: Iterator[pa.RecordBatch], width: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack passages into shards, search each with a suffix array, and yield `SHARD_RESULT_SCHEMA` rows.

    Rows with null `data` are windows that repeat within their shard. The other rows are runs whose anchor also
    occurs in another shard, with their bytes and their part of the suffix array. A run is omitted if it contains
    only duplicates of windows in other such runs.
    """
    for shard in arrays.iter_chunks(batches, "data", shard_bytes):
        data, offsets = arrays.concat_bytes(shard["data"])
        runs = _compute_runs(data, offsets, width)
        rank, is_repeated, is_first = _compare_windows(
            data, arrays.concat_ranges(runs.start, runs.end), width
        )
        yield _find_shard_repeats(shard, offsets, np.flatnonzero(is_repeated))
        distinct_before = arrays.sizes_to_offsets(is_first)
        needs_merge = _occurs_in_other_shards(
            runs.anchor, shard["anchors"].flatten()
        ) & (distinct_before[runs.end] > distinct_before[runs.start])
        yield _build_sorted_runs(
            shard,
            data,
            offsets,
            _WindowRuns(*(field[needs_merge] for field in runs)),
            rank,
            width,
        )


def merge_runs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs of each anchor and yield the unmatched windows as `WINDOW_SCHEMA` rows."""
    for runs in arrays.iter_group_chunks(batches, "anchor", "data", _MERGE_CHUNK_BYTES):
        data, offsets = arrays.concat_bytes(runs["data"])
        boundaries = arrays.find_run_boundaries(runs["anchor"].to_numpy())
        row = np.repeat(np.arange(len(runs)), runs["ranked"].value_lengths())
        first_row = np.repeat(boundaries[:-1], np.diff(boundaries))[row]
        start = offsets[row] + runs["ranked"].flatten().to_numpy()
        # Prefix keys with an anchor index so the n-th runs of all anchors form one sorted run and merge in one call.
        anchor_prefix = first_row.astype(">u4").view(np.uint8).reshape(-1, 4)
        keys = np.hstack(
            [
                anchor_prefix,
                sliding_window_view(np.frombuffer(data, np.uint8), width)[start],
            ]
        )
        run_index = row - first_row
        order = np.argsort(run_index, kind="stable")
        sorted_runs = np.split(
            order, arrays.find_run_boundaries(run_index[order])[1:-1]
        )
        is_unmatched = ~find_cross_run_matches(
            keys.view(f"S{width + 4}").ravel(), sorted_runs
        ) & (runs["copies"].to_numpy()[row] == 1)
        spans = arrays.find_covered_spans(
            row[is_unmatched], start[is_unmatched], start[is_unmatched] + 1
        )
        yield pa.record_batch(_to_document_windows(runs, offsets, *spans))


def cut_windows(texts: pa.Array, votes: pa.ListArray, width: int) -> pa.StructArray:
    """Remove windows whose `votes` have a positive sum, and return the removed spans and the remaining bytes."""
    data, offsets = arrays.concat_bytes(texts)
    row = np.repeat(np.arange(len(texts)), votes.value_lengths().fill_null(0))
    row, start, end = arrays.find_covered_spans(
        row, *(field.to_numpy() for field in votes.flatten().flatten())
    )
    row, start, end = arrays.find_covered_spans(row, start, end + width - 1)
    retained_ranges = zip(
        [0, *(offsets[row] + end)], [*(offsets[row] + start), len(data)]
    )
    removed_before = arrays.sizes_to_offsets(end - start)[
        np.searchsorted(row, np.arange(len(offsets)))
    ]
    buffers = [
        (offsets - removed_before).astype(np.int32),
        b"".join(data[left:right] for left, right in retained_ranges),
    ]
    return arrays.make_struct_array(
        spans=arrays.group_values_by_row(
            row, arrays.make_struct_array(start=start, end=end), len(texts)
        ),
        kept=pa.Array.from_buffers(
            pa.binary(), len(texts), [None, *map(pa.py_buffer, buffers)]
        ),
    )


def _compute_runs(data: bytes, offsets: np.ndarray, width: int) -> _WindowRuns:
    """Group windows into runs, choosing anchors by mod-sampling.

    The anchor offset is the position of a window's minimum 8-byte hash, modulo `count_anchor_positions(width)`.
    """
    n_positions = count_anchor_positions(width)
    seed_bytes = min(width, _SEED_BYTES)
    min_hashes = (sliding_uint64(data) & LOW_BYTE_MASKS[seed_bytes]) * GOLDEN_GAMMA
    min_hashes &= ~LOW_BYTE_MASKS[4]
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    n_covered = 1
    n_seeds = min(2 * n_positions, width - seed_bytes + 1)
    while n_covered < n_seeds:
        shift = min(n_covered, n_seeds - n_covered)
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        n_covered += shift
    pivot = min_hashes.astype(np.int32)
    pivot -= np.int32(n_positions) * (
        pivot - np.arange(len(pivot), dtype=np.int32) >= n_positions
    )
    start = np.union1d(np.flatnonzero(pivot[1:] != pivot[:-1]) + 1, offsets[:-1])
    row = np.searchsorted(offsets[:-1], start, "right") - 1
    end = np.minimum(np.append(start[1:], len(data)), offsets[row + 1] - width + 1)
    row, start, end = (field[start < end] for field in (row, start, end))
    pivot = pivot[start].astype(np.int64)
    return _WindowRuns(
        row,
        start,
        end,
        pivot,
        hash_spans(data, pivot, pivot + width - n_positions + 1).view(np.int64),
    )


def _compare_windows(
    data: bytes, windows: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's suffix array rank, duplicate flag and first-occurrence flag, indexed by byte position."""
    order = build_suffix_array(data, width)
    group_ids = np.cumsum(compute_lcp_array(data, order, width) < width)
    is_window, is_repeated, is_first = np.zeros((3, len(data)), bool)
    is_window[windows] = True
    window_ranks = np.flatnonzero(is_window[order])
    order = order[window_ranks]
    boundaries = arrays.find_run_boundaries(group_ids[window_ranks])
    rank = np.zeros(len(data), np.int64)
    rank[order] = window_ranks
    is_repeated[order] = np.repeat(np.diff(boundaries) > 1, np.diff(boundaries))
    is_first[np.minimum.reduceat(order, boundaries[:-1])] = True
    return rank, is_repeated, is_first


def _occurs_in_other_shards(anchors: np.ndarray, totals: pa.StructArray) -> np.ndarray:
    """Return a mask of the runs whose anchor has more runs in the whole corpus than in this shard."""
    unique_anchors, first_index = np.unique(
        totals.field("anchor").to_numpy(), return_index=True
    )
    anchor_index = np.searchsorted(unique_anchors, anchors)
    return (
        np.bincount(anchor_index, minlength=len(unique_anchors))
        < totals.field("total").to_numpy()[first_index]
    )[anchor_index]


def _find_shard_repeats(
    shard: pa.RecordBatch, offsets: np.ndarray, windows: np.ndarray
) -> pa.RecordBatch:
    row = np.repeat(np.arange(len(shard)), np.diff(np.searchsorted(windows, offsets)))
    boundaries = arrays.find_run_boundaries(row, windows - np.arange(len(windows)))
    first, last = boundaries[:-1], boundaries[1:] - 1
    unused_fields = {
        "anchor": pa.int64(),
        "pivot": pa.int32(),
        "data": pa.binary(),
        "ranked": pa.list_(pa.int32()),
    }
    nulls = {name: pa.nulls(len(first), dtype) for name, dtype in unused_fields.items()}
    return pa.record_batch(
        _to_document_windows(
            shard, offsets, row[first], windows[first], windows[last] + 1
        )
        | nulls
    )


def _build_sorted_runs(
    shard: pa.RecordBatch,
    data: bytes,
    offsets: np.ndarray,
    runs: _WindowRuns,
    rank: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    windows = arrays.concat_ranges(runs.start, runs.end)
    run_index = np.repeat(np.arange(len(runs.row)), runs.end - runs.start)
    sorted_offsets = (
        windows[np.argsort(run_index << 32 | rank[windows])] - runs.start[run_index]
    )
    return pa.record_batch(
        {
            **_to_document_windows(shard, offsets, runs.row, runs.start, runs.end),
            "anchor": runs.anchor,
            "pivot": (runs.pivot - runs.start).astype(np.int32),
            "data": arrays.substrings(data, runs.start, runs.end + width - 1),
            "ranked": arrays.group_values_by_row(
                run_index, pa.array(sorted_offsets, pa.int32()), len(runs.row)
            ),
        }
    )


def _to_document_windows(
    texts: pa.RecordBatch,
    offsets: np.ndarray,
    row: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> dict:
    """Convert positions in the concatenated `texts` to document-relative `WINDOW_SCHEMA` columns."""
    shift = texts["start"].to_numpy()[row] - offsets[row]
    return {
        "doc_id": texts["doc_id"].take(row),
        "edition": texts["edition"].take(row),
        "start": (start + shift).astype(np.int32),
        "end": (end + shift).astype(np.int32),
    }
