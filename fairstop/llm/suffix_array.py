"""Per-shard suffix array and longest common prefix (LCP) array construction, and cross-shard merging of sorted runs."""

from __future__ import annotations

import numpy as np

from fairstop.llm.hashing import sliding_uint64

# Two ranks and a position are packed into one 64-bit sort key.
MAX_SHARD_BYTES = (1 << 21) - 1


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return the suffix positions of `data`, sorted by at least the first `depth` bytes of each suffix.

    Uses Larsson-Sadakane prefix doubling. Suffixes with the same `h`-byte prefix form a group and share a rank.
    Sorting a group by the rank at offset `h` doubles `h`, and singleton groups are skipped in later passes.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard may hold {MAX_SHARD_BYTES} bytes, not {size}.")
    bits = max(size.bit_length(), 1)
    prefix_len = (63 - bits) // 8
    order = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    keys = (sliding_uint64(data)[:size].byteswap() >> (64 - 8 * prefix_len)).view(
        np.int64
    )
    while len(slots):
        keys = keys << bits | suffixes
        keys.sort()
        order[slots] = suffixes = keys & ((1 << bits) - 1)
        if prefix_len >= depth:
            break
        keys >>= bits
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        rank[suffixes] = group_rank = (
            np.maximum.accumulate(slots * is_group_start[:-1]) + 1
        )
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_rank[tied] << bits | rank.take(suffixes + prefix_len, mode="clip")
        prefix_len *= 2
    return order


def compute_lcp_array(data: bytes, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each suffix array entry and its predecessor, capped at `depth` bytes.

    As in Kasai's algorithm, suffixes are processed in text order. When a suffix and its predecessor both advance by
    one matching byte, their LCP decreases by one. Full comparisons are only needed where that recurrence breaks.
    """
    size = len(data)
    positions = np.arange(size)
    text = np.frombuffer(data + b"\0", np.uint8)
    predecessor = np.full(size, size)
    predecessor[order[1:]] = order[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[:-1] = (predecessor[1:] == predecessor[:-1] + 1) & (
        text[: size - 1] == text[predecessor[:-1]]
    )
    breaks = np.flatnonzero(~is_reducible)
    match_ends = breaks + _common_prefix_lengths(
        data, breaks, predecessor[breaks], depth
    )
    return np.minimum(
        np.repeat(match_ends, np.diff(breaks, prepend=-1)) - positions, depth
    )[order]


def find_cross_run_matches(keys: np.ndarray, runs: list[np.ndarray]) -> np.ndarray:
    """Return a mask of the `keys` that occur in more than one run.

    Each run lists the indices of distinct keys in ascending key order. Runs are merged pairwise, using binary
    search to find the insertion points of one run in the other.
    """
    matched = np.zeros(len(keys), bool)

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_keys, right_keys = keys[left], keys[right]
        insert_at = np.searchsorted(left_keys, right_keys)
        is_match = left_keys.take(insert_at, mode="clip") == right_keys
        matched[right[is_match]] = matched[left[insert_at[is_match]]] = True
        return np.insert(left, insert_at[~is_match], right[~is_match])

    while len(runs) > 1:
        unpaired = runs[len(runs) // 2 * 2 :]
        runs = [
            merge(left, right) for left, right in zip(runs[::2], runs[1::2])
        ] + unpaired
    return matched


def _common_prefix_lengths(
    data: bytes, first: np.ndarray, second: np.ndarray, depth: int
) -> np.ndarray:
    blocks = sliding_uint64(data)
    limit = np.minimum(len(data) - np.maximum(first, second), depth)
    length = np.zeros(len(first), np.int64)
    active = np.arange(len(first))
    for offset in range(0, depth, 8):
        difference = blocks[first[active] + offset] ^ blocks[second[active] + offset]
        length[active] += (
            np.bitwise_count(~difference & (difference - np.uint64(1))) // 8
        )
        active = active[(difference == 0) & (limit[active] > offset + 8)]
    return np.minimum(length, limit)
