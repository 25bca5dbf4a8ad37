"""Vectorized 64-bit hashing of byte strings and word n-grams."""

from __future__ import annotations

import numpy as np
import xxhash

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_VECTORIZED_BYTES = 128
_PREFILTER_BITS = 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset of `data`, including the end offset."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return the hash of `data[start[i]:end[i]]` for every `i`."""
    blocks = sliding_uint64(data)
    lengths = end - start
    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_GAMMA
        ^ (blocks[start] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _VECTORIZED_BYTES, 8):
        if not len(pending):
            break
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                blocks[start[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for span_idx in pending:
        hashes[span_idx] = xxhash.xxh3_64_intdigest(
            data[start[span_idx] : end[span_idx]]
        )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive `hashes`, indexed by the window's start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows] + np.uint64(width)
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return combined


def build_prefilter(hashes: np.ndarray) -> np.ndarray:
    """Build a table indexed by leading hash bits, so `probe_prefilter` can reject most non-members in one lookup."""
    n_bits = max(_PREFILTER_BITS, len(hashes).bit_length() + 3)
    prefilter = np.zeros(1 << n_bits, bool)
    prefilter[hashes >> (64 - n_bits)] = True
    return prefilter


def probe_prefilter(prefilter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of `hashes` that pass the prefilter. False positives are possible, false negatives are not."""
    return np.flatnonzero(
        prefilter[(hashes >> (65 - len(prefilter).bit_length())).view(np.int64)]
    )
