"""Shingling, SuperMinHash signatures, and exact Jaccard clustering within a bounded block of texts."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from fairstop.llm import arrays
from fairstop.llm.hashing import GOLDEN_GAMMA, mix64, window_hashes
from fairstop.llm.words import NON_SPACE, split_words
from fairstop.operators.graph.components import merge_groups

_UNSET = np.iinfo(np.uint64).max
_MAX_MATRIX_CELLS = 1 << 22


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct `width`-word shingles.

    A text with fewer than `width` words is treated as a single shingle.
    """
    words = split_words(texts, NON_SPACE)
    word_hashes = words.hashes()
    shingles = mix64(window_hashes(word_hashes, width))
    sets = []
    for first, count in zip(words.first.tolist(), words.counts().tolist()):
        if count >= width:
            text_shingles = np.sort(shingles[first : first + count - width + 1])
            sets.append(
                np.concatenate(
                    [
                        text_shingles[:1],
                        text_shingles[1:][text_shingles[1:] != text_shingles[:-1]],
                    ]
                )
            )
        else:
            sets.append(
                mix64(window_hashes(word_hashes[first : first + count], max(count, 1)))
            )
    return sets


def compute_signatures(sets: list[np.ndarray], n_slots: int) -> np.ndarray:
    """Return one SuperMinHash signature of `n_slots` values per set.

    Two signatures match in a slot with probability equal to the Jaccard similarity of their sets.

    In Ertl's SuperMinHash, each element seeds its own random permutation of the slots and generates a value
    between `level` and `level + 1` for the slot at position `level`. Each slot keeps its minimum value. An element
    therefore rarely supplies the minimum for two slots, which reduces variance. Processing of a set stops once all
    its slots are filled, since later levels can only produce larger values.
    """
    signatures = np.full((len(sets), n_slots), _UNSET)
    rng_state = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    unfinished = np.ones(len(sets), bool)
    permutations = offsets = None
    for level in range(n_slots):
        rng_state += GOLDEN_GAMMA
        random = mix64(rng_state)
        swap_index = level + (((random & 0xFFFFFF) * (n_slots - level)) >> 24).view(
            np.int64
        )
        if level == 0:
            slot = swap_index
        else:
            slot = permutations[offsets + swap_index]
            permutations[offsets + swap_index] = permutations[offsets + level]
        np.minimum.at(
            signatures.ravel(),
            set_ids * n_slots + slot,
            random >> 24 | np.uint64(level << 40),
        )
        unfinished[unfinished] = signatures[unfinished].max(axis=1) == _UNSET
        active = np.flatnonzero(unfinished[set_ids])
        if not len(active):
            break
        rng_state = rng_state[active]
        set_ids = set_ids[active]
        if level == 0:
            # Large sets finish at the first level, so only allocate permutations for the elements of small sets.
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(active)
            )
            offsets = np.arange(len(active)) * n_slots
            permutations[offsets + swap_index[active]] = 0
        else:
            offsets = offsets[active]
    return signatures


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Split each signature into `bands` equal bands and return one LSH bucket key per band."""
    salted = mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return salted.reshape(len(signatures), bands, -1).sum(axis=2).view(np.int64)


def cluster_by_jaccard(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets are linked if their exact Jaccard similarity is at least `threshold`.
    """
    sizes = np.array([len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    frequencies = np.diff(arrays.find_run_boundaries(elements[order]))
    set_ids = set_ids[np.repeat(frequencies > 1, frequencies)]
    frequencies = frequencies[frequencies > 1]
    column = np.repeat(np.arange(len(frequencies)), frequencies)
    # Prune sets whose overlap with all other sets combined is too small to reach the threshold with any one of them.
    is_candidate = (
        np.bincount(set_ids, minlength=len(sets)) * threshold.denominator
        >= sizes * threshold.numerator
    )
    candidates = np.flatnonzero(is_candidate)
    entry_mask = is_candidate[set_ids]
    intersection = _count_intersections(
        np.searchsorted(candidates, set_ids[entry_mask]),
        column[entry_mask],
        len(candidates),
    )
    union = sizes[candidates, None] + sizes[candidates] - intersection
    left, right = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    return merge_groups(np.arange(len(sets)), candidates[left], candidates[right])


def _count_intersections(
    row: np.ndarray, column: np.ndarray, n_rows: int
) -> np.ndarray:
    """Count the columns shared by each pair of rows in a binary matrix, given in COO format sorted by column."""
    counts = np.zeros((n_rows, n_rows), np.int64)
    boundaries = arrays.find_run_boundaries(
        column // max(_MAX_MATRIX_CELLS // max(n_rows, 1), 1)
    )
    for start, end in zip(boundaries[:-1], boundaries[1:]):
        block = np.zeros((n_rows, column[end - 1] - column[start] + 1), np.float32)
        block[row[start:end], column[start:end] - column[start]] = 1
        counts += (block @ block.T).astype(np.int64)
    return counts
