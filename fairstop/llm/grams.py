"""Hashed word n-gram, skip-gram and stem features for a linear text classifier."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fairstop.llm import arrays
from fairstop.llm.hashing import GOLDEN_GAMMA, LOW_BYTE_MASKS, mix64, sliding_uint64
from fairstop.llm.words import ALPHANUMERIC, Words, split_words

MAX_STEM_BYTES = 8


@dataclass(frozen=True)
class NgramConfig:
    """Configuration for text feature extraction.

    Each entry in `shapes` defines an n-gram as word offsets from its first word: by default unigrams, bigrams and
    1-skip bigrams. Words are also truncated to each prefix length in `stem_bytes`, so that inflected forms of a word
    share features. Unrelated words can share a stem too, so each occurrence of a stem in a text (first, second and
    so on, up to `stem_uses`) is a separate feature.
    """

    shapes: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2))
    stem_bytes: tuple[int, ...] = (4, 5, 6, 7, 8)
    stem_uses: int = 3

    def __post_init__(self) -> None:
        if not self.shapes or not all(
            0 < size <= MAX_STEM_BYTES for size in self.stem_bytes
        ):
            raise ValueError(
                f"Expected at least one shape, and stems of 1 to {MAX_STEM_BYTES} bytes."
            )

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each feature type, yield the row index and hash of every occurrence in `texts`. Nulls are skipped."""
        words = split_words(texts, ALPHANUMERIC)
        yield from self._of_whole_words(words)
        yield from self._of_stems(words)

    def _of_whole_words(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        word_hashes = words.hashes()
        for shape_id, offsets in enumerate(self.shapes):
            in_bounds = words.within_text(offsets[-1] + 1)
            hashes = np.full(len(in_bounds), shape_id, np.uint64)
            for offset in offsets:
                hashes *= GOLDEN_GAMMA
                hashes += word_hashes[offset : offset + len(in_bounds)]
            yield words.row[: len(in_bounds)][in_bounds], hashes[in_bounds]

    def _of_stems(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        word_rows = words.row
        prefixes = sliding_uint64(words.data)[words.start]
        lengths = words.end - words.start
        # Sort each text's words lexicographically so that equal stems of any length are adjacent.
        order = np.flatnonzero(lengths >= min(self.stem_bytes, default=np.inf))
        order = order[np.lexsort([prefixes[order].byteswap(), word_rows[order]])]
        for size in sorted(self.stem_bytes):
            order = order[lengths[order] >= size]
            stem_rows = word_rows[order]
            stems = prefixes[order] & LOW_BYTE_MASKS[size]
            boundaries = arrays.find_run_boundaries(stem_rows, stems)
            run_starts = boundaries[:-1]
            counts = np.diff(boundaries)
            for occurrence in range(1, self.stem_uses + 1):
                run_starts = run_starts[counts >= occurrence]
                counts = counts[counts >= occurrence]
                yield stem_rows[run_starts], mix64(
                    mix64(stems[run_starts]) + np.uint64(occurrence)
                )
