"""Vectorized word splitting for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fairstop.llm.arrays import concat_bytes
from fairstop.llm.hashing import hash_spans

_SPACE_BYTE = ord(" ")
_ASCII = [bytes([code]) for code in range(128)]


def build_translation_table(separators: bytes, fold_case: bool = True) -> bytes:
    """Build a byte translation table that maps `separators` to spaces and optionally lowercases A-Z."""
    table = bytes(_SPACE_BYTE if code in separators else code for code in range(256))
    return table.lower() if fold_case else table


# All of these translation tables treat non-ASCII characters as word characters.
NON_SPACE = build_translation_table(b"".join(char for char in _ASCII if char.isspace()))
ALPHANUMERIC = build_translation_table(
    b"".join(char for char in _ASCII if not char.isalnum())
)
ALPHABETIC = build_translation_table(
    b"".join(char for char in _ASCII if not char.isalpha())
)


class Words(NamedTuple):
    """Word spans for a batch of texts. Word `i` is `data[start[i]:end[i]]` and belongs to text `row[i]`.

    Text `r` starts at byte offset `origin[r]` of `data` and contains the words from `first[r]` up to `first[r + 1]`.
    """

    data: bytes
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    origin: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.start, self.end)

    def within_text(self, width: int) -> np.ndarray:
        """Return a mask of the sliding windows of `width` words that lie within a single text."""
        end_rows = self.row[width - 1 :]
        return self.row[: len(end_rows)] == end_rows

    def spelled(self, start_index: int, count: int) -> list[bytes]:
        """Return the bytes of `count` consecutive words, beginning with the word at `start_index`."""
        return self.data[
            self.start[start_index] : self.end[start_index + count - 1]
        ].split()


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Split `texts` into words using a `table` from `build_translation_table`. Null texts have no words."""
    data, text_offsets = concat_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b" ")
    )
    data = data.translate(table)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != _SPACE_BYTE, prepend=False)
    )
    start = boundaries[::2].copy()
    end = boundaries[1::2].copy()
    first_word_indices = np.searchsorted(start, text_offsets)
    return Words(
        data,
        start,
        end,
        np.repeat(np.arange(len(texts)), np.diff(first_word_indices)),
        text_offsets,
        first_word_indices,
    )
