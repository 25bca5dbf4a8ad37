"""Batch encoding of texts into packed token ids using the `tokenizers` library."""

from __future__ import annotations

import itertools
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fairstop.llm import arrays

_WORD_CACHE_SIZE = 1_000_000
_LIBRARY_CHUNK_BYTES = 1 << 15
_TRAILING_PUNCTUATION = ".,;:!?"
# Outside Latin-1, normalization can split off a combining accent, which would merge with the trailing punctuation.
_PLAIN_WORD_PATTERN = rf"^\pL*[A-Za-zÀ-ÖØ-öø-ÿ][{_TRAILING_PUNCTUATION}]*$"
_PROBE_WORDS = (
    "Word. it's 's 2024 3.5 ... a-b Éa, Café!? \u0301e ΟΔΟΣ 日本語 🙂 NEW York:".split()
)


class Encoder:
    """Encodes texts, without special tokens, as little-endian unsigned ids followed by `end_id`.

    Many tokenizers discard whitespace and never merge across it. For those, each distinct word is encoded once and
    cached, which gives the same ids several times faster. If a tokenizer is also case-insensitive and splits off
    trailing punctuation, `Word,` and `word` share a cache entry. Both properties are detected using probe texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self.dtype = "<u2" if max(end_id, *vocabulary.values()) < 1 << 16 else "<u4"
        self._end = np.array([end_id], self.dtype).tobytes()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self.forget()
        self.by_word = self._gives_same_ids(self._remembered)
        self._shares_stems = self.by_word and self._gives_same_ids(self._by_stem)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Nulls are treated as empty strings."""
        texts = texts.cast(pa.string()).fill_null("")
        if self.by_word:
            ids = _encode_by_word(
                texts, self._by_stem if self._shares_stems else self._remembered
            )
        else:
            ids = self._by_library(texts)
        return pc.binary_join_element_wise(ids, self._end, b"")

    def forget(self) -> None:
        """Clear the word cache."""
        self._known, self._known_ids = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )

    def _gives_same_ids(self, encode_words: Callable[[pa.Array], pa.Array]) -> bool:
        separators = itertools.cycle([*string.whitespace, "  ", " \n\n"])
        pairs = [
            separator.join(pair)
            for separator, pair in zip(
                separators, itertools.product(_PROBE_WORDS, repeat=2)
            )
        ]
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array(
            [string.whitespace, *pairs, *added_tokens, *map(str.upper, added_tokens)]
        )
        return _encode_by_word(probes, encode_words).equals(self._by_library(probes))

    def _by_library(self, texts: pa.Array) -> pa.Array:
        packed = [pa.array([], pa.binary())]
        for chunk in arrays.iter_slices(texts, _LIBRARY_CHUNK_BYTES):
            ids = self._ids(texts[chunk].to_pylist())
            flat_ids = np.fromiter(itertools.chain.from_iterable(ids), self.dtype)
            packed.append(
                _pack_ids(
                    flat_ids,
                    arrays.sizes_to_offsets([len(token_ids) for token_ids in ids]),
                )
            )
        return pa.concat_arrays(packed)

    def _by_library_at_once(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words as one joined text, at half the cost, if end-of-word tokens mark every boundary."""
        packed = [pa.array([], pa.binary())]
        for chunk in arrays.iter_slices(words, _LIBRARY_CHUNK_BYTES):
            ids = np.array(
                self._ids([" ".join(words[chunk].to_pylist())])[0], self.dtype
            )
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            is_aligned = len(word_ends) == len(words[chunk])
            packed.append(
                _pack_ids(ids, np.append(0, word_ends))
                if is_aligned
                else self._by_library(words[chunk])
            )
        return pa.concat_arrays(packed)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _remembered(self, words: pa.Array) -> pa.Array:
        # Evict the newest cache entries, since the words seen first tend to be the most frequent.
        cached_words = self._known[:_WORD_CACHE_SIZE]
        cached_ids = self._known_ids[:_WORD_CACHE_SIZE]
        dict_encoded = words.dictionary_encode()
        batch_indices = (
            pc.index_in(cached_words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        new_words = dict_encoded.dictionary.take(misses)
        is_joinable = (
            pc.utf8_is_alpha(new_words).to_numpy(zero_copy_only=False)
            & self._ends_word.any()
        )
        cache_indices[np.append(misses[is_joinable], misses[~is_joinable])] = len(
            cached_words
        ) + np.arange(len(new_words))
        joinable_words = new_words.filter(is_joinable)
        other_words = new_words.filter(~is_joinable)
        self._known = pa.concat_arrays([cached_words, joinable_words, other_words])
        self._known_ids = pa.concat_arrays(
            [
                cached_ids,
                self._by_library_at_once(joinable_words),
                self._by_library(other_words),
            ]
        )
        return self._known_ids.take(cache_indices).take(dict_encoded.indices)

    def _by_stem(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain,
            pc.ascii_lower(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)),
            words,
        )
        data, offsets = arrays.concat_bytes(words)
        punctuation = arrays.substrings(
            data, offsets[:-1] + arrays.byte_lengths(stems), offsets[1:]
        ).cast(pa.string())
        ids = self._remembered(pa.concat_arrays([stems, punctuation]))
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    word_lists = pc.ascii_split_whitespace(texts)
    dict_encoded = word_lists.flatten().dictionary_encode()
    word_ids = encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, word_ids), b"")


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
