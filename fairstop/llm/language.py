"""Word-based language identification with backoff to character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean over its known n-grams, using the largest n-gram size that has a match. A language that lacks
a word or n-gram gets a fixed penalty for it. The score of a text is the mean over all its words.

Words are lowercased runs of Unicode letters and marks. They are padded with a blank on each side for n-gram
extraction.
"""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fairstop.llm import arrays
from fairstop.llm.frames import make_text_udf
from fairstop.llm.hashing import LOW_BYTE_MASKS, mix64, sliding_uint64, hash_spans
from fairstop.operators.joins import lookup_join
from fairstop.operators.sizing import repartition_if_small
from fairstop.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

UNDETERMINED = "und"
# Characters are encoded in two bytes, so an n-gram of up to four characters fits in a 64-bit key without hashing.
_MAX_NGRAM_SIZE = 4
_WHOLE_WORD = 0
_CHUNK_BYTES = 2 << 20
_SMOOTHING_COUNT = 0.5
_PACKED_ENTRIES_SCHEMA = (
    "lang string, size int, total long, keys binary, frequencies binary"
)


class LanguageModel(NamedTuple):
    """Per-language word and n-gram frequency tables.

    `tables[language, size]` holds sorted keys and their log frequencies: words for size 0, n-grams otherwise.
    """

    languages: list[str]
    tables: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]]
    penalty: float


def train_language_model(
    docs: DataFrame, max_entries: int = 4_000_000
) -> LanguageModel:
    """Train a model on the full `text` of every row of `docs` with a non-null `lang`.

    All words and n-grams are counted, including those in duplicate rows. To bound its size, the model keeps at most
    `max_entries` of them, the most frequent per language and n-gram size. Rarer words are scored by their n-grams.
    """
    labelled_docs = repartition_if_small(docs.select("lang", "text")).where(
        "lang IS NOT NULL"
    )
    word_counts = materialize(
        _sum_counts(
            labelled_docs.mapInArrow(
                _count_words, "lang string, word binary, count long"
            )
        )
    )
    features = word_counts.mapInArrow(
        _count_features, "lang string, size int, key long, count long"
    )
    feature_counts = materialize(_sum_counts(features))
    histogram, metrics = materialize_with_metrics(
        feature_counts.groupBy("lang", "size", "count").agg(
            F.count("*").alias("entries")
        ),
        languages=F.size(F.collect_set("lang")),
    )
    max_table_entries = max_entries // max(
        metrics["languages"] * (_MAX_NGRAM_SIZE + 1), 1
    )
    cumulative_entries = F.sum("entries").over(
        Window.partitionBy("lang", "size").orderBy(F.desc("count"))
    )
    cutoffs = (
        histogram.withColumn("fits", cumulative_entries <= max_table_entries)
        .groupBy("lang", "size")
        .agg(
            F.expr("min(if(fits, count, NULL)) AS least"),
            F.expr("sum(count * entries) AS total"),
        )
    )
    top_features = lookup_join(
        feature_counts, cutoffs, ["lang", "size"], "inner"
    ).where("count >= least")
    model = _build_model(
        top_features.mapInArrow(_pack_entries, _PACKED_ENTRIES_SCHEMA).collect()
    )
    drop_materialized(word_counts, feature_counts, histogram)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, the predicted `language` of its full text, and a softmax `score` from 0 to 1.

    The result is `UNDETERMINED` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the language with more training words. Duplicate rows and null ids are preserved.
    """
    return (
        repartition_if_small(docs.select("doc_id", "text"))
        .select("doc_id", _predict_language(docs, model))
        .select("doc_id", "verdict.*")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.35,
) -> DataFrame:
    """Keep rows identified as one of `languages` (default: all in the model) with a score of at least `min_score`."""
    is_target_language = F.col("verdict.language").isin(
        model.languages if languages is None else languages
    )
    predictions = repartition_if_small(docs).select(
        F.struct("*").alias("doc"), _predict_language(docs, model)
    )
    return predictions.where(
        is_target_language & (F.col("verdict.score") >= min_score)
    ).select("doc.*")


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    identify_udf = make_text_udf(
        partial(_identify_batch, shared=broadcast_model),
        "language string, score double",
        _CHUNK_BYTES,
    )
    return identify_udf("text").alias("verdict")


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*counts.columns[:-1]).agg(F.sum("count").alias("count"))


def _pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one row per language and n-gram size, using 12 bytes per entry."""
    for entries in filter(len, batches):
        entries = entries.sort_by([("lang", "ascending"), ("size", "ascending")])
        boundaries = arrays.find_run_boundaries(
            entries["lang"].dictionary_encode().indices.to_numpy(),
            entries["size"].to_numpy(),
        )
        log_freqs = np.log(
            entries["count"].to_numpy() / entries["total"].to_numpy()
        ).astype(np.float32)
        packed = entries.select(["lang", "size", "total"]).take(boundaries[:-1])
        for name, values in (
            ("keys", entries["key"].to_numpy()),
            ("frequencies", log_freqs),
        ):
            packed = packed.append_column(
                name,
                pa.array(
                    [part.tobytes() for part in np.split(values, boundaries[1:-1])]
                ),
            )
        yield packed


def _build_model(packed_rows: list[Row]) -> LanguageModel:
    rows_by_table, tables = defaultdict(list), {}
    for row in packed_rows:
        rows_by_table[row.lang, row.size].append(row)
    for table_key, table_rows in rows_by_table.items():
        keys = np.frombuffer(b"".join(row.keys for row in table_rows), np.int64)
        order = np.argsort(keys)
        tables[table_key] = (
            keys[order],
            np.frombuffer(b"".join(row.frequencies for row in table_rows), np.float32)[
                order
            ],
        )
    word_totals = {
        row.lang: row.total for row in packed_rows if row.size == _WHOLE_WORD
    }
    languages = sorted(
        {row.lang for row in packed_rows},
        key=lambda language: (-word_totals.get(language, 0), language),
    )
    return LanguageModel(
        languages,
        tables,
        math.log(_SMOOTHING_COUNT / max((row.total for row in packed_rows), default=1)),
    )


def _normalize_code_point(code_point: int) -> int:
    character = chr(code_point)
    return (
        ord(character.lower()[0]) % 0xFFFF + 1
        if unicodedata.category(character)[0] in "LM"
        else 0
    )


def _tokenize_words(
    texts: pa.Array,
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized characters of `texts` and each word's row index and byte range, including padding."""
    decoded = [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    code_points = np.frombuffer(
        " ".join(["", *decoded, ""]).encode("utf-32-le"), np.int32
    )
    lookup_table = np.zeros(max(code_points.max() + 1, 128), np.uint16)
    alphabet = [*range(128), *pd.unique(code_points[code_points >= 128]).tolist()]
    lookup_table[alphabet] = [
        _normalize_code_point(code_point) for code_point in alphabet
    ]
    normalized = lookup_table.take(code_points)
    boundaries = np.flatnonzero(np.diff(normalized > 0))
    row_offsets = np.searchsorted(
        boundaries[::2], arrays.sizes_to_offsets([len(text) + 1 for text in decoded])
    )
    return (
        normalized.tobytes(),
        np.repeat(np.arange(len(texts)), np.diff(row_offsets)),
        2 * boundaries[::2],
        2 * boundaries[1::2] + 4,
    )


def _compute_word_keys(data: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return hash_spans(data, start + 2, end - 2).view(np.int64)


def _compute_ngram_keys(
    data: bytes, start: np.ndarray, end: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and key of each n-gram in the given words."""
    ngram_counts = np.maximum((end - start) // 2 - size + 1, 0)
    keys = (
        sliding_uint64(data)[
            2 * arrays.concat_ranges(start // 2, start // 2 + ngram_counts)
        ]
        & LOW_BYTE_MASKS[2 * size]
    )
    return np.repeat(np.arange(len(start)), ngram_counts), keys.view(np.int64)


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each key, and the index of one occurrence of each distinct key."""
    codes, unique_keys = pd.factorize(keys)
    unique_idx = np.empty(len(unique_keys), np.int64)
    unique_idx[codes] = np.arange(len(keys))
    return codes, unique_idx


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in arrays.iter_chunks(batches, "text", _CHUNK_BYTES):
        data, row_idx, start, end = _tokenize_words(docs["text"])
        language_hashes = mix64(
            docs["lang"].dictionary_encode().indices.to_numpy().astype(np.uint64)
        ).view(np.int64)
        codes, unique_idx = _factorize(
            _compute_word_keys(data, start, end) + language_hashes[row_idx]
        )
        words = arrays.substrings(data, start[unique_idx], end[unique_idx])
        yield pa.record_batch(
            {
                "lang": docs["lang"].take(row_idx[unique_idx]),
                "word": words,
                "count": np.bincount(codes),
            }
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_chunks(batches, "word", _CHUNK_BYTES):
        for language in batch["lang"].unique():
            words = batch.filter(pc.equal(batch["lang"], language))
            data, offsets = arrays.concat_bytes(words["word"])
            for size in range(_MAX_NGRAM_SIZE + 1):
                word_idx, keys = _extract_features(
                    data, offsets[:-1], offsets[1:], size
                )
                codes, unique_idx = _factorize(keys)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(unique_idx)),
                        "size": np.full(len(unique_idx), size, np.int32),
                        "key": keys[unique_idx],
                        "count": np.bincount(
                            codes, words["count"].to_numpy()[word_idx]
                        ).astype(np.int64),
                    }
                )


def _extract_features(
    data: bytes, start: np.ndarray, end: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    if size == _WHOLE_WORD:
        return np.arange(len(start)), _compute_word_keys(data, start, end)
    return _compute_ngram_keys(data, start, end, size)


def _score_words(
    model: LanguageModel, data: bytes, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return a score matrix with one row per language and one column per word."""
    scores = np.full((len(model.languages), len(start)), model.penalty, np.float32)
    pending = np.arange(len(start))
    for size in (_WHOLE_WORD, *range(_MAX_NGRAM_SIZE, 0, -1)):
        word_idx, keys = _extract_features(data, start[pending], end[pending], size)
        codes, keys = pd.factorize(keys, sort=True)
        log_freqs = np.full(
            (len(model.languages), len(keys)), model.penalty, np.float32
        )
        is_known = np.zeros(len(keys), bool)
        for language, lang_log_freqs in zip(model.languages, log_freqs):
            if table := model.tables.get((language, size)):
                table_idx = arrays.find_sorted_indices(table[0], keys)
                lang_log_freqs[table_idx >= 0] = table[1][table_idx[table_idx >= 0]]
                is_known |= table_idx >= 0
        word_idx = word_idx[is_known[codes]]
        codes = codes[is_known[codes]]
        n_known = np.bincount(word_idx, minlength=len(pending))
        for lang_log_freqs, lang_scores in zip(log_freqs, scores):
            lang_scores[pending[n_known > 0]] = (
                np.bincount(word_idx, lang_log_freqs[codes], len(pending))[n_known > 0]
                / n_known[n_known > 0]
            )
        pending = pending[n_known == 0]
    return scores


def _identify_batch(texts: pa.Array, shared: Broadcast) -> pa.StructArray:
    model = LanguageModel(*shared.value)
    if not model.languages:
        return arrays.make_struct_array(
            language=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
        )
    data, row_idx, start, end = _tokenize_words(texts)
    codes, unique_idx = _factorize(_compute_word_keys(data, start, end))
    score_sums = [
        np.bincount(row_idx, lang_scores[codes], len(texts))
        for lang_scores in _score_words(model, data, start[unique_idx], end[unique_idx])
    ]
    mean_scores = np.stack(score_sums) / np.maximum(
        np.bincount(row_idx, minlength=len(texts)), 1
    )
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    return arrays.make_struct_array(
        language=np.where(
            has_letter,
            np.array(model.languages, object)[mean_scores.argmax(axis=0)],
            UNDETERMINED,
        ),
        score=has_letter / np.exp(mean_scores - mean_scores.max(axis=0)).sum(axis=0),
    )
