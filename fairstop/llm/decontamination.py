"""Detect and remove benchmark contamination in training documents.

The hashes of all benchmark word windows (n-grams) are broadcast, so the corpus is never shuffled. Tasks look up
every window of their documents and verify each hash match against the actual words to rule out collisions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.llm import arrays
from fairstop.llm.frames import make_text_udf
from fairstop.llm.hashing import build_prefilter, probe_prefilter, window_hashes
from fairstop.llm.words import ALPHANUMERIC, Words, split_words
from fairstop.operators.sizing import repartition_if_small
from fairstop.sources.scratch import drop_materialized, materialize

BROADCAST_BYTES = 8 << 20
_OVERLAP_SCHEMA = (
    "struct<n_words: long, item_ids: array<string>, "
    "spans: array<struct<first_word: long, end_word: long, start: long, end: long>>>"
)
_ITEM_OVERHEAD_BYTES = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find where `docs` match `window` consecutive words of a `benchmark` item (`item_id`, `text`).

    Returns, per row of `docs`: `doc_id`, `n_words`, `n_hit` (words covered by any match), `item_ids` (distinct,
    sorted as strings) and `spans`, the maximal runs of matched words as end-exclusive word and byte ranges.

    An item shorter than `window` is treated as one window. Null and empty texts have no words in either input. An
    item with a null ID produces matches but is not listed. Duplicate items have no effect, and documents that are
    duplicated or have null IDs are reported as is. A benchmark larger than `broadcast_bytes` is split into shards
    of that size and checked with one pass over the corpus per shard, which gives the same result.
    """
    overlap_df = _with_overlap(
        docs.select("doc_id", "text"), benchmark, window, broadcast_bytes
    )
    n_hit = "aggregate(overlap.spans, 0L, (total, span) -> total + span.end_word - span.first_word) AS n_hit"
    return overlap_df.selectExpr(
        "doc.doc_id", "overlap.n_words", n_hit, "overlap.item_ids", "overlap.spans"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` finds no matches."""
    return (
        _with_overlap(docs, benchmark, window, broadcast_bytes)
        .filter("size(overlap.spans) = 0")
        .select("doc.*")
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return all rows of `docs` with the `find_contamination` spans removed from `text`. Null text stays null."""
    overlap_df = _with_overlap(docs, benchmark, window, broadcast_bytes)
    cleaned_text = F.expr(
        """array_join(zip_with(
            array_prepend(overlap.spans.end, 0L), array_append(overlap.spans.start, bigint(octet_length(doc.text))),
            (after, before) -> string(substring(binary(doc.text), after + 1, before - after))), '')"""
    )
    text = F.when(F.size("overlap.spans") > 0, cleaned_text).otherwise(
        F.col("doc.text")
    )
    return overlap_df.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Pack each row into a `doc` struct and add an `overlap` column with its benchmark matches."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    overlap_df = repartition_if_small(docs).select(
        F.struct("*").alias("doc"), F.lit(None).cast(_OVERLAP_SCHEMA).alias("overlap")
    )
    previous_df, index = overlap_df, None
    for shard in _iter_benchmark_shards(benchmark, broadcast_bytes):
        if index is not None:
            overlap_df = materialize(overlap_df)
            drop_materialized(previous_df)
            index.destroy()
            previous_df = overlap_df
        index = docs.sparkSession.sparkContext.broadcast(
            _build_window_index(shard, window)
        )
        scan_udf = make_text_udf(partial(_scan, index=index), _OVERLAP_SCHEMA)
        overlap_df = overlap_df.withColumn("overlap", scan_udf("doc.text", "overlap"))
    return overlap_df


def _iter_benchmark_shards(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into shards whose measured size fits `max_bytes`. Items are never split."""
    items = (
        benchmark.selectExpr("string(item_id) AS item_id", "text")
        .filter("text != ''")
        .distinct()
    )
    item_bytes = F.expr(
        f"octet_length(text) + coalesce(octet_length(item_id), 0) + {_ITEM_OVERHEAD_BYTES}"
    )
    num_shards = 1
    while True:
        shard_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        shard_sizes = items.groupBy(shard_col).agg(
            F.sum(item_bytes).alias("size"), F.count("*").alias("items")
        )
        largest_shard_bytes = (
            shard_sizes.filter("items > 1").agg(F.max("size")).first()[0] or 0
        )
        if largest_shard_bytes <= max_bytes:
            return (
                items.filter(shard_col == shard_id).toArrow()
                for shard_id in range(num_shards)
            )
        num_shards = math.ceil(num_shards * largest_shard_bytes / max_bytes)


def _build_window_index(items: pa.Table, window: int) -> dict:
    """Index all windows of `items` by sorted hash, with the text and byte offsets needed to verify matches."""
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    word_hashes = words.hashes()
    item_width = np.minimum(words.counts(), window)
    widths = np.unique(item_width[item_width > 0]).tolist()
    hashes = np.zeros(len(word_hashes), np.uint64)
    is_window_start = np.zeros(len(word_hashes), bool)
    for width in widths:
        starts = np.flatnonzero(words.within_text(width))
        starts = starts[item_width[words.row[starts]] == width]
        hashes[starts], is_window_start[starts] = (
            window_hashes(word_hashes, width)[starts],
            True,
        )
    starts = np.flatnonzero(is_window_start)[np.argsort(hashes[is_window_start])]
    item_rows = words.row[starts]
    return {
        "widths": widths,
        "hashes": hashes[starts],
        "sieve": build_prefilter(hashes[starts]),
        "windows": np.stack(
            [
                item_rows,
                words.start[starts],
                words.end[starts + item_width[item_rows] - 1],
            ],
            1,
        ).astype(np.int32),
        "data": words.data,
        "item_ids": items["item_id"].to_pylist(),
    }


def _scan(texts: pa.Array, earlier: pa.StructArray, index: Broadcast) -> pa.StructArray:
    """Compute the overlap of `texts` with one benchmark shard and merge it with the results from `earlier` shards."""
    words = split_words(texts, ALPHANUMERIC)
    matches = []
    item_ids = [set() for _ in range(len(texts))]
    for row, overlap in enumerate(earlier.to_pylist()):
        if overlap:
            item_ids[row].update(overlap["item_ids"])
            matches += [
                (row, span["first_word"], span["end_word"]) for span in overlap["spans"]
            ]
    for window_start, width, matched_ids in _find_window_matches(words, index.value):
        row = words.row[window_start]
        item_ids[row] |= matched_ids
        matches.append(
            (
                row,
                window_start - words.first[row],
                window_start - words.first[row] + width,
            )
        )
    row, first_word, end_word = arrays.find_covered_spans(
        *np.array(matches, np.int64).reshape(-1, 3).T
    )
    spans = arrays.make_struct_array(
        first_word=first_word,
        end_word=end_word,
        start=words.start[words.first[row] + first_word] - words.origin[row],
        end=words.end[words.first[row] + end_word - 1] - words.origin[row],
    )
    return arrays.make_struct_array(
        n_words=words.counts(),
        item_ids=pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        spans=arrays.group_values_by_row(row, spans, len(texts)),
    )


def _find_window_matches(words: Words, index: dict) -> Iterator[tuple[int, int, set]]:
    """Yield the start index, width and item IDs of every window of `words` with an exact benchmark match."""
    word_hashes, match_cache = words.hashes(), {}
    for width in index["widths"]:
        hashes = window_hashes(word_hashes, width)
        candidates = probe_prefilter(index["sieve"], hashes)
        low, high = (
            np.searchsorted(index["hashes"], hashes[candidates], side)
            for side in ("left", "right")
        )
        is_hash_match = (low < high) & (
            words.row[candidates] == words.row[candidates + width - 1]
        )
        for window_start, first_entry, end_entry in np.stack(
            [candidates, low, high], 1
        )[is_hash_match].tolist():
            ngram = tuple(words.spelled(window_start, width))
            if ngram not in match_cache:
                match_cache[ngram] = {
                    index["item_ids"][item_row]
                    for item_row, start, end in index["windows"][
                        first_entry:end_entry
                    ].tolist()
                    if tuple(index["data"][start:end].split()) == ngram
                }
            if match_cache[ngram]:
                yield window_start, width, match_cache[ngram]
