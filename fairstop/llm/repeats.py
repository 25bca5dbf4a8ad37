"""Exact substring deduplication using suffix arrays.

1. A substring can only repeat if its anchor does (see `repeat_tasks` for terminology), so counting anchors
   filters out most of a corpus with no false negatives.
2. The remaining passages are partitioned into shards, with similar passages co-located. A suffix array is built
   for each shard, and its longest common prefix (LCP) array identifies the repeats within the shard.
3. If an anchor occurs in several shards, their suffix arrays are merged for that anchor by binary search.

Hashes are only used to select candidates. Every repeat is verified by comparing the actual bytes.
"""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairstop.llm import repeat_tasks as tasks
from fairstop.llm.frames import skew_aware_join, shuffle_files_freed, make_text_udf
from fairstop.llm.suffix_array import MAX_SHARD_BYTES
from fairstop.operators.sizing import repartition_if_small
from fairstop.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

# `edition` is a hash of the text, which distinguishes different texts with the same ID.
_DOCUMENT_KEY = ["doc_id", "edition"]
_RUN_SPLIT_FACTOR = 5


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 1 << 19,
    group_rows: int = 256,
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that occurs more than once in the corpus.

    Returns, per row of `docs`: `doc_id`, `n_bytes`, `spans` (the maximal removed byte ranges, end-exclusive) and
    `kept` (the remaining UTF-8 bytes). A span boundary may split a multi-byte character. All occurrences are removed,
    including overlapping ones and those in the same document. Matches never cross document boundaries.

    Null texts are treated as empty, and rows with a null `doc_id` are dropped. Each row is a separate document, so
    duplicate rows match each other. Long texts are searched in overlapping segments. `shard_bytes` limits the size
    of each suffix array and `group_rows` limits the rows per anchor sent to one task; neither affects the result.
    """
    if not 0 < min_bytes <= shard_bytes <= MAX_SHARD_BYTES:
        raise ValueError(f"Expected 0 < min_bytes <= shard_bytes <= {MAX_SHARD_BYTES}.")
    texts = repartition_if_small(
        docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    ).selectExpr(
        "bigint(doc_id) AS doc_id",
        "hash(text) AS edition",
        "binary(coalesce(text, '')) AS data",
    )
    with shuffle_files_freed(docs.sparkSession):
        shard_results = _search_shards(texts, min_bytes, shard_bytes, group_rows)
        unmatched = _merge_shards(
            shard_results.filter("data IS NOT NULL"), min_bytes, group_rows
        )
    # A window sent to the cross-shard merge counts as repeated unless the merge reports it as unmatched. This lets
    # the merge deduplicate any number of identical runs into one row without tracking their source locations.
    votes = shard_results.select(*unmatched.columns, F.lit(1).alias("vote")).union(
        unmatched.withColumn("vote", F.lit(-1))
    )
    votes_by_doc = votes.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_list(F.struct("start", "end", "vote")).alias("votes")
    )
    cut_windows_udf = make_text_udf(
        partial(tasks.cut_windows, width=min_bytes),
        "spans array<struct<start: long, end: long>>, kept binary",
    )
    return (
        texts.join(votes_by_doc.hint("shuffle_hash"), _DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            F.length("data").cast("long").alias("n_bytes"),
            cut_windows_udf("data", "votes").alias("cut"),
        )
        .select("doc_id", "n_bytes", "cut.*")
    )


def _search_shards(
    texts: DataFrame, width: int, shard_bytes: int, group_rows: int
) -> DataFrame:
    step = shard_bytes - width + 1
    segments = (
        texts.filter(F.length("data") >= width)
        .withColumn(
            "start", F.expr(f"explode(sequence(0, length(data) - {width}, {step}))")
        )
        .withColumn("data", F.expr(f"substring(data, start + 1, {shard_bytes})"))
    )
    anchors = materialize(
        segments.mapInArrow(
            partial(tasks.list_anchors, width=width), tasks.ANCHOR_SCHEMA
        )
    )
    totals = materialize(
        anchors.groupBy("anchor").agg(F.sum("runs").alias("total")).filter("total > 1")
    )
    shared = skew_aware_join(anchors.drop("runs"), totals, "anchor", "total").filter(
        "total IS NOT NULL"
    )
    passages = _extract_shared_passages(
        segments, shared.withColumn("piece", F.expr(f"start - start % {step}")), width
    )
    # Partition by minimum anchor, since passages that share it are usually duplicates. Salt hot keys to avoid skew.
    min_anchor = F.col("anchors")[0]
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.ceil(min_anchor.total / group_rows))
    partitioned = passages.withColumn(
        "family", F.xxhash64(min_anchor.anchor, salt)
    ).repartition("family")
    search = partial(tasks.search_shards, width=width, shard_bytes=shard_bytes)
    shard_results = materialize(
        partitioned.sortWithinPartitions("family").mapInArrow(
            search, tasks.SHARD_RESULT_SCHEMA
        )
    )
    drop_materialized(anchors, totals)
    return shard_results


def _extract_shared_passages(
    segments: DataFrame, shared: DataFrame, width: int
) -> DataFrame:
    """Return the location, bytes and sorted `anchors` of each maximal span of windows with shared anchors."""
    segment_key = [*_DOCUMENT_KEY, "piece"]
    window_spec = Window.partitionBy(*segment_key).orderBy("start")
    spans = (
        shared.withColumn("opens", F.col("start") > F.lag("end").over(window_spec))
        .withColumn("stretch", F.count_if("opens").over(window_spec))
        .groupBy(*segment_key, "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sort_array(F.collect_list(F.struct("anchor", "total"))).alias("anchors"),
        )
    )
    joined = segments.withColumnRenamed("start", "piece").join(
        spans.hint("shuffle_hash"), segment_key
    )
    passage_expr = (
        f"substring(data, start - piece + 1, end - start + {width - 1}) AS data"
    )
    return joined.selectExpr(*_DOCUMENT_KEY, "start", "anchors", passage_expr)


def _merge_shards(runs: DataFrame, width: int, group_rows: int) -> DataFrame:
    """Return the windows in `runs` that match no other window.

    Identical runs are deduplicated first. An anchor that still has more than `group_rows` runs is lengthened, which
    splits its runs across several anchors. In the worst case it grows to a full window and its runs collapse to one.
    """
    runs = runs.drop("end").withColumn("copies", F.lit(1))
    n_positions = tasks.count_anchor_positions(width)
    merge_inputs, materialized = [], []
    while True:
        location_aggs = (F.min(name).alias(name) for name in (*_DOCUMENT_KEY, "start"))
        identical_runs = runs.groupBy("anchor", "data", "pivot", "ranked")
        deduplicated = materialize(
            identical_runs.agg(F.sum("copies").alias("copies"), *location_aggs)
        )
        sizes = deduplicated.groupBy("anchor").agg(F.count("*").alias("size"))
        hot_anchors, observed = materialize_with_metrics(
            sizes.filter(F.col("size") > group_rows), anchors=F.count("*")
        )
        materialized += [deduplicated, hot_anchors]
        if not observed["anchors"] or n_positions == 1:
            merge_inputs.append(deduplicated)
            break
        with_size = skew_aware_join(deduplicated, hot_anchors, "anchor", "size")
        merge_inputs.append(with_size.filter("size IS NULL").drop("size"))
        n_positions = math.ceil(n_positions / _RUN_SPLIT_FACTOR)
        runs = _with_longer_anchors(
            with_size.filter("size IS NOT NULL"), width, n_positions
        )
    grouped = (
        reduce(DataFrame.unionByName, merge_inputs)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    unmatched = materialize(
        grouped.mapInArrow(partial(tasks.merge_runs, width=width), tasks.WINDOW_SCHEMA)
    )
    drop_materialized(*materialized)
    return unmatched


def _with_longer_anchors(runs: DataFrame, width: int, n_positions: int) -> DataFrame:
    """Split runs into parts of up to `n_positions` windows, aligned to the pivot.

    Each part's new anchor is the substring common to all windows of a full part.
    """
    last_start = f"(length(data) - {width})"
    parts = runs.withColumn(
        "part",
        F.expr(
            f"explode(sequence((pivot - {last_start}) DIV {n_positions}, pivot DIV {n_positions}))"
        ),
    )
    parts = parts.withColumn("core", F.expr(f"int(pivot - part * {n_positions})"))
    parts = parts.selectExpr(
        "*",
        f"greatest(core - {n_positions - 1}, 0) AS low",
        f"least(core, {last_start}) AS high",
    )
    return parts.selectExpr(
        *_DOCUMENT_KEY,
        "copies",
        "start + low AS start",
        "pivot - low AS pivot",
        f"xxhash64(part, substring(data, core + 1, {width - n_positions + 1})) AS anchor",
        f"substring(data, low + 1, high - low + {width}) AS data",
        "transform(filter(ranked, at -> at BETWEEN low AND high), at -> at - low) AS ranked",
    )
