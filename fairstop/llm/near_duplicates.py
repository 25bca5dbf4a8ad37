"""Near-duplicate clustering with SuperMinHash, LSH banding, exact Jaccard verification and union-find.

1. Documents with identical shingle sets are deduplicated to one canonical document.
2. Documents whose signatures match in a band share a bucket. Buckets with the same minimum id are merged into a
   candidate group (the `family` column), so a text is shuffled once per group rather than once per band.
3. A task verifies a block of one candidate group on the full shingle sets, clusters similar documents with
   union-find and emits one link per document. Candidate pairs are never materialized.
4. A candidate group too large for one block is hash-partitioned into blocks twice, with different salts, which
   connects large clusters of near-duplicates in linear time. If it still spans multiple components, the remaining
   pairs are resolved exactly by prefix filtering: similar sets must share one of their rarest shingles, and only
   documents in different components that do so are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairstop.llm import arrays
from fairstop.llm.frames import skew_aware_join, shuffle_files_freed, make_text_udf
from fairstop.llm.superminhash import (
    compute_band_keys,
    cluster_by_jaccard,
    build_shingle_sets,
    compute_signatures,
)
from fairstop.operators.graph.components import connected_components
from fairstop.operators.sizing import repartition_if_small
from fairstop.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

_SKETCH_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Words are split on ASCII whitespace, with A-Z lowercased. Each band has `band_rows` signature slots, and the
    number of bands is chosen so that a pair exactly at `threshold` is missed with at most `miss_probability`. A
    block holds about `block_documents` documents or `block_shingles` shingles, whichever limit is reached first.
    These two limits bound task memory without affecting recall.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 5
    miss_probability: float = 1e-6
    block_documents: int = 512
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_probability < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "Expected 0 < threshold <= 1, 0 < miss_probability < 1 and shingle_words > 0."
            )

    @property
    def bands(self) -> int:
        """The number of bands in a signature."""
        band_miss_probability = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_probability, band_miss_probability))
            if band_miss_probability
            else 1
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

    Two documents are linked if the Jaccard similarity of their full, untruncated shingle sets is at least the
    threshold. A text shorter than one shingle is treated as a single shingle. Null and blank texts have no shingles
    and are never linked. Rows with a null `doc_id` are dropped, and rows that share an id get the same component.
    """
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    sketch_udf = make_text_udf(
        partial(_compute_sketches, similarity=similarity),
        "n_shingles long, digest binary, buckets array<long>",
        _SKETCH_CHUNK_BYTES,
    )
    with shuffle_files_freed(docs.sparkSession):
        sketches = materialize(
            repartition_if_small(texts)
            .withColumn("sketch", sketch_udf("text"))
            .select("doc_id", "sketch.*")
        )
        shingle_counts = materialize(sketches.select("doc_id", "n_shingles"))
        canonicalized = _with_canonical_ids(sketches.filter("n_shingles > 0"))
        canonical_docs = canonicalized.filter("doc_id = original")
        links = _links(
            canonical_docs.selectExpr(
                "doc_id", "n_shingles", "explode(buckets) AS bucket"
            ),
            texts,
            similarity,
        )
        exact_duplicate_links = canonicalized.filter("doc_id != original").selectExpr(
            "doc_id AS src", "original AS dst"
        )
        components = _assign_component_ids(links.union(exact_duplicate_links))
        drop_materialized(sketches, canonicalized)
    grouped = shingle_counts.join(components, "doc_id", "left")
    return grouped.selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each `group_near_duplicates` component, breaking ties by lowest text."""
    representative_ids = (
        group_near_duplicates(docs, similarity)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    representatives = docs.select("doc_id", F.struct("*").alias("doc")).join(
        representative_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc.text"))
    return (
        representatives.withColumn("turn", row_number)
        .filter("turn = 1")
        .select("doc.*")
    )


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Add `original`, the minimum id among documents with the same shingle set."""
    digest_stats = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    duplicate_digests = materialize(digest_stats.filter("copies > 1"))
    joined = skew_aware_join(
        sketches, duplicate_digests, "digest", "copies"
    ).withColumn("original", F.coalesce("original", "doc_id"))
    canonicalized = materialize(joined.drop("digest", "copies"))
    drop_materialized(duplicate_digests)
    return canonicalized


def _links(
    bucket_entries: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return links (`src`, `dst`) that transitively connect every pair of similar documents sharing a bucket."""
    candidates = _build_candidate_groups(
        bucket_entries.withColumn("label", F.col("doc_id"))
    )
    # This is the only shuffle of the full corpus. Most documents are in no candidate group and are filtered out here.
    texts = materialize(
        texts.join(
            candidates.select("doc_id").distinct().hint("shuffle_hash"), "doc_id"
        )
    )
    group_sizes, metrics = materialize_with_metrics(
        candidates.groupBy("family").agg(
            F.count("*").alias("size"), _blocks(similarity).alias("blocks")
        ),
        most_blocks=F.max("blocks"),
    )
    candidates = skew_aware_join(candidates, group_sizes, "family", "size")
    salt_expr = "explode(sequence(1, least(blocks, 2))) AS deal"
    block_expr = "xxhash64(family, deal, pmod(xxhash64(doc_id, deal), blocks)) AS block"
    links = _verify(
        candidates.selectExpr("*", salt_expr).selectExpr("doc_id", block_expr),
        texts,
        similarity,
    )
    if (metrics["most_blocks"] or 0) > 1:
        multi_block_candidates = candidates.filter("blocks > 1").select(
            "family", "doc_id"
        )
        links = links.union(
            _find_remaining_links(multi_block_candidates, links, texts, similarity)
        )
    drop_materialized(texts, group_sizes)
    return links


def _build_candidate_groups(bucket_entries: DataFrame) -> DataFrame:
    """Return the members of each candidate group (`family`), built from buckets with more than one distinct `label`."""
    bucket_stats = bucket_entries.groupBy("bucket").agg(
        F.min("label").alias("family"),
        F.max("label").alias("last"),
        F.count("*").alias("size"),
    )
    multi_label_buckets = materialize(
        bucket_stats.filter("family != last").drop("last")
    )
    matched_entries = skew_aware_join(
        bucket_entries, multi_label_buckets, "bucket", "size"
    ).filter("family IS NOT NULL")
    candidates = materialize(
        matched_entries.select("family", "doc_id", "label", "n_shingles").distinct()
    )
    drop_materialized(multi_label_buckets)
    return candidates


def _blocks(similarity: SimilarityConfig, condition: str = "true") -> Column:
    """Return an aggregate expression for the number of blocks needed by the documents matching `condition`."""
    by_documents = f"count_if({condition}) / {similarity.block_documents}"
    by_shingles = f"sum(if({condition}, n_shingles, 0)) / {similarity.block_shingles}"
    return F.expr(
        f"least(ceil(greatest({by_documents}, {by_shingles})), count_if({condition}))"
    )


def _find_remaining_links(
    candidates: DataFrame,
    links: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return links for similar documents in the same candidate group that `links` does not yet connect."""
    labels = connected_components(links).withColumnRenamed("node", "doc_id")
    candidates = materialize(
        candidates.join(labels, "doc_id", "left").withColumn(
            "label", F.coalesce("label", "doc_id")
        )
    )
    group_stats = candidates.groupBy("family").agg(
        F.count("*").alias("size"), F.expr("min(label) < max(label) AS divided")
    )
    disconnected_groups, metrics = materialize_with_metrics(
        group_stats.filter("divided"), families=F.count("*")
    )
    if not metrics["families"]:
        return links.limit(0)
    unresolved_docs = (
        skew_aware_join(candidates, disconnected_groups, "family", "size")
        .filter("divided")
        .select("doc_id", "label")
        .distinct()
    )
    unresolved_docs = materialize(
        texts.join(unresolved_docs.hint("shuffle_hash"), "doc_id")
    )
    prefix_candidates = _build_candidate_groups(
        _select_prefix_shingles(unresolved_docs, similarity)
    )
    new_links = _verify(
        _build_comparison_blocks(prefix_candidates, similarity),
        unresolved_docs.drop("label"),
        similarity,
    )
    drop_materialized(
        candidates, disconnected_groups, unresolved_docs, prefix_candidates
    )
    return new_links


def _select_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's rarest shingles as `bucket`, enough that any similar document shares at least one."""
    shingle_udf = make_text_udf(
        partial(_compute_shingle_lists, width=similarity.shingle_words), "array<long>"
    )
    shingle_sets = materialize(
        texts.select("doc_id", "label", shingle_udf("text").alias("shingles"))
    )
    bucket_entries = shingle_sets.selectExpr(
        "doc_id",
        "label",
        "bigint(size(shingles)) AS n_shingles",
        "explode(shingles) AS bucket",
    )
    doc_frequencies = materialize(
        bucket_entries.groupBy("bucket")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared_shingles = skew_aware_join(
        bucket_entries, doc_frequencies, "bucket", "holders"
    ).filter("holders IS NOT NULL")
    # A similar set shares at least `threshold * n_shingles` shingles, so one of them must have at least that rank.
    frequency_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("holders"), "bucket")
    )
    is_in_prefix = F.col("place") >= F.floor(F.col("n_shingles") * similarity.threshold)
    prefix_shingles = materialize(
        shared_shingles.withColumn("place", frequency_rank)
        .filter(is_in_prefix)
        .select(*bucket_entries.columns)
    )
    drop_materialized(shingle_sets, doc_frequencies)
    return prefix_shingles


def _build_comparison_blocks(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign blocks so that every pair in a candidate group shares one, unless both have the group's majority label."""
    label_counts = candidates.groupBy("family", "label").count().groupBy("family")
    majority_labels = materialize(
        label_counts.agg(
            F.expr("max((count, label)).label AS major"), F.sum("count").alias("size")
        )
    )
    candidates = skew_aware_join(
        candidates, majority_labels, "family", "size"
    ).selectExpr(*candidates.columns, "label != major AS minor")
    n_minority_blocks = _blocks(similarity, "minor").alias("minors")
    n_majority_blocks = _blocks(similarity, "NOT minor").alias("majors")
    group_sizes = materialize(
        candidates.groupBy("family").agg(
            n_minority_blocks, n_majority_blocks, F.count("*").alias("size")
        )
    )
    own_block_expr = "if(minor, pmod(xxhash64(doc_id), minors), minors + pmod(xxhash64(doc_id), majors)) AS own"
    other_block_expr = (
        "explode(sequence(0, minors + if(minor, majors, 0) - 1)) AS other"
    )
    block_pairs = skew_aware_join(candidates, group_sizes, "family", "size").selectExpr(
        "family", "doc_id", own_block_expr, other_block_expr
    )
    # Self-pairs can be skipped: each minority block is paired with a majority block, which also covers its own pairs.
    block_expr = "xxhash64(family, least(own, other), greatest(own, other)) AS block"
    return block_pairs.filter("own != other").selectExpr("doc_id", block_expr)


def _verify(
    blocks: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    block_texts = (
        texts.join(blocks.hint("shuffle_hash"), "doc_id")
        .repartition("block")
        .sortWithinPartitions("block")
    )
    return materialize(
        block_texts.mapInArrow(
            partial(_link_blocks, similarity=similarity), "src long, dst long"
        )
    )


def _assign_component_ids(links: DataFrame) -> DataFrame:
    labels = materialize(
        connected_components(links).withColumnRenamed("node", "doc_id")
    )
    component_ids = materialize(
        labels.groupBy("label").agg(
            F.min("doc_id").alias("component_id"), F.count("*").alias("size")
        )
    )
    return skew_aware_join(labels, component_ids, "label", "size").select(
        "doc_id", "component_id"
    )


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.StructArray:
    shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
    n_bands = similarity.bands
    buckets = compute_band_keys(
        compute_signatures(shingle_sets, n_bands * similarity.band_rows), n_bands
    )
    return arrays.make_struct_array(
        n_shingles=[len(shingles) for shingles in shingle_sets],
        digest=[
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ],
        buckets=pa.FixedSizeListArray.from_arrays(buckets.ravel(), n_bands),
    )


def _compute_shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    return pa.array(
        [shingles.view(np.int64) for shingles in build_shingle_sets(texts, width)]
    )


def _link_blocks(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    threshold = Fraction(similarity.threshold).limit_denominator()
    for blocks in arrays.iter_group_chunks(batches, "block", "text"):
        doc_ids, shingle_sets = blocks["doc_id"].to_numpy(), build_shingle_sets(
            blocks["text"], similarity.shingle_words
        )
        boundaries = arrays.find_run_boundaries(blocks["block"].to_numpy())
        root_indices = [
            start + cluster_by_jaccard(shingle_sets[start:end], threshold)
            for start, end in zip(boundaries[:-1], boundaries[1:])
        ]
        root_ids = doc_ids[np.concatenate(root_indices)]
        yield pa.record_batch(
            {"src": doc_ids[doc_ids != root_ids], "dst": root_ids[doc_ids != root_ids]}
        )
