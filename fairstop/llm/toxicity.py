"""Toxicity scoring by logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

Features are binary, so a few insults weigh as much in a long text as in a short one. Features keep their full
64-bit hash: with a small number of hash buckets, a long benign text would collide with some toxic feature. Unigrams
are also stemmed (see `grams`), which catches forms of an insult that are absent from the training data.

A feature is selected if it is significantly more frequent in toxic texts, and its value scales with that
evidence, so spurious n-grams do not dominate the optimizer. The L1 penalty keeps the broadcast weights sparse.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.llm import arrays
from fairstop.llm.frames import sample_within_budget, shuffle_files_freed, make_text_udf
from fairstop.llm.ftrl import Ftrl, sigmoid
from fairstop.llm.grams import NgramConfig
from fairstop.llm.hashing import build_prefilter, probe_prefilter
from fairstop.operators.sizing import repartition_if_small
from fairstop.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

_WILSON_Z_SCORE = 2.5


class ToxicityModel(NamedTuple):
    """A linear model over sorted feature `hashes`. A text's log odds are `bias` plus the `weights` of its features."""

    grams: NgramConfig
    hashes: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    examples: DataFrame,
    grams: NgramConfig = NgramConfig(),
    optimizer: Ftrl = Ftrl(),
    max_features: int = 1_000_000,
    min_value: float = 0.05,
    shard_entries: int = 8_000_000,
) -> ToxicityModel:
    """Train a model on the full `text` of all `examples` with a non-null `toxic` label, where 1 means toxic.

    At most `max_features` features, the most frequent in toxic texts, are considered, which bounds the model size.
    Features with a value below `min_value` are dropped: with many examples, even a weak correlation with text length
    or language becomes significant. The examples are hash-partitioned into shards of about `shard_entries` feature
    occurrences; each shard is fitted independently and the weights are averaged.

    Rows are deduplicated, and null texts are treated as empty. If either class is missing, every text scores the
    smoothed fraction of toxic examples.
    """
    # Materialize in two steps, so that upstream shuffle files are freed before the deduplication shuffle.
    with shuffle_files_freed(examples.sparkSession):
        labeled_df = examples.filter("toxic IS NOT NULL").selectExpr(
            "coalesce(text, '') AS text", "toxic = 1 AS toxic"
        )
        labeled_df = materialize(labeled_df)
        texts, counts = materialize_with_metrics(
            labeled_df.distinct(), toxic=F.count_if("toxic"), all=F.count("*")
        )
        drop_materialized(labeled_df)
    hashes = np.empty(0, np.uint64)
    weights = np.log([(counts["toxic"] + 1) / (counts["all"] - counts["toxic"] + 1)])
    if 0 < counts["toxic"] < counts["all"]:
        candidates = _select_candidate_features(
            repartition_if_small(texts).filter("toxic"), grams, max_features
        )
        hashes, values, num_entries = _compute_feature_values(
            repartition_if_small(texts),
            grams,
            candidates,
            counts["toxic"] / counts["all"],
            min_value,
        )
        num_shards = math.ceil((num_entries + counts["all"]) / shard_entries)
        weights = _fit(
            repartition_if_small(texts), grams, hashes, values, optimizer, num_shards
        )
    drop_materialized(texts)
    nonzero_indices = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        grams, hashes[nonzero_indices], weights[nonzero_indices], float(weights[-1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the full text is toxic, for each row of `docs`.

    Null and empty texts are scored from the bias alone. Duplicate rows and null ids are preserved.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.hashes, build_prefilter(model.hashes), model.weights)
    )
    score_udf = make_text_udf(
        partial(_score, grams=model.grams, shared=shared, bias=model.bias), "double"
    )
    return repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", score_udf("text").alias("score")
    )


def _select_candidate_features(
    toxic_df: DataFrame, grams: NgramConfig, max_features: int
) -> np.ndarray:
    """Return the sorted hashes of the features with the highest document frequency (at least 2) in toxic texts."""
    features_udf = make_text_udf(partial(_hash_features, grams=grams), "array<long>")
    hashes_df = toxic_df.select(features_udf("text").alias("features")).select(
        F.explode("features").alias("hash")
    )
    counts_df = materialize(hashes_df.groupBy("hash").count().filter("count > 1"))
    top_features = sample_within_budget(
        counts_df, 1 / F.col("count"), F.lit(1), max_features
    ).toArrow()
    drop_materialized(counts_df)
    return np.sort(top_features["hash"].to_numpy().view(np.uint64))


def _compute_feature_values(
    texts: DataFrame,
    grams: NgramConfig,
    candidates: np.ndarray,
    base_rate: float,
    min_value: float,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the sorted hashes, values and total occurrence count of the `candidates` valued above `min_value`.

    A value is the Wilson lower bound on a feature's toxic rate, rescaled from [`base_rate`, 1] to [0, 1].
    """
    shared = texts.sparkSession.sparkContext.broadcast(
        (candidates, build_prefilter(candidates))
    )
    count_fn = partial(_count_features, grams=grams, shared=shared)
    partial_counts_df = texts.mapInArrow(
        count_fn, "feature long, toxic long, total long"
    )
    counts_df = partial_counts_df.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    toxic = F.col("toxic")
    total = F.col("total")
    z = _WILSON_Z_SCORE
    lower_bound = (
        toxic + z**2 / 2 - z * F.sqrt(toxic * (1 - toxic / total) + z**2 / 4)
    ) / (total + z**2)
    values_df = counts_df.withColumn(
        "value", (lower_bound - base_rate) / (1 - base_rate)
    ).filter(F.col("value") > min_value)
    selected = (
        values_df.selectExpr(
            "int(feature) AS feature", "float(value) AS value", "total"
        )
        .toArrow()
        .sort_by("feature")
    )
    shared.destroy()
    return (
        candidates[selected["feature"].to_numpy()],
        selected["value"].to_numpy(),
        int(selected["total"].to_numpy().sum()),
    )


def _fit(
    texts: DataFrame,
    grams: NgramConfig,
    hashes: np.ndarray,
    values: np.ndarray,
    optimizer: Ftrl,
    num_shards: int,
) -> np.ndarray:
    """Fit the model and return each feature's contribution to the log odds, followed by the bias."""
    sc = texts.sparkSession.sparkContext
    values = np.append(values, 1.0)
    shared = sc.broadcast((hashes, build_prefilter(hashes)))
    shared_values = sc.broadcast(values)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("digest", "ascending"), ("toxic", "ascending")])
        features = shard["features"].combine_chunks()
        offsets = arrays.sizes_to_offsets(features.value_lengths())
        weights = optimizer.fit(
            offsets,
            features.flatten().to_numpy(),
            shared_values.value,
            shard["toxic"].to_numpy(),
        )
        return pa.table(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    indices_udf = make_text_udf(
        partial(_lookup_feature_indices, grams=grams, shared=shared), "array<int>"
    )
    features_df = texts.select(
        F.xxhash64("text").alias("digest"),
        "toxic",
        indices_udf("text").alias("features"),
    )
    with_bias = F.array_append("features", len(hashes))
    sharded_df = features_df.withColumns(
        {"features": with_bias, "shard": F.pmod("digest", F.lit(num_shards))}
    )
    weights_df = sharded_df.groupBy("shard").applyInArrow(
        fit_shard, "feature long, weight double"
    )
    feature_indices, weight_sums = (
        weights_df.groupBy("feature").sum("weight").toArrow().columns
    )
    shared.destroy()
    shared_values.destroy()
    return values * np.bincount(
        feature_indices.to_numpy(), weight_sums.to_numpy() / num_shards, len(values)
    )


def _match_known_features(
    texts: pa.Array, grams: NgramConfig, known_hashes: np.ndarray, prefilter: np.ndarray
) -> tuple:
    """Return the sorted, distinct (row, index into `known_hashes`) pairs of matching features, as two arrays."""
    pairs = []
    for rows, hashes in grams.of(texts):
        candidates = probe_prefilter(prefilter, hashes)
        # Look up the hashes in sorted order for better CPU cache locality.
        candidates = candidates[np.argsort(hashes[candidates])]
        feature_indices = arrays.find_sorted_indices(known_hashes, hashes[candidates])
        pairs.append((rows[candidates] << 32 | feature_indices)[feature_indices >= 0])
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[arrays.find_run_boundaries(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_features(
    batches: Iterator[pa.RecordBatch], grams: NgramConfig, shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and total texts that contain each known feature within one partition."""
    known_hashes, prefilter = shared.value
    toxic_counts, total_counts = np.zeros((2, len(known_hashes)), np.int64)
    for examples in arrays.iter_chunks(batches, "text"):
        rows, feature_indices = _match_known_features(
            examples["text"], grams, known_hashes, prefilter
        )
        np.add.at(total_counts, feature_indices, 1)
        np.add.at(
            toxic_counts,
            feature_indices[examples["toxic"].to_numpy(zero_copy_only=False)[rows]],
            1,
        )
    present = np.flatnonzero(total_counts)
    yield pa.record_batch(
        {
            "feature": present,
            "toxic": toxic_counts[present],
            "total": total_counts[present],
        }
    )


def _hash_features(texts: pa.Array, grams: NgramConfig) -> pa.Array:
    rows, hashes = map(np.concatenate, zip(*grams.of(texts)))
    order = np.lexsort([hashes, rows])
    order = order[arrays.find_run_boundaries(rows[order], hashes[order])[:-1]]
    return arrays.group_values_by_row(
        rows[order], pa.array(hashes[order].view(np.int64)), len(texts)
    )


def _lookup_feature_indices(
    texts: pa.Array, grams: NgramConfig, shared: Broadcast
) -> pa.Array:
    rows, feature_indices = _match_known_features(texts, grams, *shared.value)
    return arrays.group_values_by_row(rows, pa.array(feature_indices), len(texts))


def _score(
    texts: pa.Array, grams: NgramConfig, shared: Broadcast, bias: float
) -> pa.Array:
    hashes, prefilter, weights = shared.value
    rows, feature_indices = _match_known_features(texts, grams, hashes, prefilter)
    return pa.array(
        sigmoid(bias + np.bincount(rows, weights[feature_indices], len(texts)))
    )
