"""Resampling a corpus to target mixture weights with soft domain assignment, using only DataFrame operations.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the domains. Its
tokens count towards each domain in proportion to that posterior, and in full towards its source. Projected
gradient descent then fits one sampling rate per document, minimizing the squared error between the expected and
target token counts of all domains and sources. Tokens are whitespace-delimited words.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstop.llm.frames import deterministic_uniform
from fairstop.operators.sizing import repartition_if_small
from fairstop.sources.scratch import drop_materialized, materialize

MAX_DOMAINS = 64
MAX_SOURCES = 1000
_WORD_BUCKETS = 1 << 15
_STEP_SIZE = 2 / 3
_STEPS_PER_CHECKPOINT = 8
_LOG_ZERO = -1e9


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition of the mixed corpus. Weights need not sum to one.

    If `sources` is omitted, only the domains have targets. In `sources`, the key None covers null and unlisted
    sources, which otherwise get zero weight. `size` is the target token count relative to the input corpus, and
    `max_rate` is the maximum expected number of copies of a document. The log-likelihood of a longer text is scaled
    down to `evidence_words` average words, which keeps the posterior of a multi-domain text soft. The fit converges
    when a step changes no domain or source total by more than `tolerance` times that group's available tokens.
    """

    domains: Mapping[str | None, float]
    sources: Mapping[str | None, float] | None = None
    size: float = 1.0
    max_rate: float = 4.0
    evidence_words: int = 20
    tolerance: float = 1e-3
    seed: int = 0

    def __post_init__(self) -> None:
        for weights, max_weights in (
            (self.domains, MAX_DOMAINS),
            (self.sources or {None: 1}, MAX_SOURCES),
        ):
            if (
                len(weights) > max_weights
                or not sum(weights.values()) > 0
                or min(weights.values()) < 0
            ):
                raise ValueError(
                    f"Expected at most {max_weights} weights, none negative and not all zero."
                )
        if min(self.size, self.max_rate, self.tolerance) <= 0:
            raise ValueError("size, max_rate and tolerance must be positive.")


def compute_temperature_weights(
    docs: DataFrame, column: str, most: int, temperature: float = 2.0
) -> dict[str | None, float]:
    """Return up to `most` temperature sampling weights for the values of `column`: row count ** (1 / `temperature`).

    Nulls and values outside the `most - 1` most frequent are grouped under the key None.
    """
    value_counts = (
        docs.groupBy(F.col(column).cast("string").alias("name"))
        .count()
        .filter("name IS NOT NULL")
    )
    group_sizes = dict(
        value_counts.orderBy(F.desc("count"), "name").limit(most - 1).collect()
    )
    if other_count := docs.count() - sum(group_sizes.values()):
        group_sizes[None] = other_count
    return {name: size ** (1 / temperature) for name, size in group_sizes.items()} or {
        None: 1.0
    }


def fit_sampling_rates(
    docs: DataFrame, labelled_docs: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Fit a sampling rate for each document in `docs` (`doc_id`, `text`, `source`) to match `mixture`.

    The domain classifier is trained on `labelled_docs` (`text`, `domain`). Returns one row per `doc_id` with
    `n_tokens`, `posterior` (in the order of `mixture.domains`), `rate` and `copies`. `copies` is the rate after
    stochastic rounding, with a draw that depends only on the id and the seed.

    Rows with a null id are dropped, and rows that share an id are treated as one document with all their tokens.
    Null and blank texts get rate 0. Labelled rows outside `mixture.domains` are ignored; a null domain maps to the
    key None. A domain with no training words gets no documents, unless no domain has any, in which case the
    posterior is uniform. Infeasible targets are approximated as closely as possible, and equivalent documents get
    equal rates.
    """
    source_names = [*(name for name in mixture.sources or () if name is not None), None]
    source_position = F.array_position(
        F.lit(source_names).cast("array<string>"), F.col("source").cast("string")
    )
    source_idx = (
        F.coalesce(F.nullif(source_position, F.lit(0)), F.lit(len(source_names))) - 1
    )
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", "text", source_idx.cast("int").alias("source")
    )
    posteriors = materialize(_compute_posteriors(texts, labelled_docs, mixture))
    fitted = _run_gradient_descent(posteriors, source_names, mixture)
    copies = F.floor(
        F.col("rate") + deterministic_uniform("doc_id", F.lit(mixture.seed))
    )
    return fitted.select(
        "doc_id", "n_tokens", "posterior", "rate", copies.alias("copies")
    )


def mix_documents(
    docs: DataFrame, labelled_docs: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Resample `docs`, emitting each row `copies` times as computed by `fit_sampling_rates`."""
    copy_counts = (
        fit_sampling_rates(docs, labelled_docs, mixture)
        .filter("copies > 0")
        .select("doc_id", "copies")
    )
    sampled_docs = docs.select("doc_id", F.struct("*").alias("doc")).join(
        copy_counts.hint("shuffle_hash"), "doc_id"
    )
    return sampled_docs.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc.*"
    )


def _hash_words_to_buckets(texts: DataFrame) -> DataFrame:
    """Explode `text` into one row per word with its hash `bucket`. A text with no words yields one null bucket."""
    words = repartition_if_small(texts).withColumn(
        "word", F.explode_outer(F.regexp_extract_all("text", F.lit(r"\S+"), 0))
    )
    bucket = F.when(
        F.col("word").isNotNull(), F.pmod(F.hash("word"), F.lit(_WORD_BUCKETS))
    )
    return words.withColumn("bucket", bucket).drop("text", "word")


def _compute_posteriors(
    texts: DataFrame, labelled_docs: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Train the naive Bayes classifier and return each document's `source`, `n_tokens` and `posterior`."""
    domain_indices = range(len(mixture.domains))
    domain_name = F.col("domain").cast("string")
    domain_idx = F.coalesce(
        *(
            F.when(domain_name.eqNullSafe(domain), idx)
            for idx, domain in enumerate(mixture.domains)
        )
    )
    examples = labelled_docs.select("text", domain_idx.alias("domain")).filter(
        "domain IS NOT NULL"
    )
    bucket_counts = materialize(
        _hash_words_to_buckets(examples)
        .groupBy("domain", "bucket")
        .count()
        .filter("bucket IS NOT NULL")
    )
    word_totals = dict(bucket_counts.groupBy("domain").sum("count").collect())
    # With add-one smoothing, each word adds log(count + 1) - log(total words + buckets) to a domain's log-likelihood.
    model = bucket_counts.groupBy("bucket").agg(
        *(
            F.expr(f"sum(if(domain = {idx}, log1p(count), 0)) AS d{idx}")
            for idx in domain_indices
        )
    )
    log_count_sums = (
        _hash_words_to_buckets(texts)
        .join(F.broadcast(model), "bucket", "left")
        .groupBy("doc_id")
        .agg(
            F.min("source").alias("source"),
            F.count("bucket").alias("n_tokens"),
            *(F.expr(f"sum(coalesce(d{idx}, 0)) AS d{idx}") for idx in domain_indices),
        )
    )
    evidence_scale = mixture.evidence_words / F.greatest(
        "n_tokens", F.lit(mixture.evidence_words)
    )

    def compute_logit(idx: int) -> Column:
        if idx not in word_totals:
            return F.lit(_LOG_ZERO)
        log_likelihood = F.col(f"d{idx}") - F.col("n_tokens") * math.log(
            word_totals[idx] + _WORD_BUCKETS
        )
        return math.log(word_totals[idx]) + evidence_scale * log_likelihood

    scored = log_count_sums.withColumn(
        "logits", F.array(*map(compute_logit, domain_indices))
    )
    scored = scored.withColumn(
        "odds", F.expr("transform(logits, own -> exp(own - array_max(logits)))")
    )
    posterior_expr = "transform(odds, own -> own / aggregate(odds, 0D, (sum, other) -> sum + other)) AS posterior"
    return scored.selectExpr("doc_id", "source", "n_tokens", posterior_expr)


def _run_gradient_descent(
    posteriors: DataFrame, source_names: Sequence[str | None], mixture: MixtureConfig
) -> DataFrame:
    """Add the fitted `rate` column. Each step runs one aggregation and collects only group totals to the driver.

    The loss is the sum over groups of (expected - target)^2 / available tokens. A document's per-token gradient is
    the relative excess of the groups it belongs to. Domains and sources each add at most 1 to the curvature of the
    loss, so any step size below 1 converges.
    """
    n_domains = len(mixture.domains)
    n_sources = len(source_names)
    available = _sum_expected_tokens(
        posteriors.withColumn("rate", F.lit(1.0)), n_domains, n_sources
    )
    weight_lists = list(mixture.domains.values()), [
        (mixture.sources or {None: 1}).get(name, 0) for name in source_names
    ]
    target = (
        np.concatenate([np.divide(weights, sum(weights)) for weights in weight_lists])
        * mixture.size
        * available[:n_domains].sum()
    )
    step_sizes = np.repeat(
        [_STEP_SIZE, _STEP_SIZE if mixture.sources else 0], [n_domains, n_sources]
    )
    scale = np.maximum(available, 1)
    initial_rate = min(mixture.size, mixture.max_rate)
    checkpoint = posteriors
    rate = F.lit(float(initial_rate))
    expected = available * initial_rate
    n_steps = 0
    while True:
        group_updates = (step_sizes * (target - expected) / scale).tolist()
        rate_update = (
            sum(
                F.col("posterior")[idx] * group_updates[idx] for idx in range(n_domains)
            )
            + F.lit(group_updates[n_domains:])[F.col("source")]
        )
        rate = F.least(
            F.greatest(rate + rate_update, F.lit(0.0)), F.lit(float(mixture.max_rate))
        )
        fitted = checkpoint.withColumn(
            "rate", F.when(F.col("n_tokens") > 0, rate).otherwise(0.0)
        )
        prev_expected = expected
        expected = _sum_expected_tokens(fitted, n_domains, n_sources)
        if (np.abs(expected - prev_expected) <= mixture.tolerance * scale).all():
            return fitted
        n_steps += 1
        if n_steps % _STEPS_PER_CHECKPOINT == 0:
            prev_checkpoint = checkpoint
            checkpoint = materialize(fitted)
            rate = F.col("rate")
            drop_materialized(prev_checkpoint)


def _sum_expected_tokens(
    doc_rates: DataFrame, n_domains: int, n_sources: int
) -> np.ndarray:
    """Return the expected token count of each domain, followed by that of each source."""
    token_sums = (
        F.expr(f"sum(rate * n_tokens * posterior[{idx}])") for idx in range(n_domains)
    )
    totals = np.zeros((n_sources, n_domains))
    for source_idx, *domain_totals in (
        doc_rates.groupBy("source").agg(*token_sums).collect()
    ):
        totals[source_idx] = domain_totals
    return np.concatenate([totals.sum(axis=0), totals.sum(axis=1)])
