"""Quality filters with statistically guaranteed cutoffs, implemented with DataFrame operations only.

Each of the `SIGNALS` is converted to a z-score relative to the good documents, and a document's `severity` is
its highest z-score. A single cutoff on severity therefore sets a cutoff on every rule. Cutoffs are calibrated
per stratum with Learn then Test: one split of the labelled documents estimates the means and standard deviations,
and an exact binomial test on the holdout split certifies the cutoffs with a low enough false rejection rate.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairstop.llm.frames import deterministic_uniform
from fairstop.operators.joins import lookup_join
from fairstop.operators.sizing import repartition_if_small
from fairstop.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

# Signal name -> (SQL expression, minimum standard deviation). Higher values indicate lower quality.
SIGNALS = {
    "symbols": ("n_symbols / n_words", 0.01),
    "repeated_lines": ("n_dup_lines / n_lines", 0.02),
    "repeated_words": ("n_repeat_words / n_words", 0.02),
    "capitals": ("n_capitals / word_chars", 0.01),
    "non_letters": ("1 - n_letters / word_chars", 0.01),
    "long_words": ("word_chars / n_words", 0.1),
    "short_words": ("-word_chars / n_words", 0.1),
}
CUTOFFS = tuple(2 ** (step / 4) for step in range(4, 29))
_SCALE_FRACTION = 0.25
# Binomial probabilities more than this many standard deviations from the mean underflow a double.
_BINOMIAL_TAIL_SPAN = 40
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class QualityRules(NamedTuple):
    """Per-stratum signal statistics (`scales`), and the certified `cutoffs` with their holdout counts."""

    scales: DataFrame
    cutoffs: DataFrame


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
) -> DataFrame:
    """Compute text metrics for `docs`, calibrate the rules on the labelled subset, and apply them to every row."""
    metrics = materialize(compute_text_metrics(docs, stratum))
    return apply_rules(metrics, calibrate_rules(metrics, labels, max_false_rejection))


def compute_text_metrics(
    docs: DataFrame,
    stratum: str = "lang",
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return `doc_id`, `stratum` and full-text counts for each row of `docs`. Words are split on ASCII whitespace.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts the words
    covered by repeated word trigrams. `base_failed` flags texts that are too short or too repetitive, regardless
    of labels. Null texts and null strata are treated as empty strings. Duplicate rows and rows with a null ID
    are preserved.
    """
    texts = repartition_if_small(
        docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), "text")
    ).fillna("")
    tokenized = texts.select(
        "*",
        F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )
    # Sorting makes equal trigrams adjacent. The last two are null-padded, so they never match.
    trigrams = "arrays_zip(words, slice(words, 2, size(words)), slice(words, 3, size(words)), sequence(1, size(words)))"
    trigram_type = "array<struct<a: string, b: string, c: string, at: int>>"
    with_trigrams = tokenized.withColumn(
        "windows",
        F.expr(f"if(size(words) > 3, sort_array({trigrams}), array())").cast(
            trigram_type
        ),
    )
    repeated_positions = """flatten(filter(
        zip_with(windows, slice(windows, 2, size(windows)), (x, y) -> if(
            x.c = y.c AND x.b = y.b AND x.a = y.a, array(x.at, x.at + 1, x.at + 2, y.at, y.at + 1, y.at + 2), NULL)),
        places -> places IS NOT NULL))"""
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(F.expr(repeated_positions))),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_letters": F.length(F.regexp_replace("text", r"\P{L}+", "")),
    }
    metrics = with_trigrams.select(
        "doc_id",
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < min_words) | too_repetitive
    )


def calibrate_rules(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> QualityRules:
    """Calibrate cutoffs from the output of `compute_text_metrics` and `labels` (`doc_id`, `quality` 0 or 1).

    With probability `confidence`, simultaneously across all strata, the cutoff rejects at most
    `max_false_rejection` of the good documents that pass the base rules, provided the labelled ones are an
    independent sample of them. Cutoffs are tested in a fixed sequence from lenient to strict, with a Bonferroni
    correction across strata. The certified cutoff with the fewest holdout misclassifications is selected, and
    ties go to the most lenient.

    A stratum with too few labels to certify any cutoff gets none. Null labels are ignored. Duplicate documents
    are counted once, and a document is good if any of its labels is positive.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1.")
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("bool_or(quality = 1) AS good"))
    )
    labelled = materialize(
        metrics.filter("NOT base_failed").join(doc_labels, "doc_id").distinct()
    )
    in_fit_split = deterministic_uniform("doc_id") < _SCALE_FRACTION
    moments = (
        F.expr(
            f"struct(avg({expr}) AS mean, greatest(stddev_pop({expr}), {min_stddev}) AS deviation) AS {name}"
        )
        for name, (expr, min_stddev) in SIGNALS.items()
    )
    scales = materialize(
        labelled.filter(in_fit_split & F.col("good")).groupBy("stratum").agg(*moments)
    )
    candidates, observed = materialize_with_metrics(
        _with_severity(labelled.filter(~in_fit_split), scales)
        .filter("severity IS NOT NULL")
        .withColumn("cutoff", F.explode(F.lit(list(CUTOFFS))))
        .groupBy("stratum", "cutoff")
        .agg(
            F.expr("count_if(good) AS n_good"),
            F.expr("count_if(good AND severity > cutoff) AS good_rejected"),
            F.expr("count_if(NOT good AND severity <= cutoff) AS bad_kept"),
        ),
        trials=F.count("*"),
    )
    alpha = (1 - confidence) / max(observed["trials"] // len(CUTOFFS), 1)
    limits = compute_max_failures(
        candidates.select("n_good").distinct(), "n_good", max_false_rejection, alpha
    )
    certified = lookup_join(candidates, limits, "n_good", "inner").filter(
        "good_rejected <= tolerated"
    )
    rank_window = Window.partitionBy("stratum").orderBy(
        F.expr("good_rejected + bad_kept"), F.desc("cutoff")
    )
    cutoffs = materialize(
        certified.withColumn("rank", F.row_number().over(rank_window))
        .filter("rank = 1")
        .drop("rank")
    )
    drop_materialized(labelled, candidates)
    return QualityRules(scales, cutoffs)


def apply_rules(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Add `severity`, the stratum's `cutoff`, and `kept` (true if the row passes the base rules and any cutoff)."""
    scored = lookup_join(
        _with_severity(metrics, rules.scales),
        rules.cutoffs.select("stratum", "cutoff"),
        "stratum",
    )
    kept_expr = "NOT base_failed AND coalesce(severity <= cutoff, true) AS kept"
    return scored.selectExpr(*metrics.columns, "severity", "cutoff", kept_expr)


def compute_max_failures(
    sample_sizes: DataFrame, trials_col: str, rate: float, alpha: float
) -> DataFrame:
    """For each distinct n in `trials_col`, return `tolerated`: the largest k with P(Binomial(n, rate) <= k) <= alpha.

    It is null if no such k exists. The CDF is summed term by term, using the ratio between consecutive terms.
    """
    mean = F.col(trials_col) * rate
    margin = _BINOMIAL_TAIL_SPAN * (F.sqrt(mean * (1 - rate)) + 1)
    outcomes = F.sequence(
        F.greatest(F.floor(mean - margin), F.lit(0)),
        F.least(F.ceil(mean + margin), F.col(trials_col)),
    )
    full_window = Window.partitionBy(trials_col)
    running_window = full_window.orderBy("k")
    k = F.col("k")
    ratio = F.when(
        k > 0, (F.col(trials_col) - k + 1) / k * (rate / (1 - rate))
    ).otherwise(1.0)
    terms = sample_sizes.select(trials_col, F.explode(outcomes).alias("k")).withColumn(
        "log", F.sum(F.log(ratio)).over(running_window)
    )
    terms = terms.withColumn(
        "mass", F.exp(F.col("log") - F.max("log").over(full_window))
    )
    cdf = terms.withColumn(
        "tail", F.sum("mass").over(running_window) / F.sum("mass").over(full_window)
    )
    return cdf.groupBy(trials_col).agg(
        F.max(F.when(F.col("tail") <= alpha, k)).alias("tolerated")
    )


def _with_severity(metrics: DataFrame, scales: DataFrame) -> DataFrame:
    z_scores = ", ".join(
        f"({expr} - {name}.mean) / {name}.deviation"
        for name, (expr, _) in SIGNALS.items()
    )
    severity = f"if(n_words > 0, greatest({z_scores}), NULL) AS severity"
    return lookup_join(metrics, scales, "stratum").selectExpr(
        *metrics.columns, severity
    )
