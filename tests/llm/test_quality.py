from __future__ import annotations

import itertools
import math
import random
from fractions import Fraction

import pytest

from fairstop.llm import quality
from fairstop.sources.scratch import materialize
from tests.llm.building import (
    collect_by_id,
    make_documents_df,
    random_text,
    uses_python_udf,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_text_metrics_match_hand_computed_counts(spark):
    texts = [
        "a b c x a b c",
        "a a a a",
        "é# <b>\n\n \n \né# <b>\né# <b> ",
        None,
        "w " * 300_000,
    ]
    rows = collect_by_id(
        quality.compute_text_metrics(make_documents_df(spark, texts, lang=[None] * 5))
    )
    expected = [
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (6, 15, 9, 1, 6),
        (0, 0, 0, 0, 0),
        (300_000, 300_000, 0, 0, 300_000),
    ]
    assert [rows[i][2:7] for i in range(5)] == expected


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(num_repeated, num_distinct):
        return " ".join(["x"] * num_repeated + [f"w{i}" for i in range(num_distinct)])

    docs_df = make_documents_df(
        spark,
        [make_text(0, 49), make_text(0, 50), make_text(25, 25), make_text(26, 25)],
        lang=["en"] * 4,
    )
    assert [
        row.base_failed for row in quality.compute_text_metrics(docs_df).collect()
    ] == [True, False, False, True]
    assert not uses_python_udf(quality.compute_text_metrics(docs_df))


def test_binomial_bound_is_exact(spark):
    def exact_bound(n, rate=Fraction(1, 20)):
        cdf = itertools.accumulate(
            math.comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(n + 1)
        )
        num_within_alpha = len(
            list(itertools.takewhile(lambda p: p <= Fraction(1, 100), cdf))
        )
        return num_within_alpha - 1 if num_within_alpha else None

    sample_sizes = [0, 1, 89, 90, 500, 4000]
    bounds_df = quality.compute_max_failures(
        spark.createDataFrame([(n,) for n in sample_sizes], "n long"), "n", 0.05, 0.01
    )
    assert (
        dict(bounds_df.collect()) == {n: exact_bound(n) for n in sample_sizes}
        and exact_bound(89) is None
        and exact_bound(90) == 0
    )


def test_cutoffs_retain_good_documents_per_stratum_and_require_enough_labels(spark):
    rng = random.Random(1)

    def make_text(symbol_rate):
        return " ".join(
            word + "#" * (rng.random() < symbol_rate)
            for word in random_text(rng, 80).split()
        )

    # A high symbol rate indicates low quality in prose but is normal in code.
    profiles = [("prose", 0.01, 1)] * 4 + [("prose", 0.5, 0)] + [("code", 0.5, 1)] * 3
    rows = profiles * 200 + [(None, 0.01, 1), (None, 0.5, 0), (None, 0.01, 1)] * 10
    docs_df = make_documents_df(
        spark,
        [make_text(symbol_rate) for _, symbol_rate, _ in rows],
        lang=[lang for lang, _, _ in rows],
    )
    label_rows = [(i, label) for i, (_, _, label) in enumerate(rows) if i >= 800]
    metrics_df = materialize(quality.compute_text_metrics(docs_df))
    rules = quality.calibrate_rules(
        metrics_df, labels(spark, label_rows * 2 + [(0, None), (None, 1)])
    )
    results = collect_by_id(quality.apply_rules(metrics_df, rules))

    def retention_rate(profile):
        verdicts = [results[i].kept for i in range(800) if rows[i] == profile]
        return sum(verdicts) / len(verdicts)

    assert (
        retention_rate(profiles[0]) >= 0.95
        and retention_rate(profiles[-1]) >= 0.95
        and retention_rate(profiles[4]) == 0
    )
    assert all(
        row.good_rejected <= row.tolerated < 0.05 * row.n_good
        for row in rules.cutoffs.collect()
    )
    assert all(results[i].kept and results[i].cutoff is None for i in range(1600, 1630))


@pytest.mark.parametrize("texts", [[], ["a", "a", None]])
def test_empty_tables_duplicate_rows_and_null_ids(spark, texts):
    docs_df = make_documents_df(spark, texts, [1, 1, None][: len(texts)], lang=texts)
    assert [
        row.kept
        for row in quality.evaluate_quality(docs_df, labels(spark, [])).collect()
    ] == [False] * len(texts)
