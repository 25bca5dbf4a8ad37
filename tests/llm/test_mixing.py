from __future__ import annotations

import random

import numpy as np
import pytest

from fairstop.llm import plans
from fairstop.llm.mixing import (
    MixtureConfig,
    fit_sampling_rates,
    mix_documents,
    compute_temperature_weights,
)
from tests.llm.building import (
    collect_by_id,
    make_documents_df,
    random_text,
    uses_python_udf,
)


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with a large domain, a small domain and 50/50 mixed documents, plus labelled examples.

    A third of the corpus rows share one source.
    """
    rng = random.Random(1)
    news, law = (random_text(rng, 30).split() for _ in range(2))
    word_lists = [news * 2] * 7 + [law * 2] * 2 + [news + law]
    docs = make_documents_df(
        spark,
        [" ".join(words) for words in word_lists * 60],
        source=["hot", "a", "b", "hot", "c", None] * 100,
    )
    return docs, make_documents_df(
        spark,
        [" ".join(news), " ".join(law), "x", None],
        domain=["news", "law", None, "law"],
    )


def test_expected_tokens_match_domain_and_source_targets(corpus):
    rates_df = fit_sampling_rates(
        *corpus,
        MixtureConfig(
            {"news": 2, "law": 3}, {"hot": 1, "a": 4, None: 5}, size=1.5, max_rate=20
        ),
    )
    rows = sorted(rates_df.collect())
    token_shares = np.array([row.rate * row.n_tokens for row in rows]) / (
        1.5 * 600 * 60
    )
    assert token_shares @ np.array([row.posterior for row in rows]) == pytest.approx(
        [0.4, 0.6], abs=0.005
    )
    assert [token_shares[::3].sum(), token_shares[1::6].sum()] == pytest.approx(
        [0.1, 0.4], abs=0.005
    )
    assert rows[0].posterior[0] > 0.99 and rows[9].posterior == pytest.approx(
        [0.5, 0.5]
    )
    assert (
        all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rows)
        and rows[0].rate == rows[30].rate
    )
    assert sum(row.copies for row in rows) == pytest.approx(
        900, rel=0.05
    ) and not uses_python_udf(rates_df)


def test_infeasible_targets_clamp_rates_to_bounds(corpus):
    docs, labelled_df = corpus
    mixed_df = mix_documents(
        docs,
        labelled_df,
        MixtureConfig({"news": 0, "law": 1, "unseen": 1}, size=9, max_rate=2),
    )
    assert mixed_df.columns == docs.columns
    assert sorted(row.doc_id for row in mixed_df.collect()) == sorted(
        [i for i in range(600) if i % 10 >= 7] * 2
    )


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    empty_labelled_df = make_documents_df(spark, [], domain=[])
    config = MixtureConfig({"a": 1, "b": 1})
    docs = make_documents_df(
        spark,
        [None, " ", "a b", "a b", "a", "w " * 300_000],
        [1, 2, 3, 3, None, 4],
        source=[None] * 6,
    )
    rows = collect_by_id(fit_sampling_rates(docs, empty_labelled_df, config))
    assert {doc_id: (row.n_tokens, row.rate) for doc_id, row in rows.items()} == {
        1: (0, 0),
        2: (0, 0),
        3: (4, 1),
        4: (300_000, 1),
    }
    assert mix_documents(docs.limit(0), empty_labelled_df, config).collect() == []
    with pytest.raises(ValueError):
        MixtureConfig({"a": 0})


def test_temperature_weights_group_rare_values(corpus):
    assert compute_temperature_weights(corpus[0], "source", most=3) == pytest.approx(
        {"hot": 200**0.5, "a": 10, None: 300**0.5}
    )


def test_plan_rebalances_ground_truth_languages(spark, data_dir):
    docs = plans.read_table(spark, data_dir, "documents")
    joined_df = (
        plans.mixing_rates(spark, data_dir)
        .join(docs, "doc_id")
        .selectExpr("lang", "rate * n_tokens AS tokens")
    )
    tokens = dict(joined_df.groupBy("lang").sum().collect())
    weights = compute_temperature_weights(docs, "lang", 10)
    for lang, weight in weights.items():
        assert tokens[lang] / sum(tokens.values()) == pytest.approx(
            weight / sum(weights.values()), abs=0.03
        )
