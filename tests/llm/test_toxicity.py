from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fairstop.llm import plans
from fairstop.llm.ftrl import Ftrl
from fairstop.llm.grams import NgramConfig
from fairstop.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.building import make_documents_df, random_text


def make_labeled_df(spark, examples):
    texts, labels = zip(*examples) if examples else ((), ())
    return make_documents_df(spark, texts, toxic=labels).withColumn(
        "toxic", F.col("toxic").cast("int")
    )


def scores(spark, model, texts, ids=None):
    return [
        row.score
        for row in score_toxicity(make_documents_df(spark, texts, ids), model)
        .orderBy("doc_id")
        .collect()
    ]


def test_first_update_matches_closed_form_and_l1_zeroes_weights_with_small_gradients():
    optimizer = Ftrl(alpha=2, beta=1, l1=0.2, l2=0.1, passes=1, min_updates=1)
    weights = optimizer.fit(
        np.array([0, 2]), np.array([0, 1]), np.array([1.0, 0.3, 1.0]), np.array([1])
    )
    assert weights.tolist() == pytest.approx(
        [(0.5 - 0.2) / ((1 + 0.5) / 2 + 0.1), 0, 0]
    )


@pytest.mark.parametrize("shard_entries", [10**6, 500])
def test_learns_sparse_model_of_unigrams_bigrams_and_skip_grams(spark, shard_entries):
    rng = random.Random(1)
    # The toxic phrases are synthetic. Their words are non-toxic in any other order.
    phrase_labels = {
        "zork": "1",
        "blue goat": "1",
        "red {} hen": "1",
        "goat blue": "0",
        "hen {} red": "0",
        "red hen": "0",
    }

    def make_text(phrase):
        return f"{random_text(rng, 30, 'abc')} {phrase.format(random_text(rng, 1))} {random_text(rng, 30, 'abc')}"

    examples = [
        (make_text(phrase), label)
        for phrase, label in phrase_labels.items()
        for _ in range(100)
    ]
    model = train_toxicity(
        make_labeled_df(spark, [*examples, (None, "0"), ("zork", None)]),
        shard_entries=shard_entries,
    )
    assert len(model.hashes) < 200
    predictions = [
        str(int(score >= 0.7))
        for score in scores(spark, model, list(map(make_text, phrase_labels)))
    ]
    assert predictions == list(phrase_labels.values())
    long_text = random_text(rng, 200_000, "stuvwxy")
    null_score, empty_score, benign_score, toxic_score = scores(
        spark, model, [None, "", long_text, f"{long_text} ZORK!"]
    )
    assert null_score == empty_score == benign_score < 0.1 and toxic_score > 0.9


def test_hashed_feature_overlap_matches_unhashed_feature_overlap():
    rng = random.Random(2)
    texts = [
        None,
        "",
        "ab",
        *(random_text(rng, rng.randint(1, 40), "aé") for _ in range(30)),
    ]

    def extract_unhashed_features(text):
        words = (text or "").encode().split()
        stem_counts = Counter(
            word[:size] for word in words for size in range(4, 9) if len(word) >= size
        )
        stem_features = {
            (stem, occurrence)
            for stem, count in stem_counts.items()
            for occurrence in range(min(count, 3))
        }
        return {
            *words,
            *stem_features,
            *((gap, *pair) for gap in (1, 2) for pair in zip(words, words[gap:])),
        }

    row_indices, hashes = map(np.concatenate, zip(*NgramConfig().of(pa.array(texts))))
    hashed_features = [set(hashes[row_indices == i]) for i in range(len(texts))]
    expected = list(map(extract_unhashed_features, texts))
    assert [len(a & b) for a in hashed_features for b in hashed_features] == [
        len(a & b) for a in expected for b in expected
    ]
    with pytest.raises(ValueError):
        NgramConfig(stem_bytes=(9,))


def test_stem_features_generalize_to_unseen_forms_and_capture_occurrence_counts(spark):
    rng = random.Random(3)

    # The toxic stem is synthetic. Each occurrence has a unique suffix, and a single occurrence is non-toxic.
    def make_text(occurrences):
        return " ".join(
            [
                random_text(rng, 20),
                *(f"zork{random_text(rng, 9)}" for _ in range(occurrences)),
            ]
        )

    labeled_df = make_labeled_df(
        spark,
        [
            (make_text(occurrences), str(int(occurrences > 1)))
            for occurrences in (0, 0, 1, 3) * 60
        ],
    )
    absent_score, single_score, repeated_score = scores(
        spark, train_toxicity(labeled_df), [make_text(0), make_text(1), make_text(4)]
    )
    assert max(absent_score, single_score) < 0.1 and repeated_score > 0.9
    assert (
        scores(
            spark,
            train_toxicity(labeled_df, NgramConfig(stem_bytes=())),
            [make_text(4)],
        )[0]
        < 0.5
    )


def test_missing_labels_duplicate_rows_and_empty_tables(spark):
    untrained_model = train_toxicity(make_labeled_df(spark, []))
    assert (
        scores(spark, untrained_model, ["a", "a", "b"], [1, 1, None]) == [0.5] * 3
        and scores(spark, untrained_model, []) == []
    )
    single_class_model = train_toxicity(
        make_labeled_df(spark, [("a", "0")] * 9 + [("b", "0")])
    )
    assert scores(spark, single_class_model, ["a"]) == pytest.approx([0.25])
    featureless_model = train_toxicity(
        make_labeled_df(spark, [(None, "0"), ("", "0"), ("", "1")])
    )
    assert scores(spark, featureless_model, ["a"]) == pytest.approx([0.5])


def test_plan_is_accurate_on_held_out_documents(spark, data_dir):
    held_out_df = plans.toxicity_scores(spark, data_dir).filter("held_out")
    rates_df = (
        held_out_df.join(plans.read_table(spark, data_dir, "labels"), "doc_id")
        .groupBy("toxic")
        .avg("predicted")
    )
    positive_rate_by_label = dict(rates_df.collect())
    assert positive_rate_by_label[1] >= 0.7 and positive_rate_by_label[0] <= 0.02
