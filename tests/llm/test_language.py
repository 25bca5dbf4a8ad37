from __future__ import annotations

import random

import pytest

from fairstop.llm import plans
from fairstop.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.building import make_documents_df, random_text

ALPHABETS = {"la": "aeiklmnt", "ru": "абвгдежз", "el": "αβγδεζηθ"}


def predict_languages(spark, model, texts, ids=None):
    return [
        row[1:]
        for row in identify_languages(make_documents_df(spark, texts, ids), model)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    langs = [*ALPHABETS, "la"] * 10
    texts = [
        random_text(rng, 100, ALPHABETS[lang]) + " " + ALPHABETS[lang][0]
        for lang in langs
    ]
    return train_language_model(
        make_documents_df(spark, [*texts, None, "xyz"], lang=[*langs, "la", None]),
        max_entries=3000,
    )


def test_known_words_take_precedence_over_ngrams(spark):
    model = train_language_model(
        make_documents_df(
            spark, ["abc abc abc xyz", "abc xyzw xyzw xyzw"], lang=["one", "two"]
        )
    )
    shared, exclusive, unseen_word, unseen_letter = predict_languages(
        spark, model, ["ABC", "xyz", "xyzq", "q"]
    )
    assert (
        shared == ("one", pytest.approx(3 / 4))
        and exclusive[0] == "one"
        and unseen_word[0] == "two"
    )
    assert unseen_letter[1] == pytest.approx(0.5, abs=0.05)


def test_model_respects_max_entries_and_backs_off_for_unseen_words(spark, model):
    rng = random.Random(2)
    assert sum(
        len(keys) for keys, _ in model.tables.values()
    ) <= 3000 and model.languages == ["la", "el", "ru"]
    texts = [random_text(rng, 3, alphabet).upper() for alphabet in ALPHABETS.values()]
    texts.append(
        f"{random_text(rng, 100_000, ALPHABETS['la'])} {random_text(rng, 200_000, ALPHABETS['ru'])}"
    )
    assert [language for language, _ in predict_languages(spark, model, texts)] == [
        *ALPHABETS,
        "ru",
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(
            spark, model, [None, "", "12 ?! — 🙂", "\u0301"], [1, 1, None, 2]
        )
        == [("und", 0.0)] * 4
    )


def test_filter_selects_requested_languages_and_preserves_columns(spark, model):
    docs = make_documents_df(spark, ["aeik lmnt", "абвг дежз", None, "42"])
    assert filter_by_language(docs, model).columns == docs.columns
    assert [row.doc_id for row in filter_by_language(docs, model).collect()] == [0, 1]
    assert [
        row.doc_id for row in filter_by_language(docs, model, ["ru"]).collect()
    ] == [1]


def test_handles_ties_and_empty_inputs(spark):
    tied_model = train_language_model(
        make_documents_df(spark, ["ab", "ab ab"], lang=["small", "large"])
    )
    assert (
        predict_languages(spark, tied_model, ["ab"]) == [("large", 0.5)]
        and predict_languages(spark, tied_model, []) == []
    )
    assert predict_languages(
        spark, train_language_model(make_documents_df(spark, [], lang=[])), ["word"]
    ) == [("und", 0.0)]


def test_plan_is_accurate_on_held_out_documents(spark, data_dir):
    predictions_df = plans.document_languages(spark, data_dir).filter("held_out")
    joined_df = predictions_df.join(
        plans.read_table(spark, data_dir, "documents"), "doc_id"
    )
    accuracy, min_score, max_score = joined_df.selectExpr(
        "avg(int(lang = lang_pred))", "min(score)", "max(score)"
    ).first()
    assert accuracy >= 0.95 and 0 <= min_score <= max_score <= 1
