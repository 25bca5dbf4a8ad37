from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fairstop.llm import decontamination
from fairstop.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from fairstop.llm.words import ALPHANUMERIC, split_words
from tests.llm.building import collect_by_id, make_documents_df


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(text, benchmark, window_size):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in benchmark:
        item = tokenize(item)
        width = min(window_size, len(item))
        windows = {
            tuple(item[i : i + width]) for i in range(len(item) - width + 1) if item
        }
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in windows:
                matched_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 250])
def test_contamination_matches_brute_force_in_single_and_multiple_passes(
    spark, broadcast_bytes
):
    rng = random.Random(1)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "B", "b", "é", "É", "7"]) + rng.choice([" ", ", ", "\n_"])
            for _ in range(n_words)
        )

    benchmark = [(i * 5, make_text(rng.choice([3, 4, 9, 12]))) for i in range(12)]
    benchmark += [
        (None, make_text(6)),
        (99, None),
        (98, "?!"),
        (97, "w" * 300),
        benchmark[0],
        (96, benchmark[1][1]),
    ]
    texts = [make_text(rng.randint(0, 60)) for _ in range(80)] + [
        None,
        "",
        make_text(200_000),
        "w" * 300,
        "w" * 299 + "v",
    ]
    rows = collect_by_id(
        find_contamination(
            make_documents_df(spark, texts), items(spark, benchmark), 4, broadcast_bytes
        )
    )
    actual = [
        (rows[i].n_words, rows[i].n_hit, rows[i].item_ids) for i in range(len(texts))
    ]
    assert actual == [brute_force_overlap(text, benchmark, 4) for text in texts]


def test_hash_collisions_are_not_reported_as_matches(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda hashes, width: np.ones_like(hashes[width - 1 :]),
    )
    index = decontamination._build_window_index(
        pa.table({"item_id": ["1"], "text": ["one two three"]}), 2
    )
    words = split_words(pa.array(["one three two three"]), ALPHANUMERIC)
    assert list(decontamination._find_window_matches(words, index)) == [(2, 2, {"1"})]


def test_removes_contaminated_documents_or_spans_and_preserves_columns(spark):
    texts = ["Né one, TWO three! ok one two three", "one two", "three", None, "one two"]
    docs = make_documents_df(spark, texts, [1, 2, None, 4, 2])
    benchmark = items(spark, [(1, "one two three")])
    filtered_df = drop_contaminated(docs, benchmark)
    redacted_df = remove_contaminated_spans(docs, benchmark)
    assert filtered_df.columns == redacted_df.columns == docs.columns
    assert [(row.doc_id, row.text) for row in filtered_df.collect()] == list(
        zip([2, None, 4, 2], texts[1:])
    )
    assert [row.text for row in redacted_df.collect()] == ["Né ! ok ", *texts[1:]]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), items(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert tuple(
        find_contamination(make_documents_df(spark, ["a b"]), items(spark, [])).first()
    ) == (0, 2, 0, [], [])
