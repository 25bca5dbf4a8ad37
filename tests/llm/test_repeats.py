from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairstop.llm import plans, repeats
from fairstop.llm.repeats import remove_repeats
from fairstop.llm.suffix_array import (
    compute_lcp_array,
    find_cross_run_matches,
    build_suffix_array,
)
from tests.llm.building import collect_by_id, make_documents_df, random_text


def brute_force_remove_repeats(texts, width):
    """Yield the removed spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + width]
        for data in encoded_texts
        for i in range(len(data) - width + 1)
    )
    for data in encoded_texts:
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - width + 1):
            if window_counts[data[i : i + width]] > 1:
                removed_mask[i : i + width] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        yield list(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            data, np.uint8
        )[~removed_mask].tobytes()


def assert_matches_brute_force(spark, texts, width, **options):
    rows = collect_by_id(
        remove_repeats(make_documents_df(spark, texts), width, **options)
    )
    actual = [
        ([tuple(span) for span in rows[i].spans], bytes(rows[i].kept))
        for i in range(len(texts))
    ]
    assert actual == list(brute_force_remove_repeats(texts, width))


@settings(deadline=None, database=None)
@given(
    st.text("ab\x01é", min_size=1, max_size=120), st.integers(1, 4), st.integers(1, 300)
)
def test_suffix_and_lcp_arrays_match_naive_sort(text, repetitions, depth):
    data = (text * repetitions).encode()
    suffix_array = build_suffix_array(data, depth)
    prefixes = [data[offset : offset + depth] for offset in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def test_merge_flags_keys_present_in_multiple_runs():
    keys = np.array([b"a", b"c", b"b", b"d", b"c", b"e", b"e\0x"])
    runs = [np.array([0, 1]), np.array([2, 3]), np.array([4, 5]), np.array([6])]
    assert np.flatnonzero(find_cross_run_matches(keys, runs)).tolist() == [1, 4]


def test_repeat_length_boundaries_and_edge_case_texts(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, split_text = (
        random_text(rng, 60)[:size] for size in (200, 199, 300)
    )
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        split_text,
        split_text[:150],
        split_text[150:],
    ]
    texts += [
        None,
        "",
        "x" * 200,
        "y" * 201,
        "\0" * 450,
        "é" * 150 + "á",
        random_text(rng, 50) * 2,
        random_text(rng, 150_000),
    ]
    assert_matches_brute_force(spark, [*texts, texts[-1][524_000:525_000]], 200)


@pytest.mark.parametrize("width", [3, 24, 200])
def test_small_shards_and_skewed_anchors_match_brute_force(spark, width):
    rng = random.Random(width)
    shared_passages = [
        random_text(rng, 80)[: int(width * ratio) + 1] for ratio in (0.7, 0.97, 1.5)
    ]
    texts = [
        "".join(
            rng.choice(
                [
                    *shared_passages,
                    *(random_text(rng, num_words, "abñ") for num_words in (1, 2, 20)),
                ]
            )
            for _ in range(5)
        )
        for _ in range(120)
    ]
    assert_matches_brute_force(
        spark, texts + texts[:1] * 60, width, shard_bytes=width * 4, group_rows=4
    )


def test_merge_fan_in_does_not_exceed_limit(spark, monkeypatch):
    rng = random.Random(2)
    original_merge = repeats.tasks.merge_runs

    def checked_merge(batches, width):
        batches = list(batches)
        runs_per_anchor = Counter(
            anchor for batch in batches for anchor in batch["anchor"].to_pylist()
        )
        if max(runs_per_anchor.values(), default=0) > 8:
            raise AssertionError(runs_per_anchor.most_common(1))
        return original_merge(iter(batches), width)

    monkeypatch.setattr(repeats.tasks, "merge_runs", checked_merge)
    shared_line = random_text(rng, 40)[:180]
    assert_matches_brute_force(
        spark,
        [random_text(rng, 30) + shared_line + random_text(rng, 30) for _ in range(300)],
        200,
        group_rows=8,
        shard_bytes=900,
    )


def test_duplicate_rows_duplicate_ids_and_null_ids(spark):
    rng = random.Random(3)
    duplicate_text, unique_text, null_id_text = (random_text(rng, 70) for _ in range(3))
    docs_df = make_documents_df(
        spark,
        [duplicate_text, duplicate_text, unique_text, null_id_text, null_id_text],
        [1, 1, 1, None, 2],
    )
    actual = sorted(
        (row.doc_id, bytes(row.kept)) for row in remove_repeats(docs_df).collect()
    )
    assert actual == [
        (1, b""),
        (1, b""),
        (1, unique_text.encode()),
        (2, null_id_text.encode()),
    ]


def test_empty_table(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_plan_matches_brute_force(spark, tiny_data_dir):
    table = pq.read_table(f"{tiny_data_dir}/documents.parquet").to_pydict()
    rows = collect_by_id(plans.repeated_text(spark, tiny_data_dir))
    for doc_id, text, (spans, remaining) in zip(
        table["doc_id"], table["text"], brute_force_remove_repeats(table["text"], 200)
    ):
        num_bytes = len(text.encode())
        assert tuple(rows[doc_id]) == (
            doc_id,
            num_bytes,
            num_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
