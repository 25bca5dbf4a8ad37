from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from fairstop.llm import near_duplicates, plans
from fairstop.llm.hashing import GOLDEN_GAMMA, mix64
from fairstop.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from fairstop.llm.superminhash import compute_signatures
from tests.llm.building import collect_by_id, make_documents_df, random_text


def brute_force_near_duplicates(texts, width=3, threshold_percent=85):
    """Return each text's shingle count and the lowest text index in its connected component."""
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width, 0) + 1)
                if words
            }
        )
    component_ids = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (len(shingles), label) for shingles, label in zip(shingle_sets, component_ids)
    ]


def collect_duplicate_groups(spark, texts, **options):
    rows = collect_by_id(
        group_near_duplicates(
            make_documents_df(spark, texts), SimilarityConfig(3, 0.85, **options)
        )
    )
    return [(rows[i].n_shingles, rows[i].component_id) for i in range(len(texts))]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize("size", [1, 3, 40, 400])
def test_early_termination_matches_full_permutation_signature(size):
    num_slots = 16
    elements = mix64(np.arange(1, size + 1, dtype=np.uint64))
    expected = [1 << 64] * num_slots
    for element in elements:
        permutation = list(range(num_slots))
        for level, draw in enumerate(
            mix64(
                element + np.arange(1, num_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).tolist()
        ):
            swap_index = level + ((draw & 0xFFFFFF) * (num_slots - level) >> 24)
            permutation[level], permutation[swap_index] = (
                permutation[swap_index],
                permutation[level],
            )
            expected[permutation[level]] = min(
                expected[permutation[level]], level << 40 | draw >> 24
            )
    assert (
        compute_signatures([elements[:0], elements, elements[:2]], num_slots)[
            1
        ].tolist()
        == expected
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = (
        np.random.default_rng(0).integers(0, 1 << 63, (600, 60)).astype(np.uint64)
    )
    estimates = (
        compute_signatures(list(elements[:, :45]), 128)
        == compute_signatures(list(elements[:, 15:]), 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.25 / 128


def test_threshold_boundary_transitive_matches_and_edge_case_texts(spark):
    rng = random.Random(1)
    words = random_text(rng, 140).split()
    other_words = random_text(rng, 102).split()
    long_text = random_text(rng, 200_000)
    texts = [
        " ".join(part)
        for part in (
            words[:102],
            words[:87],
            other_words,
            other_words[:86],
            words[8:110],
            words[16:118],
        )
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one",
        "É x",
        "é x",
        long_text,
        apply_random_edits(rng, long_text, 300),
    ]
    expected = brute_force_near_duplicates(texts)
    assert [label for _, label in expected] == [
        0,
        0,
        2,
        3,
        0,
        0,
        6,
        7,
        8,
        9,
        10,
        10,
        12,
        13,
        14,
        15,
        15,
    ]
    assert collect_duplicate_groups(spark, texts) == expected


def test_large_clusters_match_brute_force_with_bounded_block_size(spark, monkeypatch):
    rng = random.Random(2)
    original_verify = near_duplicates._verify
    max_block_sizes = []

    def verify_spy(blocks_df, *args):
        max_block_sizes.append(
            blocks_df.groupBy("block").count().agg({"count": "max"}).first()[0]
        )
        return original_verify(blocks_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    base_text = random_text(rng, 150)
    passage = random_text(rng, 90)
    overlapping_texts = [f"{passage} {random_text(rng, 20)}" for _ in range(100)]
    texts = (
        [apply_random_edits(rng, base_text, rng.randint(1, 6)) for _ in range(120)]
        + overlapping_texts
        + overlapping_texts[:1] * 110
    )
    texts += [apply_random_edits(rng, text, 1) for text in overlapping_texts[:30]]
    rng.shuffle(texts)
    assert collect_duplicate_groups(
        spark, texts, block_documents=6
    ) == brute_force_near_duplicates(texts)
    assert len(max_block_sizes) == 2 and max(max_block_sizes) <= 30


def test_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(3)
    text = random_text(rng, 200)
    other_text = random_text(rng, 200)
    docs_df = make_documents_df(
        spark,
        [
            text,
            apply_random_edits(rng, text, 2),
            other_text,
            other_text,
            None,
            "unnamed",
        ],
        [7, 5, 9, 9, 3, None],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == [3, 5, 9]


def test_empty_table(spark):
    assert collect_duplicate_groups(spark, []) == []


def test_plan_matches_brute_force(spark, data_dir):
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = sorted(plans.near_duplicate_groups(spark, data_dir).collect())
    assert [row[1:] for row in rows] == [
        (*expected, expected[1] == i)
        for i, expected in enumerate(brute_force_near_duplicates(texts))
    ]
