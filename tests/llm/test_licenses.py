from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairstop.llm.automaton import SuffixAutomaton
from fairstop.llm.licenses import scan_licenses
from tests.llm.building import make_documents_df, random_text


def findings(spark, texts, ids=None, **options):
    rows = (
        scan_licenses(make_documents_df(spark, texts, ids), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (match.label, match.start, match.end, match.coverage)
            for match in row.findings
        ]
        for row in rows
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=8), min_size=1, max_size=4),
    st.text("abc", max_size=25),
)
def test_matching_statistics_match_brute_force(templates, text):
    automaton = SuffixAutomaton(templates)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        longest = next(
            text[i:end]
            for i in range(end + 1)
            if any(text[i:end] in template for template in templates)
        )
        assert length == len(longest)
        end_positions = {
            (n, i)
            for n, template in enumerate(templates)
            for i in range(1, 9)
            if i <= len(template)
        }
        assert set(automaton.ends[state]) == {
            (n, i) for n, i in end_positions if templates[n][:i].endswith(longest)
        }
        full_matches = sorted(
            n for n in automaton.wholes[state] if len(templates[n]) <= length
        )
        assert full_matches == [
            n for n, template in enumerate(templates) if text[:end].endswith(template)
        ]


def test_matches_chain_across_small_edits_only(spark):
    rng = random.Random(1)
    words = random_text(rng, 40).split()
    first_half = " ".join(words[:20])
    second_half = " ".join(words[20:])
    texts = [
        f"Intro: {first_half.upper()} // {second_half}. {first_half}, {second_half}",
        f"{first_half} our own words {' '.join(words[22:])}",
        f"{first_half} {random_text(rng, 11)} {second_half}",
        f"{second_half} {first_half}",
        f"{first_half} {first_half}",
    ]
    assert findings(spark, texts, templates=[("made-up", " ".join(words))]) == [
        [("made-up", 1, 41, 1.0), ("made-up", 41, 81, 1.0)],
        [("made-up", 0, 41, 0.95)],
        [],
        [],
        [],
    ]


def test_detects_built_in_notices_at_end_of_long_text(spark):
    texts = [
        random_text(random.Random(2), 200_000) + " Released under the MIT License.",
        "Licensed CC BY-NC 4.0",
        "cc",
        "by",
    ]
    assert findings(spark, texts) == [
        [("mit", 200_001, 200_005, 1.0)],
        [("cc-by", 1, 3, 1.0), ("cc-by-nc", 1, 4, 1.0)],
        [],
        [],
    ]


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    assert (
        findings(spark, [None, "", "cc by", "cc by"], [None, 1, 2, 2])
        == [[], []] + [[("cc-by", 0, 2, 1.0)]] * 2
    )
    assert findings(spark, []) == []
    with pytest.raises(ValueError):
        findings(spark, [], templates=[("blank", "...")])
