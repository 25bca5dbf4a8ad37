"""Detection of license notices, including reworded or truncated ones.

A single suffix automaton is built from the words of all templates. Streaming a text through it gives the longest
template match ending at each word. Long matches that occur in the same order in the text and in a template are
chained, and a chain that covers enough of its template is reported as a finding.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fairstop.llm import arrays
from fairstop.llm.automaton import SuffixAutomaton
from fairstop.llm.frames import make_text_udf
from fairstop.llm.hashing import build_prefilter, probe_prefilter, window_hashes
from fairstop.llm.license_notices import KEY_PHRASES, NOTICES
from fairstop.llm.words import ALPHANUMERIC, Words, split_words
from fairstop.operators.sizing import repartition_if_small

MAX_TEMPLATE_WORDS = 250_000
_SCAN_SCHEMA = "n_words long, findings array<struct<start: long, end: long, template: int, label: string, coverage: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = KEY_PHRASES + NOTICES,
    min_match: int = 4,
    max_gap: int = 10,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Scan each row's full text for `templates` (label, text) and return `doc_id`, `n_words` and `findings`.

    A finding holds its word range (`start` inclusive, `end` exclusive), the `template` index and `label`, and the
    fraction of the template covered. Its matches are at least `min_match` words long and at most `max_gap` words
    apart. Shorter templates are reported wherever they occur in full. Findings are ordered by position in the
    text, and all templates that match the same words are reported.

    Null and empty texts have zero words. Duplicate rows and null ids are preserved. The automaton is serialized to
    every task, so the templates are limited to `MAX_TEMPLATE_WORDS` words in total.
    """
    scan_udf = make_text_udf(
        _LicenseScanner(templates, min_match, max_gap, min_coverage).scan, _SCAN_SCHEMA
    )
    return (
        repartition_if_small(docs.select("doc_id", "text"))
        .withColumn("scan", scan_udf("text"))
        .select("doc_id", "scan.*")
    )


class _MatchChain(NamedTuple):
    """Chained matches in word range [`start`, `end`), covering `covered` template words up to offset `reached`."""

    covered: int
    start: int
    end: int
    reached: int


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        words = split_words(
            pa.array([text for _, text in templates], pa.string()), ALPHANUMERIC
        )
        if len(words.row) > MAX_TEMPLATE_WORDS or not words.counts().all():
            raise ValueError(
                f"Every template needs a word, and all together may have {MAX_TEMPLATE_WORDS}."
            )
        self.labels = [label for label, _ in templates]
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self.automaton = SuffixAutomaton(
            [words.spelled(*span) for span in zip(words.first, words.counts())]
        )
        self.seeds = {}
        seed_widths = np.minimum(words.counts(), min_match)
        for width in np.unique(seed_widths).tolist():
            window_starts = np.flatnonzero(words.within_text(width))
            hashes = window_hashes(words.hashes(), width)[
                window_starts[seed_widths[words.row[window_starts]] == width]
            ]
            self.seeds[width] = np.unique(hashes)

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, ALPHANUMERIC)
        finding_rows = []
        grouped_matches = defaultdict(list)
        for row_idx, start, end in self._stretches(words):
            for template_idx, match in self._matches(
                words.spelled(words.first[row_idx] + start, end - start), start
            ):
                grouped_matches[row_idx, template_idx].append(match)
        for (row_idx, template_idx), matches in grouped_matches.items():
            size = self.automaton.sizes[template_idx]
            chains = (
                matches if size <= self.min_match else self._best_chains(matches, size)
            )
            finding_rows += [
                (row_idx, chain.start, chain.end, template_idx, chain.covered)
                for chain in chains
            ]
        row_idx, start, end, template_idx, covered = (
            np.array(sorted(finding_rows), np.int64).reshape(-1, 5).T
        )
        findings = arrays.make_struct_array(
            start=start,
            end=end,
            template=template_idx,
            label=pa.array(self.labels, pa.string()).take(template_idx),
            coverage=covered / np.array(self.automaton.sizes)[template_idx],
        )
        return arrays.make_struct_array(
            n_words=words.counts(),
            findings=arrays.group_values_by_row(row_idx, findings, len(texts)),
        )

    def _stretches(self, words: Words) -> list[list[int]]:
        """Return the candidate (row, start, end) word ranges to scan. Every qualifying match lies within them."""
        word_hashes = words.hashes()
        spans = [np.empty((3, 0), np.int64)]
        for width, seeds in self.seeds.items():
            hashes = window_hashes(word_hashes, width)
            hit_idx = probe_prefilter(build_prefilter(seeds), hashes)
            hit_idx = hit_idx[
                (arrays.find_sorted_indices(seeds, hashes[hit_idx]) >= 0)
                & words.within_text(width)[hit_idx]
            ]
            start = hit_idx - words.first[words.row[hit_idx]]
            spans.append(np.stack([words.row[hit_idx], start, start + width]))
        return np.stack(arrays.find_covered_spans(*np.hstack(spans)), 1).tolist()

    def _matches(
        self, tokens: list[bytes], offset: int
    ) -> Iterator[tuple[int, _MatchChain]]:
        """Yield full template matches and maximal partial matches of at least `min_match` words, ordered by end."""
        automaton = self.automaton
        statistics = [*automaton.matching_statistics(tokens), (0, 0)]
        for end, ((state, length), (_, next_length)) in enumerate(
            zip(statistics, statistics[1:]), offset + 1
        ):
            for template_idx in automaton.wholes[state]:
                if (size := automaton.sizes[template_idx]) <= length:
                    yield template_idx, _MatchChain(size, end - size, end, size)
            if next_length <= length and length >= self.min_match:
                for template_idx, template_end in automaton.ends[state]:
                    if length < automaton.sizes[template_idx]:
                        yield template_idx, _MatchChain(
                            length, end - length, end, template_end
                        )

    def _best_chains(self, matches: list[_MatchChain], size: int) -> list[_MatchChain]:
        """Chain one template's matches and return the chains that meet `min_coverage`, keeping the best on overlap."""
        active_chains, selected_chains = [], []
        for match in matches:
            active_chains = [
                chain
                for chain in active_chains
                if chain.end >= match.end - size - self.max_gap
            ]
            best_chain = match
            for chain in active_chains:
                gain = min(
                    match.covered, match.end - chain.end, match.reached - chain.reached
                )
                if gain > 0 and match.start - chain.end <= self.max_gap:
                    best_chain = max(
                        best_chain,
                        _MatchChain(
                            chain.covered + gain, chain.start, match.end, match.reached
                        ),
                    )
            active_chains.append(best_chain)
            if best_chain.covered < self.min_coverage * size:
                continue
            if not selected_chains or selected_chains[-1].end <= best_chain.start:
                selected_chains.append(best_chain)
            elif best_chain.covered > selected_chains[-1].covered:
                selected_chains[-1] = best_chain
        return selected_chains
