"""A generalized suffix automaton for matching any substring of a set of templates."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Suffix automaton over tokens. Each state represents the substrings that share a set of end positions (endpos).

    `ends[state]` lists those positions as (template index, prefix length). `wholes[state]` lists the templates that
    occur in full as a suffix of the state's longest substring.
    """

    def __init__(self, templates: Sequence[Sequence[Hashable]]) -> None:
        self.sizes = [len(tokens) for tokens in templates]
        self._moves: list[dict] = [{}]
        self._link, self._longest = [-1], [0]
        for tokens in templates:
            state = 0
            for token in tokens:
                state = self._extend(state, token)
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        self.wholes: list[list[int]] = [[] for _ in self._moves]
        for template_id, tokens in enumerate(templates):
            for state, length in self.matching_statistics(tokens):
                self.ends[state].append((template_id, length))
                if length == len(tokens):
                    self.wholes[state].append(template_id)
        states_by_length = sorted(
            range(1, len(self._moves)), key=self._longest.__getitem__
        )
        for state in states_by_length:
            self.wholes[state] += self.wholes[self._link[state]]
        for state in reversed(states_by_length):
            self.ends[self._link[state]] += self.ends[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """For each token, yield the state and length of the longest template substring that ends at that token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def _extend(self, last: int, token: Hashable) -> int:
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state({}, 0, self._longest[last] + 1)
        state = last
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the target if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(self, transitions: dict, suffix_link: int, max_length: int) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
