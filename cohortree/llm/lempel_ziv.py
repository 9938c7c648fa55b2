"""Relative Lempel-Ziv parsing of word sequences against a growing reference block."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence


class ReferenceBlock:
    """Word sequences indexed by a suffix automaton, in which every substring is a path from state 0."""

    def __init__(self) -> None:
        self._moves: list[dict[Hashable, int]] = [{}]
        self._suffix = [-1]
        self._length = [0]
        self._last = 0

    def factors(self, words: Sequence[Hashable]) -> Iterator[tuple[int, int]]:
        """Greedily parse `words` into the longest (start, stop) ranges that occur in the block.

        A match could span the boundary between two factors. Each factor is therefore extended backward
        into the previous one as far as it matches, so that every match lies within a single factor.
        """
        transitions = self._moves
        suffix_links = self._suffix
        lengths = self._length
        state = start = 0
        for pos, word in enumerate(words):
            if word not in transitions[state]:
                if start < pos:
                    yield start, pos
                while state and word not in transitions[state]:
                    state = suffix_links[state]
                start = pos - lengths[state] if word in transitions[state] else pos + 1
            state = transitions[state].get(word, 0)
        if start < len(words):
            yield start, len(words)

    def add(self, words: Sequence[Hashable]) -> None:
        """Append a sequence, preceded by a separator so that no factor spans two sequences."""
        transitions = self._moves
        suffix_links = self._suffix
        lengths = self._length
        for word in (None, *words):
            state, new_state = self._last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            self._last = new_state
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = new_state
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[new_state] = next_state = transitions[state][word]
            if lengths[next_state] > lengths[state] + 1:
                transitions.append(dict(transitions[next_state]))
                suffix_links.append(suffix_links[next_state])
                lengths.append(lengths[state] + 1)
                suffix_links[next_state] = suffix_links[new_state] = new_state + 1
                while state >= 0 and transitions[state][word] == next_state:
                    transitions[state][word] = new_state + 1
                    state = suffix_links[state]
