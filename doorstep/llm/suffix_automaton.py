"""A word-level generalized suffix automaton over multiple passages (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """Accepts every word-level substring of the added passages, with at most 2n states for n words.

    Passages must be added in ascending document id order. Each state then records the first
    document containing its substrings, so one automaton can be reused for every later document.
    """

    def __init__(self):
        self._next: list[dict] = [{}]
        self._suffix = [-1]
        self._length = [0]
        self._first_doc = [0]

    def add(self, words: Iterable[Hashable], doc_id: int) -> None:
        transitions = self._next
        suffix_links = self._suffix
        lengths = self._length
        last = 0
        for word in words:
            if word in transitions[last]:
                last = self._solid_step(last, word)
                continue
            state = last
            last = self._new_state({}, 0, lengths[last] + 1, doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = suffix_links[state]
            if state >= 0:
                suffix_links[last] = self._solid_step(state, word)

    def matching_statistics(self, words: Iterable[Hashable], doc_id: int) -> list[int]:
        """Return the length of the longest match in an earlier document ending at each word."""
        transitions = self._next
        suffix_links = self._suffix
        first_doc = self._first_doc
        state = match_length = 0
        match_lengths = []
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target is not None and first_doc[target] < doc_id:
                    state, match_length = target, match_length + 1
                    break
                if state == 0:
                    break
                state = suffix_links[state]
                match_length = self._length[state]
            match_lengths.append(match_length)
        return match_lengths

    def _new_state(
        self, transitions: dict, suffix_link: int, length: int, first_doc: int
    ) -> int:
        self._next.append(transitions)
        self._suffix.append(suffix_link)
        self._length.append(length)
        self._first_doc.append(first_doc)
        return len(self._next) - 1

    def _solid_step(self, state: int, word: Hashable) -> int:
        """Follow the transition on `word`, cloning the target if it also has longer substrings."""
        transitions = self._next
        suffix_links = self._suffix
        target = transitions[state][word]
        length = self._length[state] + 1
        if self._length[target] == length:
            return target
        clone = self._new_state(
            transitions[target].copy(),
            suffix_links[target],
            length,
            self._first_doc[target],
        )
        suffix_links[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = suffix_links[state]
        return clone
