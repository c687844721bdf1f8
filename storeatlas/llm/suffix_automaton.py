"""A generalised suffix automaton: the minimal automaton of all substrings of several sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents substrings with the same end positions; state 0 is the empty string."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._next: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        self._ends: dict[int, list[tuple[int, int]]] = {}
        for sequence_id, sequence in enumerate(sequences):
            state = 0
            for end, symbol in enumerate(sequence, 1):
                state = self._extend(state, symbol)
                self._ends.setdefault(state, []).append((sequence_id, end))
        self._linked_from: list[list[int]] = [[] for _ in self._link]
        for state in range(1, len(self._link)):
            self._linked_from[self._link[state]].append(state)

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest matching substring ending at each symbol."""
        state = length = 0
        for symbol in symbols:
            while state and symbol not in self._next[state]:
                state = self._link[state]
                length = self._longest[state]
            if symbol in self._next[state]:
                state = self._next[state][symbol]
                length = length + 1
            yield length, state

    def occurrences(
        self, length: int, state: int, min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the occurrences of a match and of its suffixes with at least `min_length` symbols.

        Each position is yielded once, as (sequence index, end offset, matched length).
        """
        visited_child = None
        while state and length >= min_length:
            stack = [state]
            while stack:
                node = stack.pop()
                yield from (
                    (sequence_id, end, length)
                    for sequence_id, end in self._ends.get(node, ())
                )
                stack += (
                    child for child in self._linked_from[node] if child != visited_child
                )
            visited_child, state = state, self._link[state]
            length = self._longest[state]

    def _extend(self, last_state: int, symbol: int) -> int:
        if symbol in self._next[last_state]:
            return self._successor(last_state, symbol)
        new_state = self._add({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and symbol not in self._next[state]:
            self._next[state][symbol] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._successor(state, symbol)
        return new_state

    def _successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is `state`'s plus `symbol`, cloning if needed."""
        target = self._next[state][symbol]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add(dict(self._next[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._next[state].get(symbol) == target:
            self._next[state][symbol] = clone
            state = self._link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._next) - 1
