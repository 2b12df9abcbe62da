"""A generalised suffix automaton: all runs of symbols that occur in a set of sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """States stand for the runs that end at the same places; state 0 is the empty run.

    ``length`` is that of the longest run of a state, and ``link`` the state of its
    longest ends that occur elsewhere too.
    """

    def __init__(self) -> None:
        self.next: list[dict[Hashable, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, sequence: Iterable[Hashable]) -> None:
        last = 0
        for symbol in sequence:
            last = self._extend(last, symbol)

    def _extend(self, last: int, symbol: Hashable) -> int:
        if symbol in self.next[last]:
            known = self.next[last][symbol]
            if self.length[known] == self.length[last] + 1:
                return known
            return self._split(last, symbol, known)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        state = last
        while state != -1 and symbol not in self.next[state]:
            self.next[state][symbol] = new
            state = self.link[state]
        if state != -1:
            known = self.next[state][symbol]
            short = self.length[known] == self.length[state] + 1
            self.link[new] = known if short else self._split(state, symbol, known)
        return new

    def _split(self, state: int, symbol: Hashable, known: int) -> int:
        """A state for the shorter sequences of ``known``, which now also end elsewhere."""
        copy = len(self.next)
        self.next.append(dict(self.next[known]))
        self.length.append(self.length[state] + 1)
        self.link.append(self.link[known])
        self.link[known] = copy
        while state != -1 and self.next[state].get(symbol) == known:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy
