"""Probabilistic automata for the format of short strings, inferred from examples.

The examples form a prefix tree whose states count how often they are passed and ended in.
From the root outwards, a state is merged into an earlier one if their statistics, and
those of the states below them, could stem from one distribution (a Hoeffding bound on
every frequency).  The merged automaton gives the probability of any string.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable

#: Characters that formats treat alike; every other character is a class of its own.
CLASSES = (string.digits, "abcdef", string.ascii_lowercase[6:], "ABCDEF", string.ascii_uppercase[6:])
_CLASS = {char: chars[0] for chars in CLASSES for char in chars}
_LOG_SIZE = {chars[0]: math.log(len(chars)) for chars in CLASSES}
#: The smaller, the more unlike two states may be and still merge.
ALPHA = 0.05
#: Weight of each event that a state has never shown, and how many there may be.
UNSEEN, EVENTS = 0.1, 12


class _State:
    __slots__ = ("passed", "ended", "count", "next")

    def __init__(self) -> None:
        self.passed = self.ended = 0
        self.count: dict[str, int] = {}
        self.next: dict[str, _State] = {}


def _prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        state.passed += 1
        for char in example:
            symbol = _CLASS.get(char, char)
            state.count[symbol] = state.count.get(symbol, 0) + 1
            state = state.next.setdefault(symbol, _State())
            state.passed += 1
        state.ended += 1
    return root


def _compatible(known: _State, tree: _State) -> bool:
    bound = math.sqrt(0.5 * math.log(2 / ALPHA))
    pairs = [(known, tree)]
    while pairs:
        a, b = pairs.pop()
        allowed = bound * (1 / math.sqrt(a.passed) + 1 / math.sqrt(b.passed))
        if abs(a.ended / a.passed - b.ended / b.passed) > allowed:
            return False
        for symbol in a.count.keys() | b.count.keys():
            if abs(a.count.get(symbol, 0) / a.passed - b.count.get(symbol, 0) / b.passed) > allowed:
                return False
        pairs += [(a.next[s], b.next[s]) for s in b.next if s in a.next]
    return True


def _fold(known: _State, tree: _State) -> None:
    """Add the counts of ``tree`` to those of ``known``, which takes over what it lacks."""
    pairs = [(known, tree)]
    while pairs:
        a, b = pairs.pop()
        a.passed += b.passed
        a.ended += b.ended
        for symbol, below in b.next.items():
            a.count[symbol] = a.count.get(symbol, 0) + b.count[symbol]
            if symbol in a.next:
                pairs.append((a.next[symbol], below))
            else:
                a.next[symbol] = below


class FormatGrammar:
    """The format of a set of example strings.  Without examples every string is impossible."""

    def __init__(self, examples: Iterable[str]) -> None:
        root = _prefix_tree(examples)
        settled, changed = [root], True
        while changed:  # a merge may hang new states below settled ones
            changed = False
            for state in settled:
                for symbol in sorted(state.next):
                    changed |= self._settle(settled, state, symbol)
        number = {id(state): n for n, state in enumerate(settled)}
        self.next = [{s: number[id(to)] for s, to in state.next.items()} for state in settled]
        self.log, self.log_unseen, self.log_end = [], [], []
        for state in settled:
            total = math.log(state.passed + UNSEEN * EVENTS)
            self.log.append({s: math.log(n + UNSEEN) - total for s, n in state.count.items()})
            self.log_unseen.append(math.log(UNSEEN) - total)
            self.log_end.append(math.log(state.ended + UNSEEN) - total)
        self.known = root.passed > 0

    @staticmethod
    def _settle(settled: list[_State], state: _State, symbol: str) -> bool:
        """Merge the state that ``symbol`` leads to into a settled one, or settle it; False if it is."""
        tree = state.next[symbol]
        if any(tree is s for s in settled):
            return False
        same = next((s for s in settled if _compatible(s, tree)), None)
        if same is None:
            settled.append(tree)
        else:
            state.next[symbol] = same
            _fold(same, tree)
        return True

    def log_probability(self, text: str) -> float:
        """The natural logarithm of the probability of ``text``."""
        if not self.known:
            return -math.inf
        state, total = 0, 0.0
        for char in text:
            symbol = _CLASS.get(char, char)
            total += self.log[state].get(symbol, self.log_unseen[state]) - _LOG_SIZE.get(symbol, 0.0)
            state = self.next[state].get(symbol, 0)
        return total + self.log_end[state]
