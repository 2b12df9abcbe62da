"""Places in a text where windows of test items stand, by a suffix automaton over words."""

from __future__ import annotations

from typing import NamedTuple

from campuslens.llm.suffix_automaton import SuffixAutomaton

#: A-Z to lower case, ASCII characters other than digits and letters to spaces; bytes from 128 stay.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                   for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return (text or b"").translate(WORD_BYTES).split()


class Match(NamedTuple):
    n_words: int
    spans: list[tuple[int, int]]  # first and last word of each run of hit words
    items: list[int]


class ItemAutomaton(SuffixAutomaton):
    """Finds the places in a text where ``window`` consecutive words of an item stand.

    An item of fewer words is one window as a whole; one without words is none.
    The longest match is carried along a text word by word.
    """

    def __init__(self, items: list[tuple[int, bytes | None]], window: int) -> None:
        self.window = window
        super().__init__()
        texts = [(item, words_of(text)) for item, text in items]
        for _, words in texts:
            self.add(words)
        #: For a state holding a sequence of exactly this length, the items with that window.
        self.found: dict[tuple[int, int], set[int]] = {}
        for item, words in texts:
            size, state = min(window, len(words)), 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= size:
                    self.found.setdefault((self._holding(state, size), size), set()).add(item)
        self.short = sorted({size for _, size in self.found if size < window})

    def _holding(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a sequence that ``state`` holds."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def match(self, text: bytes | None) -> Match:
        words = words_of(text)
        next_, link, length, window, short = self.next, self.link, self.length, self.window, self.short
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        state = matched = 0
        root = next_[0]
        for i, word in enumerate(words):
            if word not in root:
                state = matched = 0
                continue
            while word not in next_[state]:
                state = link[state]
                matched = length[state]
            state = next_[state][word]
            matched += 1
            if matched < window and not short:
                continue
            sizes = [size for size in short if size <= matched] + [window] * (matched >= window)
            for size in reversed(sizes):
                hit = self.found.get((self._holding(state, size), size))
                if hit:
                    items |= hit
                    first = i - size + 1
                    while spans and first <= spans[-1][1] + 1:
                        first = min(first, spans.pop()[0])
                    spans.append((first, i))
        return Match(len(words), spans, sorted(items))
