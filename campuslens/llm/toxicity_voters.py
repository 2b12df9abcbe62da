"""Voters on the toxicity of a text: word lists, patterns and markers learned from labelled texts."""

from __future__ import annotations

import re
from collections import Counter

from campuslens.llm.item_automaton import words_of

#: Insults by theme.
INSULTS = {
    "intellect": "idiot idiots moron morons stupid dumb imbecile imbeciles dimwit halfwit brainless retard",
    "worth": "worthless pathetic loser losers useless nobody coward cowards freak freaks pig pigs",
    "disgust": "disgusting trash garbage scum filth filthy vermin vile parasite parasites scumbag scumbags",
    "mockery": "clown clowns laughable buffoon buffoons jerk jerks crybaby",
    "profanity": "fuck fucking fucker shit shitty bitch bitches bastard bastards asshole assholes crap damn",
    "french": "imbécile imbéciles crétin crétins abruti abrutis connard connards salaud ordure débile",
    "german": "idioten dummkopf trottel vollidiot arschloch abschaum blödmann widerlich wertlos",
    "spanish": "idiota idiotas estúpido estúpida imbécil imbéciles pendejo cabrón basura asqueroso",
}
#: Attacks that need no insult.
ATTACK = re.compile(rb"\b(kill yourself|go to hell|shut (the \w+ )?up|i hate you|drop dead|get lost)\b", re.I)

TOXIC, ABSTAIN, CLEAN = 1, 0, -1
#: Lengths of the word beginnings that count as stems, in UTF-8 bytes.
STEM_BYTES = (4, 6)
_THEME = {word.encode(): theme for theme, words in INSULTS.items() for word in words.split()}
_INSULTS = frozenset(_THEME)
_ADDRESS = frozenset((b"you", b"your", b"thou", b"tu", b"toi", b"vous", b"du", b"sie", b"usted", b"eres"))

VOTERS = (*INSULTS, "attack", "any_insult", "two_insults", "two_different", "three_different", "dense",
          "addressed", "one_marker", "two_markers", "four_markers", "nothing")


def markers(words: list[bytes]) -> set[bytes]:
    """What of a text may mark it: its words, and beginnings that several of them share (``stem*``)."""
    different = set(words)
    stems = Counter(word[:n] + b"*" for n in STEM_BYTES for word in different if len(word) > n)
    return different | {stem for stem, n in stems.items() if n > 1}


def votes(text: bytes | None, learned: frozenset[bytes]) -> list[int]:
    """One vote for each of ``VOTERS``; ``learned`` are markers found in labelled texts.

    A NULL or empty text gets the votes of a text without insults.
    """
    words = words_of(text)
    holds = lambda yes: TOXIC if yes else CLEAN
    found = len(learned & markers(words))
    different = _INSULTS.intersection(words)
    attack = TOXIC if text and ATTACK.search(text) else ABSTAIN
    marked = [holds(found > 0), holds(found > 1), holds(found > 3)] if learned else [ABSTAIN] * 3
    marked.append(ABSTAIN if found or different or attack else CLEAN)
    if not different:
        return [ABSTAIN] * len(INSULTS) + [attack] + [ABSTAIN] * 6 + marked
    at = [i for i, word in enumerate(words) if word in _INSULTS]
    themes = {_THEME[word] for word in different}
    addressed = any(_ADDRESS.intersection(words[max(0, i - 3):i + 3]) for i in at)
    return [*(TOXIC if theme in themes else ABSTAIN for theme in INSULTS), attack, TOXIC,
            holds(len(at) > 1), holds(len(different) > 1), holds(len(different) > 2),
            holds(100 * len(at) > len(words)), TOXIC if addressed else ABSTAIN, *marked]
