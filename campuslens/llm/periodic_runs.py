"""Stretches of a text in which a group of words repeats over and over.

A run is a stretch of words with period q (words q apart are the same) that holds at
least two periods and cannot be extended.  Two positions start equal words for as long as
their suffixes share a prefix.  Neighbours in the suffix array are united in order of
decreasing common prefix; the classes keep their positions sorted.  When a class takes in
another, positions that become neighbours at a distance of at most the common prefix lie
one period apart, and the first such pair of a run gives the run.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, insort
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12


class Run(NamedTuple):
    start: int
    length: int
    period: int


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The positions of ``symbols`` in the order of the suffixes that start there."""
    n, width = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[:max(n - width, 0)] = rank[width:] + 1
        keys = rank * (n + 1) + after
        order = np.argsort(keys, kind="stable")
        rank[order] = np.concatenate(([0], np.cumsum(np.diff(keys[order]) > 0)))
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


def common_prefixes(words: list, order: list[int]) -> list[int]:
    """Entry i: how many words the suffixes ``order[i]`` and ``order[i + 1]`` begin with alike."""
    n = len(words)
    rank = [0] * n
    for r, position in enumerate(order):
        rank[position] = r
    shared, length = [0] * n, 0
    for position in range(n):
        r = rank[position]
        if r + 1 == n:
            length = 0
            continue
        other = order[r + 1]
        room = n - max(position, other)
        while length < room and words[position + length] == words[other + length]:
            length += 1
        shared[r] = length
        length = max(length - 1, 0)
    return shared[:-1]


def find_runs(words: list, min_words: int = MIN_WORDS) -> list[Run]:
    """All runs of at least ``min_words`` words, by start and period."""
    # A run of length L and period q has suffixes that share L - q words, at least half of L.
    least = max((min_words + 1) // 2, 1)
    windows = len(words) - least + 1
    if windows < 2 or len(set(zip(*(words[i:] for i in range(least))))) == windows:
        return []
    numbers: dict = {}
    symbols = [numbers.setdefault(w, len(numbers)) for w in words]
    order = suffix_array(np.array(symbols, np.int64)).tolist()
    shared = common_prefixes(symbols, order)
    parent = list(range(len(order)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    positions: dict[int, list[int]] = {}
    runs = []
    edges = sorted((i for i, length in enumerate(shared) if length >= least), key=lambda i: -shared[i])
    for i in edges:
        length = shared[i]
        small, large = root(i), root(i + 1)
        few, many = (positions.pop(r, None) or [order[r]] for r in (small, large))
        if len(few) > len(many):
            small, large, few, many = large, small, many, few
        pairs = []  # neighbours in the united class that come from different ones
        for n, position in enumerate(few):
            at = bisect_left(many, position)
            if at and (not n or few[n - 1] < many[at - 1]):
                pairs.append((many[at - 1], position))
            if at < len(many) and (n + 1 == len(few) or many[at] < few[n + 1]):
                pairs.append((position, many[at]))
        for position in few:
            insort(many, position)
        parent[small], positions[large] = large, many
        for first, second in pairs:
            period = second - first
            if (period <= length and period + length >= min_words
                    and (not first or symbols[first - 1] != symbols[second - 1])):
                runs.append(Run(first, period + length, period))
    return sorted(runs, key=lambda run: (run.start, run.period))


def without_repeats(words: list, runs: list[Run]) -> list:
    """``words`` with only the first period of each run left."""
    change = [0] * (len(words) + 1)
    for run in runs:
        change[run.start + run.period] += 1
        change[run.start + run.length] -= 1
    return [word for word, inside in zip(words, accumulate(change)) if not inside]


def _described(text: bytes | None, min_words: int) -> dict:
    words = (text or b"").split()
    runs = find_runs(words, min_words)
    kept = without_repeats(words, runs) if runs else words
    return {"n_words": len(words), "runs": [run._asdict() for run in runs],
            "collapsed": b" ".join(kept).decode("utf-8", "replace")}


def periodic_runs(text: Column, min_words: int = MIN_WORDS) -> Column:
    """A struct (n_words, runs, collapsed) for each text.

    Words are what ASCII white space separates.  ``runs`` are sorted by start and period;
    ``collapsed`` is the text with one period of each run, its words joined by one space.
    A NULL or empty text has no words and no runs.
    """
    run = pa.struct([(c, pa.int64()) for c in Run._fields])
    result = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])
    found = lambda texts: pa.array([_described(t.as_py(), min_words) for t in texts], result)
    return F.arrow_udf(found, "n_words long, runs array<struct<start long, length long, period long>>, "
                              "collapsed string")(text.cast("binary"))


def collapse_repeats(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with one period left of each run; texts without a run stay as they are."""
    found = periodic_runs(F.col(text_col), min_words)
    changed = F.when(F.size(found["runs"]) > 0, found["collapsed"]).otherwise(F.col(text_col))
    return docs.withColumn(text_col, changed)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its number of runs, the longest one and two digests.

    Of runs of one length the first counts, and of these the one with the smallest period.
    Repeated rows are reported as often as they come.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("minus"), r["start"].alias("start"), r["period"].alias("period"))))
    length, period = -F.col("best.minus"), F.col("best.period")
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(
        ",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"),
        length.alias("length"), period.alias("period"),
        F.call_function("div", 1000 * length, period).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
