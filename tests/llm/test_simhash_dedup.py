import re

import numpy as np
from xxhash import xxh64_intdigest

from campuslens.llm.simhash_dedup import (drop_near_duplicates, fingerprint, near_dedup_report,
                                          near_duplicate_groups)
from campuslens.llm.trie_join import components_within


def slow_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, distance=4):
    """Smallest reachable index, comparing every fingerprint with every other."""
    values = np.array(prints, np.uint64)
    label = np.arange(len(values))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= distance
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return label
        label = new


def test_trie_join_equals_all_pairs():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**64, 12, np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)) for _ in range(1500)]
    values = np.unique(np.array([int(rng.choice(centres)) ^ f for f in flips] + [0, 2**64 - 1], np.uint64))
    got = components_within(values, np.array([0]), 4)
    assert (got == slow_components(values)).all()
    cut = len(values) // 2
    both = np.concatenate([slow_components(values[:cut]), slow_components(values[cut:]) + cut])
    assert (components_within(values, np.array([0, cut]), 4) == both).all()


def test_odd_rows(spark):
    base = "the quick brown fox jumps over the lazy dog while seven wizards watch " * 40
    rows = [(9, base), (4, base + "quietly"), (7, base.upper()), (2, None), (3, ""), (5, " \n"), (6, "Été"),
            (8, "one two"), (9, base), (None, base), (None, "alone"), (11, "é x y " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'clash' as id", "'clash' as component_id", "1 as pair")
    got = near_duplicate_groups(docs).collect()
    assert {r.print % 2**64 for r in got} == {slow_fingerprint(t) for _, t in rows}
    group = {r.id: r.component_id for r in got if r.id is not None}
    assert group == {9: 4, 4: 4, 7: 4, 2: 2, 3: 2, 5: 2, 6: 6, 8: 8, 11: 11}
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 0, 2, 4, 6, 8, 11]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_whole_table(spark, sf001):
    rows = sorted(map(tuple, spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()))
    prints = [fingerprint((t or "").encode()) for _, t in rows]
    assert prints[::10] == [slow_fingerprint(t) for _, t in rows[::10]]
    label = slow_components(prints)
    want = [(i, f"{p:016x}", rows[c][0]) for (i, _), p, c in zip(rows, prints, label)]
    assert sorted(map(tuple, near_dedup_report(spark, sf001).collect())) == want
    assert len(set(label)) < len(rows)
