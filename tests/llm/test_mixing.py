from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from campuslens.llm.mixing import corpus_levels, corpus_mixture, corpus_weights, mix, share_budget


def slow_shares(tree, path, weights, budget, out):
    """Pour the budget into the children bit by bit: again and again share what full ones leave."""
    if not isinstance(tree, dict):
        out[path] = budget
        return out
    room = lambda t: sum(map(room, t.values())) if isinstance(t, dict) else t
    given, rest = dict.fromkeys(tree, 0.0), budget
    while rest > 1e-6:
        open_ = {k: weights.get((*path, k), 1.0) for k in tree if room(tree[k]) - given[k] > 1e-9}
        open_ = {k: w for k, w in open_.items() if w > 0}
        if not open_:
            break
        total, left = sum(open_.values()), 0.0
        for k, w in open_.items():
            more = min(rest * w / total, room(tree[k]) - given[k])
            given[k] += more
            left += rest * w / total - more
        rest = left
    for k, child in tree.items():
        slow_shares(child, (*path, k), weights, given[k], out)
    return out


@pytest.mark.parametrize("budget", [0, 50, 400, 1000, 5000])
def test_shortages_go_to_siblings_before_ancestors(spark, budget):
    tree = {"web": {"en": {"a": 10.0, "b": 900.0, "c": 0.0}, "de": {"a": 5.0}}, "books": {"en": {"x": 300.0, "y": 3.0}},
            None: {"fr": {None: 40.0}}}
    weights = {("web",): 3.0, ("web", "en", "a"): 5.0, ("books", "en", "y"): 0.0, ("web", "de"): 2.0}
    rows = [(d, l, s, c) for d, ls in tree.items() for l, ss in ls.items() for s, c in ss.items()]
    leaves = spark.createDataFrame(rows, "domain string, lang string, source string, capacity double")
    got = {(r.domain, r.lang, r.source): r.budget for r in share_budget(
        leaves, ("domain", "lang", "source"), weights, F.lit(float(budget))).collect()}
    assert got == pytest.approx(slow_shares(tree, (), weights, float(budget), {}), abs=1e-3)


def test_odd_rows(spark):
    rows = [(i, "w " * (i % 7), ("a", "b", None)[i % 3]) for i in range(300)] + [(1, None, "a"), (None, "x y", "b")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "9 as epochs", "1 as tokens", "2 as slice")
    by = {"source": F.col("source")}
    got = mix(docs, {("a",): 3.0}, by, tokens=900)
    assert got.columns == ["doc_id", "text", "source", "tokens", "slice", "epochs"]
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in mix(docs, {("a",): 3.0}, by, tokens=900).collect()]
    taken = defaultdict(int)
    for r in got.collect():
        taken[r.source] += r.epochs * len((r.text or "").split())
    assert {k: round(v, -1) for k, v in taken.items()} == pytest.approx({"a": 540, "b": 180, None: 180}, abs=11)
    assert mix(docs, {}, by, tokens=0).filter("text like '%w%'").count() == 0
    everything = mix(docs, {}, by, tokens=10**9, epochs=2)
    assert everything.count() == len(rows) and {r.epochs for r in everything.collect()} == {2}
    assert mix(docs.limit(0), {}, by).count() == 0


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select(
        "doc_id", F.size(F.split("text", r"\s+")).alias("n"), *[c.alias(k) for k, c in corpus_levels().items()]).collect()
    tree, leaf = {}, {}
    for r in docs:
        family = tree.setdefault(r.domain, {}).setdefault(r.lang, {})
        family[r.source] = family.get(r.source, 0) + 4 * r.n
        leaf[r.doc_id] = ((r.domain, r.lang, r.source), r.n)
    want = slow_shares(tree, (), corpus_weights(), float(sum(r.n for r in docs)), {})
    taken = defaultdict(int)
    for r in corpus_mixture(spark, sf001).collect():
        taken[leaf[r.doc_id][0]] += r.epochs * leaf[r.doc_id][1]
    largest = max(n for _, n in leaf.values())
    assert all(-5 < want[k] - taken[k] < largest for k in want)


def test_large_leaves_without_a_part_of_an_epoch(spark):
    """With so many documents the lowest slice of the drawn order holds tokens in every leaf."""
    docs = spark.range(60_000).selectExpr("id as doc_id", "'x y' as text", "if(id % 2 = 0, 'open', 'shut') as source")
    by = {"source": F.col("source")}
    full = mix(docs, {("shut",): 0.0}, by, tokens=10**9, epochs=2)
    assert [tuple(r) for r in full.groupBy("source", "epochs").count().collect()] == [("open", 2, 30_000)]
    assert mix(docs, {}, by, tokens=2).count() == 0
