"""Connected components, name links and work folders."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from campuslens.operators.components import connected_components
from campuslens.operators.resolve import containment_pairs
from campuslens.session import shared_root


def test_components_of_chains_hubs_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(40, 7), (3, 3), (None, 5), (9, 8), (8, 9)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 41)} | {3: 3}
    assert {r.node: r.component for r in got} == want and len(got) == len(want)
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_every_empty_pattern_matches_every_text(spark):
    probes = spark.createDataFrame([(1, ""), (2, ""), (3, "b")], "pid long, pattern string")
    texts = spark.createDataFrame([(1, "abc"), (2, "")], "tid long, text string")
    assert sorted(map(tuple, containment_pairs(probes, texts).collect())) == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)]


def test_a_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(session)
