"""Nearest neighbours equal those found by comparing every pair."""

from __future__ import annotations

import random

import pytest

from campuslens.operators.nearest import nearest_in_group
from campuslens.plans import reference_sql
from campuslens.plans.peers import comparable_programmes
from tests.oracle import assert_same_rows


def slow_neighbours(rows, k):
    out = []
    for i, g, *p in rows:
        near = sorted((sum((a - b) ** 2 for a, b in zip(p, q)), j) for j, h, *q in rows if h == g and j != i)
        out += [(i, n + 1, j, d) for n, (d, j) in enumerate(near[:k])]
    return sorted(out)


@pytest.mark.parametrize("k", [1, 4])
def test_clusters_outliers_equal_points_and_small_groups(spark, k):
    draw = random.Random(3)
    near = lambda centre, spread: [min(max(int(draw.gauss(centre, spread)), 0), 10_000) for _ in range(2)]
    points = ([("a", *near(2_000, 40)) for _ in range(150)] + [("a", *near(9_000, 900)) for _ in range(40)]
              + [("a", 5_000, 5_000)] * 30 + [("a", 0, 10_000), ("a", 10_000, 0)]
              + [("b", 1, 1), ("b", 10_000, 10_000), ("c", 7, 7), (None, 3, 3), (None, 3, 3)])
    draw.shuffle(points)
    rows = [(i, *p) for i, p in enumerate(points)]
    got = nearest_in_group(spark.createDataFrame(rows, "n long, g string, x int, y int"), ["g"], ["x", "y"], "n", k)
    assert sorted(map(tuple, got.collect())) == slow_neighbours(rows, k)


def test_no_table_of_points_is_sent_to_every_task(spark, capsys):
    rows = spark.createDataFrame([(i, "a", i % 7, i % 5) for i in range(60)], "n long, g string, x int, y int")
    nearest_in_group(rows, ["g"], ["x", "y"], "n", 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_comparable_programmes_match_the_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(comparable_programmes(spark, data_dir), reference_sql("comparable_programmes"), data_dir)
