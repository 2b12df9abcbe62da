"""Connected components of a graph given by its links.

Links are rewired until every node points at the smallest node of its component:
a "large star" step hangs each node's larger neighbours on its smallest one, a
"small star" step does the same for the smaller neighbours.  The number of rounds
grows with the logarithm of the longest chain, not with its length.  Minima are
partial aggregations, so a node with very many links adds no large group; the
join that hands them back is one that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.session import new_run_dir, written


def _hang(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links (a, b) regrouped: the neighbours of each a are linked to the smallest of them and a."""
    low = links.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a"), F.least("a", "m").alias("m"))
    moved = links.join(low, "a")
    if larger_only:
        return moved.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"),
                                                            F.col("m").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        low.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Links may repeat, point either way or join a node to itself; those with a
    NULL end are ignored.  Nodes are compared by their column's order.  Raises
    ``RuntimeError`` if ``max_rounds`` do not suffice.
    """
    run = new_run_dir(links.sparkSession, "connected_components")
    nodes = links.select("a", "b").dropna()
    state = written(nodes.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), f"{run}/links")
    alone = state.filter(F.col("a") == F.col("b")).select("a", "b")
    edges, before = state.filter(F.col("a") != F.col("b")), None
    for n in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both, larger_only=True).filter(F.col("a") != F.col("b")).distinct()
        small = _hang(large, larger_only=False).filter(F.col("a") != F.col("b")).distinct()
        edges = written(small, f"{run}/round={n}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if tuple(now) == before:
            break
        before = tuple(now)
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = edges.select(F.col("b").alias("a"), "b").unionByName(alone.join(
        edges, "a", "left_anti")).distinct()
    return edges.unionByName(roots).distinct().select(F.col("a").alias("node"),
                                                      F.col("b").alias("component"))
