"""Mixing sources to target weights.

Sources form a tree (domain, language, source by default).  A token budget is passed
down it in proportion to the weights of the children.  A subtree cannot take more than
its tokens times the allowed epochs; what it leaves goes to its siblings first, and
only what a whole family cannot take goes up to the next level.

Each leaf then fills its budget with whole epochs and the beginning of one more: its
documents in an order drawn from the seed and the number of the epoch, up to the
budget.  That beginning is a bound on the drawn order, found from the sums of narrow
slices, so no leaf is ever sorted in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslens.session import new_run_dir, written
from campuslens.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
EPOCHS = 4
SEED = 42
#: Slices of the drawn order in which tokens are summed before the bound is sought.
SLICES = 4096

#: Weights by path in the tree; what is not listed has weight 1.
Weights = dict[tuple[str | None, ...], float]


def _weight(path: list[Column], weights: Weights) -> Column:
    out = F.lit(None).cast("double")
    for key, weight in weights.items():
        if len(key) == len(path):
            same = reduce(Column.__and__, [c.eqNullSafe(F.lit(k)) for c, k in zip(path, key)])
            out = F.coalesce(out, F.when(same, F.lit(float(weight))))
    return F.coalesce(out, F.lit(1.0))


def share_budget(leaves: DataFrame, levels: tuple[str, ...], weights: Weights, budget: Column) -> DataFrame:
    """``leaves`` (levels, capacity) with ``budget``: what each leaf gets of the whole budget.

    Within a family, children full at less than their share are those with the
    smallest capacity per weight; sorted by it, running sums give the level to
    which all others fill up.  A child of weight 0 gets nothing.
    """
    out = leaves.withColumn("budget", budget)
    for depth, level in enumerate(levels, start=1):
        path = list(levels[:depth])
        nodes = out.groupBy(*path).agg(F.sum("capacity").alias("room"), F.first("budget").alias("given"))
        weighted = nodes.withColumn("weight", _weight([F.col(c) for c in path], weights)).filter(
            F.col("weight") > 0).withColumn("full_at", F.col("room") / F.col("weight"))
        family = Window.partitionBy(*path[:-1]) if depth > 1 else Window.partitionBy(F.lit(0))
        order = family.orderBy("full_at", level)
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        fill = weighted.withColumn("fill", (F.col("given") - before) / rest)
        # The first child that is not full sets the level for itself and all after it.
        fill = fill.withColumn("fill", F.min(F.when(F.col("fill") < F.col("full_at"), F.struct(
            "full_at", level, "fill"))).over(family)["fill"])
        given = F.least("room", F.coalesce(F.col("fill") * F.col("weight"), F.col("room")))
        shares = fill.select(*[F.col(c).alias(f"_{c}") for c in path], given.alias("_given"))
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in path])
        out = out.join(shares, same, "left").withColumn("budget", F.coalesce("_given", F.lit(0.0))).drop(
            "_given", *[f"_{c}" for c in path])
    return out


def draw(seed: int, epoch: Column, document: Column) -> Column:
    """The place of a document in the order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch, document)


def plan_mixture(rows: DataFrame, levels: tuple[str, ...], weights: Weights, tokens: int | None = None,
                 epochs: int = EPOCHS, seed: int = SEED) -> DataFrame:
    """One row per leaf of ``rows`` (levels, document, tokens): how much of it to take.

    ``whole`` epochs are taken entirely; of epoch ``whole`` + 1 the documents drawn
    up to ``bound`` (none if NULL), whose tokens do not exceed the rest of the
    budget.  ``tokens`` is the whole budget, by default all tokens of ``rows``.
    """
    run = new_run_dir(rows.sparkSession, "mixing")
    leaves = written(rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), f"{run}/leaves")
    budget = F.lit(float(tokens if tokens is not None else leaves.agg(F.sum("tokens")).first()[0] or 0))
    shared = share_budget(leaves.withColumn("capacity", F.col("tokens") * epochs), levels, weights, budget)
    # Adding up shares may leave a budget a hair below the whole epochs it stands for.
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0)
    leaf = written(shared.withColumn("whole", whole.cast("int")).withColumn(
        "rest", F.greatest(F.col("budget") - F.col("whole") * F.col("tokens"), F.lit(0.0)))
        .drop("capacity"), f"{run}/budgets")
    # A leaf without a rest takes nothing of a further epoch and needs no bound.
    named = leaf.filter(F.col("rest") > 0).select(*[F.col(c).alias(f"_{c}") for c in levels], "whole", "rest")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in levels])
    drawn = rows.join(named, same).withColumn("drawn", draw(seed, F.col("whole") + 1, F.col("document")))
    drawn = drawn.withColumn("slice", F.shiftright("drawn", 64 - SLICES.bit_length() + 1))
    slices = drawn.groupBy(*levels, "slice", "rest").agg(F.sum("tokens").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*levels).orderBy("slice"))
    sums = slices.withColumn("upto", upto)
    # Whole slices below the budget, and the one slice of each leaf in which it ends.
    ends = sums.filter((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("n") <= F.col("rest"))).groupBy(
        *levels).agg(F.min_by(F.struct("slice", (F.col("upto") - F.col("n")).alias("below")), "slice").alias("end"))
    ends = ends.select(*[F.col(c).alias(f"_{c}") for c in levels], F.col("end.slice").alias("_slice"), "end.below")
    inside = drawn.drop(*[f"_{c}" for c in levels]).join(ends, same & (F.col("slice") == F.col("_slice")))
    running = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("drawn"))
    last = inside.withColumn("upto", F.col("below") + running).filter(F.col("upto") <= F.col("rest")).groupBy(
        *levels).agg(F.max("drawn").alias("last"))
    start = lambda c: F.shiftleft(c, 64 - SLICES.bit_length() + 1)
    # Nothing lies below the lowest slice, which starts at the smallest long.
    bound = F.coalesce("last", F.when(F.col("_slice") > -SLICES // 2, start(F.col("_slice")) - 1))
    last = last.select(*[F.col(c).alias(f"x_{c}") for c in levels], "last")
    end = ends.join(last, reduce(Column.__and__, [F.col(f"_{c}").eqNullSafe(F.col(f"x_{c}")) for c in levels]), "left")
    end = end.select(*[f"_{c}" for c in levels], bound.alias("bound"))
    out = leaf.join(end, same, "left")
    bound = F.when(F.col("whole") < epochs, F.col("bound")).alias("bound")
    return written(out.select(*levels, "tokens", "budget", "whole", bound), f"{run}/plan")


def mix(docs: DataFrame, weights: Weights, levels: dict[str, Column], tokens: int | None = None,
        epochs: int = EPOCHS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of the mixture with ``epochs``: how many times each is to be read.

    ``levels`` names the levels of the tree from the top and gives the column of
    each; NULL is a value like others.  Tokens are words.  Rows with one id are
    drawn together; texts without words are free and drawn like others.  A column
    ``epochs`` of ``docs`` is replaced.
    """
    names = tuple(levels)
    path = [c.cast("string").alias(f"l_{n}") for n, c in levels.items()]
    words = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    rows = written(docs.select(*[c.cast("string").alias(n) for n, c in levels.items()],
                               F.col(id_col).alias("document"), words.cast("long").alias("tokens")),
                   f"{new_run_dir(docs.sparkSession, 'mixing')}/tokens")
    plan = plan_mixture(rows, names, weights, tokens, epochs, seed).select(
        *[F.col(n).alias(f"p_{n}") for n in names], F.col("whole").alias("p_whole"), F.col("bound").alias("p_bound"))
    same = reduce(Column.__and__, [F.col(f"l_{n}").eqNullSafe(F.col(f"p_{n}")) for n in names])
    more = draw(seed, F.col("p_whole") + 1, F.col(id_col)) <= F.col("p_bound")
    taken = (F.col("p_whole") + F.coalesce(more, F.lit(False)).cast("int")).alias("epochs")
    kept = [c for c in docs.columns if c != "epochs"]
    return docs.select(*kept, *path).join(plan, same).select(*kept, taken).filter(F.col("epochs") > 0)


#: Languages of the corpus by weight, under every domain; sources of a language count alike.
LANGUAGE_WEIGHTS = {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.5}


def corpus_levels() -> dict[str, Column]:
    """Collection, language and source.  Sources are dealt to four collections by their name."""
    collection = F.concat(F.lit("collection-"), F.crc32(F.coalesce("source", F.lit(""))) % 4)
    return {"domain": collection, "lang": F.col("lang"), "source": F.col("source")}


def corpus_weights() -> Weights:
    return {(f"collection-{n}", lang): w for n in range(4) for lang, w in LANGUAGE_WEIGHTS.items()}


def corpus_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a training run of as many tokens as the corpus has should read, and how often."""
    docs = read_table(spark, data_dir, "documents")
    return mix(docs, corpus_weights(), corpus_levels()).select("doc_id", "lang", "source", "epochs")
