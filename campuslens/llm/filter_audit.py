"""How document filters interact, whatever order they are applied in.

Each document fails some of the filters.  Documents that fail the same ones fill one
cell, so a part of the corpus is described by at most 2 ** filters cells of counts.  A
walk over all sets of active filters in Gray-code order toggles one filter at a time;
every cell keeps a counter of the active filters that it fails, and its documents leave
or rejoin the survivors as that counter leaves or reaches zero.  What any step of any
order removes is then the difference of two stored survivor counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.sources.tables import read_table

MIN_WORDS = 200
#: Orders and sets of filters grow too fast beyond this many.
MAX_FILTERS = 7
SYMBOLS = b"#$%&*|"
#: The filters of ``filter_audit_report`` on the text alone, and the one that finds copies.
TEXT_FILTERS, COPIES = "ABCD", "E"

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUED = bytes(range(0x80, 0xC0))  # UTF-8 bytes that begin no character
_MEASURES = ("documents", "good", "toxic")


def text_failures(text: bytes | None) -> int:
    """The filters that a text fails, as bits: few words, repeated words, capitals, symbols."""
    text = text or b""
    words = text.split()
    chars = len(text.translate(None, _CONTINUED))
    capitals = len(text) - len(text.translate(None, _UPPER))
    return ((len(words) < MIN_WORDS) + 2 * (2 * len(set(words)) < len(words))
            + 4 * (100 * capitals > 2 * chars) + 8 * (len(text.translate(None, SYMBOLS)) < len(text)))


def failed_filters(text: Column) -> Column:
    return F.arrow_udf(lambda texts: pa.array([text_failures(t.as_py()) for t in texts], pa.int32()),
                       "int")(text.cast("binary"))


def failure_cells(rows: DataFrame, copies_bit: int) -> DataFrame:
    """(part, failed, documents, good, toxic): documents counted by the filters they fail.

    ``rows`` has (id, part, sha, failed, good, toxic), where ``sha`` stands for the text and
    ``failed`` depends on the text alone.  The first row with a text, by id and then by part and labels, passes the filter
    ``copies_bit``; all others fail it, also those that repeat an id.  Rows without an id
    come last.  Copies are counted before they are sent, so a text that fills a third of
    the corpus sends one row per task and part.
    """
    one = F.struct(F.col("id").isNull().alias("no_id"), "id", "part", "good", "toxic")
    per_text = rows.groupBy("sha", "part", "failed").agg(
        F.min(one).alias("first"), F.count(F.lit(1)).alias("documents"), F.sum("good").alias("good"),
        F.sum("toxic").alias("toxic"))
    firsts = per_text.groupBy("sha", "failed").agg(F.min("first").alias("first"))
    copy = F.col("failed").bitwiseOR(F.lit(copies_bit)).alias("failed")
    counts = [per_text.select("part", copy, *_MEASURES)]
    for failed, sign in ((F.col("failed"), 1), (copy, -1)):
        counts.append(firsts.select("first.part", failed, F.lit(sign).cast("long").alias("documents"),
                                    (sign * F.col("first.good")).alias("good"),
                                    (sign * F.col("first.toxic")).alias("toxic")))
    return reduce(DataFrame.unionByName, counts).groupBy("part", "failed").agg(
        *[F.sum(m).alias(m) for m in _MEASURES])


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left of ``cells`` (filters failed, measure) under each set of active filters."""
    left = np.zeros_like(cells)
    failing = np.zeros(len(cells), int)  # active filters that the documents of a cell fail
    alive, active = cells.sum(axis=0), 0
    left[0] = alive
    masks = np.arange(len(cells))
    for step in range(1, len(cells)):
        toggled = step & -step  # the bit in which neighbouring Gray codes differ
        active ^= toggled
        holds = masks & toggled > 0
        if active & toggled:
            alive = alive - cells[holds & (failing == 0)].sum(axis=0)
            failing[holds] += 1
        else:
            failing[holds] -= 1
            alive = alive + cells[holds & (failing == 0)].sum(axis=0)
        left[active] = alive
    return left


def order_steps(cells: np.ndarray, names: str) -> Iterator[dict]:
    """One row per order of the filters and step, from the counts of each cell."""
    left = survivors(cells)
    masks = np.arange(len(cells))
    total = [int(cells[masks & 1 << f > 0, 0].sum()) for f in range(len(names))]
    steps, removed_by = [], [0] * len(names)
    for order in permutations(range(len(names))):
        active = 0
        for n, f in enumerate(order, 1):
            gone = (left[active] - left[active | 1 << f]).tolist()
            active |= 1 << f
            removed_by[f] += gone[0]
            steps.append((order, n, f, int(left[active, 0]), gone))
    for order, n, f, kept, (removed, good, toxic) in steps:
        yield {"filter_order": "".join(names[i] for i in order), "step": n, "kept": kept,
               "removed": removed, "redundant": total[f] - removed, "unique_fails": int(cells[1 << f, 0]),
               "good_lost": good, "toxic_lost": toxic, "shapley": removed_by[f]}


def audit_orders(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    """What every filter removes at every step of every order, for each part of the corpus.

    ``cells`` comes from ``failure_cells``; bit i of ``failed`` stands for ``names[i]``, a
    letter.  ``shapley`` is what a filter removes summed over all orders.  An empty corpus
    has no parts and gives no rows.
    """
    names = "".join(names)
    if len(names) > MAX_FILTERS:
        raise ValueError(f"at most {MAX_FILTERS} filters can be audited together")
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    schema = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()),
                        *[(c, pa.int64()) for c in counts]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                table = np.zeros((2 ** len(names), len(_MEASURES)), np.int64)
                for cell in row["cells"]:
                    table[cell["failed"]] = [cell[m] for m in _MEASURES]
                yield pa.RecordBatch.from_pylist(
                    [{"part": row["part"], **step} for step in order_steps(table, names)], schema)

    per_part = cells.groupBy("part").agg(F.collect_list(F.struct("failed", *_MEASURES)).alias("cells"))
    return per_part.mapInArrow(run, "part string, filter_order string, step int, "
                               + ", ".join(f"{c} long" for c in counts))


def filter_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five text filters overlap in each source of ``documents``, in all 120 orders.

    Documents without a source form the part ''.  A document counts as good or toxic if any
    of its labels says so.
    """
    says = lambda label: F.max(F.coalesce(F.col(label) == 1, F.lit(False)).cast("long")).alias(label)
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(says("quality"), says("toxic"))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), failed_filters(F.col("text")).alias("failed"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("sha"))
    rows = docs.join(labels, "doc_id", "left").select(
        F.col("doc_id").alias("id"), "part", "sha", "failed",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    return audit_orders(failure_cells(rows, 1 << len(TEXT_FILTERS)), TEXT_FILTERS + COPIES)
