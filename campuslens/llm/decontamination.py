"""Removal of benchmark passages from training texts.

Test items form a generalised suffix automaton (``item_automaton``); each text is
streamed through it while the length of the longest match is tracked.  Runs of words
inside a long enough match are cut out, and documents of which too large a share was
hit are removed altogether.  Items are read in blocks of bounded size, one pass over
the texts for each, so a benchmark of any size can be used.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.llm.item_automaton import ItemAutomaton
from campuslens.session import new_run_dir, written
from campuslens.sources.tables import read_table

WINDOW = 10
#: Bytes of item texts that make up one automaton, at most (one longer item excepted).
BLOCK_BYTES = 16 * 2**20
_FOUND = "struct<n_words:long,spans:array<struct<first:long,last:long>>,items:array<long>>"
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def _blocks(items: DataFrame, item_col: str, text_col: str, block_bytes: int):
    """Lists of (item, text) of bounded size, one at a time on the driver."""
    block, size = [], 0
    rows = items.select(F.col(item_col).cast("long"), F.col(text_col).cast("binary")).dropna()
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item, bytes(text)))
        size += len(text)
    yield block


def _matches(block: list[tuple[int, bytes]], window: int):
    def run(texts: pa.Array, before: pa.Array) -> pa.Array:
        automaton = automata.get(0) or automata.setdefault(0, ItemAutomaton(block, window))
        rows = []
        for text, old in zip(texts, before):
            new, old = automaton.match(text.as_py()), old.as_py()
            spans, items = new.spans, new.items
            if old:
                spans = _union(spans + [(s["first"], s["last"]) for s in old["spans"]])
                items = sorted({*items, *old["items"]})
            rows.append({"n_words": new.n_words, "items": items,
                         "spans": [{"first": a, "last": b} for a, b in spans]})
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
            ("items", pa.list_(pa.int64()))]))

    automata: dict[int, ItemAutomaton] = {}  # built once in each task
    return F.arrow_udf(run, _FOUND)


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def find_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``passages``: its words, the runs of hit words and the items found.

    A word is hit when it lies in a place where ``window`` consecutive words of an
    item stand, or all words of a shorter item.  NULL and empty texts have no
    words; items without id or words are never found.  A column ``passages`` of
    ``docs`` is replaced.
    """
    found = docs.withColumn("passages", F.lit(None).cast(_FOUND))
    run = new_run_dir(docs.sparkSession, "decontamination")
    for n, block in enumerate(_blocks(items, item_col, item_text_col, block_bytes)):
        if n:
            found = written(found, f"{run}/block={n}")
        found = found.withColumn("passages", _matches(block, window)(
            F.col(text_col).cast("binary"), F.col("passages")))
    return found


def hit_words(passages: Column) -> Column:
    return F.aggregate(passages["spans"], F.lit(0).cast("long"),
                       lambda n, s: n + s["last"] - s["first"] + 1)


def _cut(texts: pa.Array, passages: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts, passages):
        text, spans = text.as_py(), found.as_py()["spans"]
        if text and spans:
            places = [m.span() for m in _WORD.finditer(text)]
            for span in reversed(spans):
                text = text[:places[span["first"]][0]] + text[places[span["last"]][1]:]
        out.append(text)
    return pa.array(out, pa.binary())


def remove_passages(docs: DataFrame, items: DataFrame, max_share: float, text_col: str = "text",
                    window: int = WINDOW) -> DataFrame:
    """``docs`` without benchmark passages: hit runs are cut from the texts.

    Documents of whose words more than ``max_share`` are hit are removed; 0 removes
    every document that holds a passage.  Documents without hits stay as they are.
    """
    found = find_passages(docs, items, text_col, window=window)
    hit = hit_words(F.col("passages"))
    kept = found.filter(hit <= F.col("passages.n_words") * max_share)
    if max_share > 0:
        cut = F.arrow_udf(_cut, "binary")(F.col(text_col).cast("binary"), F.col("passages"))
        kept = kept.withColumn(text_col, cut.cast("string"))
    return kept.select(*docs.columns)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    hit = hit_words(F.col("passages"))
    ids = F.array_sort(F.transform("passages.items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", F.col("passages.n_words").alias("n_words"), hit.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
