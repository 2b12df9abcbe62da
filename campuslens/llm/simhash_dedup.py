"""Near-duplicate documents by SimHash.

A fingerprint has a bit set where more than half of the document's word shingles
have it set in their XXH64.  Documents whose fingerprints differ in few bits are
linked; linked documents form groups.

Fingerprints are cut into two bands more than bits may differ, so linked ones agree
in two bands at least.  For each pair of bands, the fingerprints that agree there
form a trie, and tries are joined with themselves in parallel (``trie_join``).  Equal
fingerprints are merged first, and a trie returns at most one link per fingerprint,
so no group is ever written out pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from campuslens.llm.trie_join import BITS, components_within
from campuslens.operators.components import connected_components
from campuslens.session import new_run_dir, written
from campuslens.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints of whole tries that a task joins at a time.
JOIN_ROWS = 2**18
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text, unsigned; zero for a text without words.

    Words are runs of anything but ASCII white space, A-Z lower-cased; a text of
    fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), np.uint64, len(words) - k + 1)
    by_byte = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(by_byte[:, b], minlength=256) @ _BITS_OF_BYTE for b in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a long with the same 64 bits."""
    def run(texts: pa.Array) -> pa.Array:
        prints = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
        return pa.array(prints.view(np.int64))

    return F.arrow_udf(run, "long")(text.cast("binary"))


def bands(max_bits: int) -> list[int]:
    """Masks of max_bits + 2 bands that together cover the fingerprint."""
    edges = np.linspace(0, BITS, max_bits + 3).round().astype(int)
    return [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]


def _join_tries(max_bits: int):
    """Tries arrive sorted by (band pair, shared bits, fingerprint); links of whole tries leave."""
    def links(table: pa.Table) -> pa.RecordBatch:
        pair, shared, prints, ids = (table.column(c).to_numpy() for c in ("pair", "shared", "print", "id"))
        new = np.concatenate([[True], (pair[1:] != pair[:-1]) | (shared[1:] != shared[:-1])])
        to = components_within(prints.view(np.uint64) ^ np.uint64(1 << 63), np.flatnonzero(new), max_bits)
        moved = to != np.arange(len(to))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[to[moved]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < JOIN_ROWS:
                continue
            table = pa.Table.from_batches(held)
            pair, shared = table.column("pair").to_numpy(), table.column("shared").to_numpy()
            last = np.flatnonzero((pair != pair[-1]) | (shared != shared[-1]))
            whole = int(last[-1]) + 1 if len(last) else 0
            if whole:
                yield links(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if sum(b.num_rows for b in held):
            yield links(pa.Table.from_batches(held))

    return run


def linked_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between ids that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one row (print, id) per distinct fingerprint.  There is a path of
    links between two ids exactly if there is one of fingerprints each within
    ``max_bits`` of the next.
    """
    as_long = lambda mask: F.lit(mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask).cast("long")
    masks = [a | b for a, b in combinations(bands(max_bits), 2)]
    agreeing = F.explode(F.array(*[F.struct(F.lit(n).alias("pair"), F.col("print").bitwiseAND(
        as_long(mask)).alias("shared")) for n, mask in enumerate(masks)]))
    rows = prints.select(agreeing.alias("t"), "print", "id").select("t.pair", "t.shared", "print", "id")
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartition(parts, "pair", "shared").sortWithinPartitions("pair", "shared", "print")
            .mapInArrow(_join_tries(max_bits), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, text_hash, print, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that links reach, the row's own included.
    NULL and empty texts have the fingerprint zero and are linked like others.
    Rows without an id belong to the group of their fingerprint, and to none
    (NULL) where no row with that fingerprint has an id.
    """
    run = new_run_dir(docs.sparkSession, "simhash")
    rows = written(docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"),
                               simhash(F.col(text_col), shingle_words).alias("print")), f"{run}/prints")
    first = written(rows.groupBy("print").agg(F.min("id").alias("id")), f"{run}/distinct")
    joined = connected_components(linked_prints(first.dropna(), max_bits))
    named = first.join(joined, first["id"] == joined["node"], "left").select(
        "print", F.coalesce("component", "id").alias("component_id"))
    return rows.join(named, "print").select("id", "text_hash", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row left of each group; rows that belong to no group stay.

    All columns stay as they were.  Of rows that repeat the id that stays, one is left.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    stays = (groups.filter(F.col("component_id").isNotNull() & F.col("id").isNotNull())
             .groupBy("component_id").agg(F.min(F.struct("id", "text_hash")).alias("s")).select("s.*"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col(id_col).cast("long").alias("id"),
                       F.xxhash64(text_col).alias("text_hash"))
    one = Window.partitionBy("id", "text_hash").orderBy(F.lit(0))
    kept = rows.join(stays, ["id", "text_hash"]).withColumn("nth", F.row_number().over(one)).filter(F.col("nth") == 1)
    return kept.select("row.*").unionByName(docs.filter(F.col(id_col).isNull()))


def near_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id of its group."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")
