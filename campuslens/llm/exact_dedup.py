"""Exact duplicates of texts, found through an extendible-hash index on shared files.

Texts are equal when they are identical after each run of ASCII white space is
replaced by one space.  Their 64-bit hash places them in the index.  Its directory
starts with one bucket and doubles while any bucket holds more than its share of
bytes, splitting only the overfull ones.  Each bucket is a range of hashes owned by
one task, which chains texts under one hash and compares them byte by byte.  Copies
are merged before they are sent, so a text that makes up a third of the corpus
reaches its owner once per sending task.  The index is a table below the shared
checkpoint folder; documents look themselves up in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslens.llm.texts import single_spaced
from campuslens.session import new_run_dir, written
from campuslens.sources.tables import read_table

#: The directory never has more than 2 ** MAX_DEPTH cells.
MAX_DEPTH = 16
BUCKET_BYTES = 32 * 2**20
#: Distinct texts that a sending task holds to merge copies, in bytes.
HELD_BYTES = 48 * 2**20


def directory(cell_bytes: np.ndarray, bucket_bytes: int) -> np.ndarray:
    """The bucket of each cell, given the bytes that hash to each of 2 ** MAX_DEPTH cells.

    Buckets are numbered in hash order.  One cell is never split further.
    """
    buckets = [(0, len(cell_bytes))]
    while True:
        split = []
        for low, high in buckets:
            if high - low > 1 and cell_bytes[low:high].sum() > bucket_bytes:
                middle = (low + high) // 2
                split += [(low, middle), (middle, high)]
            else:
                split.append((low, high))
        if len(split) == len(buckets):
            return np.repeat(np.arange(len(buckets), dtype=np.int32), [h - l for l, h in buckets])
        buckets = split


def _smaller(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def _merge_before_sending(cells: np.ndarray):
    schema = pa.schema([("bucket", pa.int32()), ("key", pa.int64()), ("text", pa.binary()),
                        ("id", pa.int64()), ("copies", pa.int64())])

    def send(held: dict) -> pa.RecordBatch:
        keys = np.fromiter((k for k, _ in held), np.int64, len(held))
        return pa.RecordBatch.from_arrays([
            pa.array(cells[(keys.view(np.uint64) >> np.uint64(64 - MAX_DEPTH)).astype(np.int64)]),
            pa.array(keys), pa.array([t for _, t in held], pa.binary()),
            pa.array([i for i, _ in held.values()], pa.int64()),
            pa.array([n for _, n in held.values()], pa.int64())], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for i, key, text in zip(*(batch.column(c).to_pylist() for c in ("id", "key", "text"))):
                known = held.get((key, text))
                held[key, text] = (_smaller(i, known[0]), known[1] + 1) if known else (i, 1)
                size += 0 if known else len(text)
                if size > HELD_BYTES:
                    yield send(held)
                    held, size = {}, 0
        if held:
            yield send(held)

    return run


def _own_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a bucket sorted by key: merge equal texts, one result per distinct text."""
    def close(chain: dict, out: list) -> None:
        out += [(key, hashlib.sha256(text).hexdigest(), i, n) for (key, text), (i, n) in chain.items()]

    names = ["key", "text_sha256", "keep_id", "group_size"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64()]
    current, chain = None, {}
    for batch in batches:
        out: list = []
        for key, text, i, n in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "id", "copies"))):
            if key != current:
                close(chain, out)
                current, chain = key, {}
            known = chain.get((key, text))
            chain[key, text] = (_smaller(i, known[0]), known[1] + n) if known else (i, n)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
    out = []
    close(chain, out)
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(key, text_sha256, keep_id, group_size): one row per distinct text, on shared files."""
    text = single_spaced(F.col(text_col))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).select(
        "id", F.xxhash64("text").alias("key"), F.col("text").cast("binary").alias("text"))
    cell = F.shiftrightunsigned("key", 64 - MAX_DEPTH).cast("int")
    sizes = rows.groupBy(cell.alias("cell")).agg(F.sum(F.octet_length("text")).alias("n")).collect()
    cell_bytes = np.zeros(2**MAX_DEPTH, np.int64)
    cell_bytes[[r.cell for r in sizes]] = [r.n for r in sizes]
    cells = directory(cell_bytes, bucket_bytes)
    sent = rows.mapInArrow(_merge_before_sending(cells),
                           "bucket int, key long, text binary, id long, copies long")
    owned = sent.repartitionById(int(cells[-1]) + 1, F.col("bucket")).sortWithinPartitions("key")
    index = owned.mapInArrow(_own_bucket, "key long, text_sha256 string, keep_id long, group_size long")
    return written(index, f"{new_run_dir(docs.sparkSession, 'exact_index')}/index")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    The smallest id of equal texts stays.  NULL texts count as empty.  Rows that
    repeat id and text are all marked alike.  A row without an id stays only when
    its group has no ids.
    """
    index = build_index(docs, id_col, text_col, bucket_bytes)
    rows = docs.select(F.col(id_col), F.sha2(single_spaced(F.col(text_col)), 256).alias("text_sha256"))
    return rows.join(index, "text_sha256").select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all its columns as they were.

    That is the row with the smallest id, any one of them if it is repeated.
    """
    index = build_index(docs, id_col, text_col).select(F.col("keep_id").alias("id"), F.col("text_sha256").alias("sha"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col(id_col).alias("own_id"),
                       F.sha2(single_spaced(F.col(text_col)), 256).alias("own_sha"))
    kept = rows.join(index, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_sha") == F.col("sha")))
    first = Window.partitionBy("id", "sha").orderBy(F.lit(0))
    return kept.withColumn("nth", F.row_number().over(first)).filter(F.col("nth") == 1).select("row.*")


def exact_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays, the size of its group and a digest of its text."""
    return duplicate_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))
