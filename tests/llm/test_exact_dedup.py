import hashlib
import re
from collections import defaultdict

import numpy as np

from campuslens.llm import exact_dedup
from campuslens.llm.exact_dedup import directory, drop_duplicates, duplicate_groups, exact_dedup_report


def brute_force(rows):
    groups = defaultdict(list)
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    for i, t in rows:
        groups[norm(t)].append(i)
    least = lambda ids: min((i for i in ids if i is not None), default=None)
    return sorted(((i, least(groups[norm(t)]), len(groups[norm(t)]), i == least(groups[norm(t)]),
                    hashlib.sha256(norm(t).encode()).hexdigest()) for i, t in rows), key=repr)


def test_directory_splits_only_overfull_buckets():
    cells = np.zeros(16, np.int64)
    cells[0], cells[1], cells[12] = 90, 20, 10
    assert directory(cells, 100).tolist() == [0] + [1] + [2] * 2 + [3] * 4 + [4] * 8
    assert set(directory(cells, 1000)) == {0}
    cells[0] = 10_000
    assert directory(cells, 100)[:2].tolist() == [0, 1]


def test_odd_rows(spark):
    rows = [(5, "a  b"), (3, "a\tb"), (9, "a b "), (1, None), (2, ""), (4, " "), (6, "A b"), (5, "a  b"),
            (None, "a b"), (None, "only here"), (7, "x" * 300_000), (8, "x" * 300_000), (10, " \n ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'clash' as keep_id", "'clash' as key", "1 as bucket", "2 as row", "3 as id", "4 as sha",
        "5 as nth", "6 as _text", "7 as own_id")
    got = duplicate_groups(docs, bucket_bytes=50)
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(rows)
    left = drop_duplicates(docs)
    assert left.columns == docs.columns
    assert {tuple(r)[2:] for r in left.collect()} == {tuple(docs.first())[2:]}
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 1, 3, 4, 6, 7, 9, 10]
    assert duplicate_groups(docs.limit(0)).count() == drop_duplicates(docs.limit(0)).count() == 0


def test_colliding_hashes_are_told_apart_by_their_bytes():
    import pyarrow as pa
    rows = pa.RecordBatch.from_pydict({"key": [1, 1, 1, 2], "text": [b"a", b"b", b"a", b"a"],
                                       "id": [4, 5, 3, 9], "copies": [2, 1, 1, 1]})
    got = [r for b in exact_dedup._own_bucket(iter([rows])) for r in b.to_pylist()]
    assert [(r["key"], r["keep_id"], r["group_size"]) for r in got] == [(1, 3, 3), (1, 5, 1), (2, 9, 1)]


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet")
            .select("doc_id", "text").collect()]
    got = exact_dedup_report(spark, sf001)
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(rows)
