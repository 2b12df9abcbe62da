import hashlib
import time
from collections import defaultdict

from campuslens.llm.line_dedup import drop_shared_lines, line_dedup_report

SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def brute_force(rows):
    """(id, text) -> (n_lines, n_dropped, kept text), by comparing all lines in memory."""
    key = lambda line: ascii_lower(line.strip(SPACE))
    holders = defaultdict(set)
    for i, text in rows:
        if i is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < 20 or len(holders[key(x)]) < 3
                or max(holders[key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def result(df):
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in df.collect()), key=repr)


def test_odd_rows(spark):
    shared, accented = "This line is shared by many.", "Ééé this line has accents, too"
    rows = [(1, f"{shared}\nown line one\n  {shared.upper()}\t"), (2, f"a\n{shared}\n"), (3, shared),
            (4, None), (5, ""), (6, accented), (7, accented.lower()), (8, accented), (9, "\n\n"),
            (None, shared), (2, f"other text\n{shared}"), (3, shared), (10, "x" * 100_000),
            (11, accented)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "7 as n_lines", "'clash' as keep_runs", "'clash' as id", "'clash' as line",
        "1 as _id", "2 as _hash", "3 as _at", "4 as row", "5 as dropped", "6 as text_hash")
    assert result(drop_shared_lines(docs)) == brute_force(rows)
    assert drop_shared_lines(docs.limit(0)).count() == 0
    first = drop_shared_lines(docs).first()
    assert (first._id, first._hash, first._at, first.row, first.dropped, first.text_hash) == (1, 2, 3, 4, 5, 6)


def test_time_grows_with_the_lines_of_a_document(spark):
    lines = [f"This is line number {i} of a long text" for i in range(50_000)]
    rows = [(i, "\n".join(lines[i:])) for i in range(3)]
    began = time.monotonic()
    got = result(drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(i, n, d) for i, n, d, _ in got] == [(0, 50_000, 49_998), (1, 49_999, 49_998), (2, 49_998, 0)]
    assert got[0][3] == "\n".join(lines[:2])
    assert time.monotonic() - began < 60


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet")
            .select("doc_id", "text").collect()]
    want = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in brute_force(rows)]
    got = line_dedup_report(spark, sf001).collect()
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in got) == sorted(want)
    assert any(r.n_dropped for r in got)
    assert all(sum(r.keep_runs) == r.n_lines and sum(r.keep_runs[1::2]) == r.n_dropped for r in got)
