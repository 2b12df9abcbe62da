import re
from itertools import permutations

import pytest

from campuslens.llm.filter_audit import audit_orders, filter_audit_report

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def failures(text):
    text = text or ""
    words = SPACE.findall(text)
    return {f for f, fails in (("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
                               ("C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)),
                               ("D", re.search(r"[#$%&*|]", text) is not None)) if fails}


def brute_force(docs, labels):
    """Apply the filters one after the other, in every order, to documents held in memory."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    parts = {}
    for i, text, source in docs:
        fails = failures(text) | ({"E"} if first[text or ""] < i else set())
        parts.setdefault(source or "", []).append((fails, *labels.get(i, (0, 0))))
    out = set()
    for part, rows in parts.items():
        steps, total = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for n, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                total[f] += len(gone)
                steps.append((part, "".join(order), n, len(left), len(gone),
                              sum(f in r[0] for r in rows) - len(gone), sum(r[0] == {f} for r in rows),
                              sum(r[1] for r in gone), sum(r[2] for r in gone)))
        out |= {(*s, total[s[1][s[2] - 1]]) for s in steps}
    return out


def write_tables(spark, folder, docs, labels):
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return str(folder)


def test_odd_rows(spark, tmp_path):
    long = " ".join(f"word{i}" for i in range(250))
    docs = [(1, None, "a"), (2, "", None), (3, "\x0b\t", ""), (4, long, "a"), (9, long, "b"), (5, long, "a"),
            (6, long + " #", "a"), (7, "É " * 300, "a"), (8, "AB " * 300, None), (10, long.upper(), "b")]
    labels = {1: (1, 0), 4: (1, 1), 5: (1, 0), 7: (0, 1), 99: (1, 1)}
    folder = write_tables(spark, tmp_path, docs, labels)
    got = filter_audit_report(spark, folder).collect()
    assert len(got) == 3 * 600 and {tuple(r) for r in got} == brute_force(docs, labels)


def test_empty_tables(spark, tmp_path):
    assert filter_audit_report(spark, write_tables(spark, tmp_path, [], {})).count() == 0


def test_whole_table(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = {r.doc_id: (int(r.quality == 1), int(r.toxic == 1))
              for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    got = {tuple(r) for r in filter_audit_report(spark, sf001).collect()}
    assert got == brute_force(docs, labels)


def test_too_many_filters_are_refused(spark):
    with pytest.raises(ValueError):
        audit_orders(spark.createDataFrame([], "part string, failed int"), "ABCDEFGH")
