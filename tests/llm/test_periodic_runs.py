import hashlib
import random

from campuslens.llm.periodic_runs import Run, collapse_repeats, find_runs, run_summary


def brute_force(words, min_words=12):
    """Every stretch with its smallest period, by trying all periods at all places."""
    runs, n = [], len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(min_words, 2 * period):
                stretch = words[start:start + length]
                if not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                    runs.append(Run(start, length, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r.start, r.period))


def test_runs_equal_those_found_by_trying_all_periods():
    r = random.Random(7)
    for _ in range(400):
        words = r.choices("ab" if r.random() < 0.5 else "abcd", k=r.randint(0, 60))
        if r.random() < 0.6 and words:
            words = words + words[-r.randint(1, len(words)):] * r.randint(1, 5) + r.choices("ab", k=3)
        for least in (2, 5, 12):
            assert find_runs(words, least) == brute_force(words, least), words


def test_a_long_loop_is_one_run():
    loop = [str(i) for i in range(7)] * 20_000
    assert find_runs(loop) == [Run(0, 140_000, 7)]


def test_odd_rows(spark):
    loop = "a b c " * 5
    rows = [(1, None), (2, ""), (3, " \x0b\n"), (4, loop), (5, f"x\t{loop}\ny é é"), (4, loop), (None, "é " * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as runs", "2 as best", "3 as n_words")
    got = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli, r.runs_sha256, r.collapsed_sha256)
           for r in run_summary(docs).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    none = (0, None, None, None, None, sha(""), sha(""))
    assert got == {(1, *none), (2, *none), (3, *none), (4, 1, 0, 15, 3, 5000, sha("0,15,3\n"), sha("a b c")),
                   (5, 1, 1, 15, 3, 5000, sha("1,15,3\n"), sha("x a b c y é é")),
                   (None, 1, 0, 12, 1, 12000, sha("0,12,1\n"), sha("é"))}
    kept = {(r.doc_id, r.text) for r in collapse_repeats(docs).collect()}
    assert kept == {(1, None), (2, ""), (3, " \x0b\n"), (4, "a b c"), (5, "x a b c y é é"), (None, "é")}
    assert run_summary(docs.limit(0)).count() == 0
