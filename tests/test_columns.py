"""Columns bound by header, compared by value and profiled per file, against plain versions."""

from __future__ import annotations

import random
from itertools import product

import pytest

from campuslens.functions.text import MISSING_TOKENS, PLAIN_NUMBER_RE, WHITESPACE
from campuslens.operators.assignment import best_pairs
from campuslens.plans import columns as C
from campuslens.plans.profiling import LINE_TABLES


def best_sum(weights, rows, columns, row=0, used=frozenset()):
    """The greatest sum, by trying every pairing."""
    if row == rows:
        return 0
    return max([best_sum(weights, rows, columns, row + 1, used)]
               + [weights[row, c] + best_sum(weights, rows, columns, row + 1, used | {c})
                  for c in range(columns) if c not in used and (row, c) in weights])


def test_pairings_have_the_greatest_sum():
    r = random.Random(1)
    for _ in range(300):
        rows, columns = r.randint(0, 5), r.randint(0, 5)
        weights = {p: r.choice([.4, .5, .75, 1]) for p in product(range(rows), range(columns)) if r.random() < .6}
        pairs = best_pairs(weights, rows, columns)
        assert len(set(pairs.values())) == len(pairs) and pairs.items() <= weights.keys()
        assert abs(sum(weights[p] for p in pairs.items()) - best_sum(weights, rows, columns)) < 1e-9


def test_renamed_headers_are_bound_once(spark, sf001):
    files = {r.file_id: (r.kind, r.campaign_year) for r in spark.read.parquet(f"{sf001}/landed_files.parquet").collect()}
    rows = C.bind_expected_columns(spark, sf001).collect()
    taken = [(r.file_id, r.col_index) for r in rows if r.col_index is not None]
    assert len(set(taken)) == len(taken)
    admissions = [r for r in rows if files[r.file_id][0] == "admissions"]
    assert len(admissions) == 45 and all(r.col_index == C.LOAD_POSITIONS[r.expected_name] for r in admissions)
    assert {r.header for r in admissions if r.similarity < 1} >= {"pct_admis_tb", "taux_acces_ens_2023", "nb_voe_pp"}


def distinct_lines(spark, folder, table):
    return {(r.file_id, r.line_no): r for r in spark.read.parquet(f"{folder}/{table}.parquet").collect()}


@pytest.fixture(scope="module")
def lines(spark, odd_dir):
    return {table: distinct_lines(spark, odd_dir, table) for table, _ in LINE_TABLES}


def test_overlaps_equal_those_of_sets(spark, odd_dir, lines):
    def values(table, column):
        present = (r[column] for r in lines[table].values() if r[column] is not None and r[column] not in MISSING_TOKENS)
        return {v.strip(WHITESPACE).lower() for v in present} - {""}

    (a_table, a_columns), (b_table, b_columns) = LINE_TABLES
    left, right = {c: values(a_table, c) for c in a_columns}, {c: values(b_table, c) for c in b_columns}
    share = lambda x, y: len(x & y) / len(x) if x else None
    want = {(a, b, len(left[a]), len(right[b]), share(left[a], right[b]), share(right[b], left[a]))
            for a, b in product(left, right)}
    got = C.join_value_overlap(spark, odd_dir).collect()
    assert len(got) == 280 and set(map(tuple, got)) == want


def test_profiles_of_files_add_up(spark, odd_dir, lines, tmp_path):
    import re

    data, folder = tmp_path / "data", str(tmp_path / "profiles")
    for table, _ in LINE_TABLES:
        spark.read.parquet(f"{odd_dir}/{table}.parquet").write.parquet(f"{data}/{table}.parquet")
    files = spark.read.parquet(f"{odd_dir}/landed_files.parquet")
    some = files.filter("file_id % 2 = 0")
    some.write.parquet(f"{data}/landed_files.parquet")
    C.campaign_column_profiles(spark, str(data), folder)
    files.subtract(some).write.mode("append").parquet(f"{data}/landed_files.parquet")
    got = C.campaign_column_profiles(spark, str(data), folder).collect()
    known = {r.file_id: (r.kind, r.campaign_year) for r in files.collect()}
    want = {}
    for table, columns in LINE_TABLES:
        for r in lines[table].values():
            for c in columns if r.file_id in known else ():
                want.setdefault((*known[r.file_id], c), []).append((r.file_id, r[c]))
    assert len(got) == len(want) and {(r.kind, r.campaign_year, r.column_name) for r in got} == want.keys()
    for r in got:
        held = want[r.kind, r.campaign_year, r.column_name]
        present = [v for _, v in held if v is not None and v not in MISSING_TOKENS]
        numbers = sorted(float(v.strip(WHITESPACE)) for v in present if re.match(PLAIN_NUMBER_RE, v.strip(WHITESPACE)))
        assert (r.n_files, r.n_rows, r.n_missing, r.n_numbers) == (
            len({f for f, _ in held}), len(held), len(held) - len(present), len(numbers))
        assert abs(r.n_distinct - len(set(present))) <= 0.05 * len(set(present)) + 2
        if not numbers:
            assert (r.min_value, r.max_value, r.q25, r.q50, r.q75) == (None,) * 5
            continue
        assert (r.min_value, r.max_value) == (numbers[0], numbers[-1])
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, v in enumerate(numbers) if v == q]
            allowed = 0.02 * len(numbers) + 1
            assert ranks and ranks[0] - allowed <= p * len(numbers) <= ranks[-1] + allowed
