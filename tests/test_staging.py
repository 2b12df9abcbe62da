"""Repeated deliveries are told apart by their keys, and only they are compared as a whole."""

from __future__ import annotations

from collections import Counter

from campuslens.operators.staging import distinct_lines, split_repeats

LINES = [(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (1, 3, "c"), (1, 3, "other"), (1, 2000, "d"), (2, 2, "b"),
         (1, None, "e"), (1, None, "e"), (None, 1, "f"), (None, 1, "f"), (2, 5000, None), (2, 5000, None)]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_id long, line_no long, nom_etab string")


def test_lines_alone_with_their_key_are_set_apart(spark):
    alone, repeated = ([tuple(r) for r in part.collect()] for part in split_repeats(_lines(spark)))
    assert sorted(alone) == [(1, 1, "a"), (1, 2000, "d"), (2, 2, "b")]
    assert Counter(alone + repeated) == Counter(LINES)


def test_identical_copies_are_removed_and_nothing_else(spark):
    assert Counter(map(tuple, distinct_lines(_lines(spark)).collect())) == Counter(set(LINES))


def test_texts_of_lines_without_copies_are_not_shuffled(spark, tmp_path, capsys):
    _lines(spark).write.parquet(str(tmp_path / "lines"))
    split_repeats(spark.read.parquet(str(tmp_path / "lines")))[0].explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("nom_etab" in line for line in exchanges)
