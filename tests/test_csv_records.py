"""CSV files read in many blocks give the records of reading each as a whole."""

from __future__ import annotations

import random

import pytest

from campuslens.plans.ingest import source_guard
from campuslens.sources.csv_landing import write_landing
from campuslens.sources.csv_records import open_after, read_csv_records
from tests.test_raw_exports import FILES, decoded, slow_records


def check(spark, folder, contents):
    for i, content in enumerate(contents):
        (folder / f"f{i}.csv").write_bytes(content)
    files, records = read_csv_records(spark, [str(folder / "*.csv")])
    listed = {r.file_id: r for r in files.collect()}
    name = {i: int(r.path.rsplit("/f", 1)[1][:-4]) for i, r in listed.items()}
    assert sorted(name.values()) == list(range(len(contents)))
    assert all(r.encoding == decoded(contents[name[i]])[0] for i, r in listed.items())
    got = {(name[r.file_id], r.line_no): r.fields for r in records.collect()}
    want = {(i, n): f for i, c in enumerate(contents) for n, f in enumerate(slow_records(decoded(c)[1]))}
    assert got == want and records.count() == len(want)


@pytest.fixture
def tiny_blocks(spark):
    """Blocks of a few bytes, so that records cross many of them."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.files.minPartitionNum")
    before = {n: spark.conf.get(n, None) for n in names}
    for n, v in zip(names, ("48b", "0b", "1")):
        spark.conf.set(n, v)
    yield
    for n, v in before.items():
        spark.conf.unset(n) if v is None else spark.conf.set(n, v)


def test_odd_files(spark, tmp_path):
    check(spark, tmp_path, [c for c in FILES if c is not None])


def test_records_across_blocks(spark, tmp_path, tiny_blocks):
    r = random.Random(11)  # the texts are made up for the test
    parts = ["a", "é", ";", ";", "\n", "\n", "\r\n", "\r", '"', '"', '""', ';"', '"\n', " ", "word"]
    texts = ["".join(r.choices(parts, k=r.randint(1, 120))) for _ in range(25)]
    texts.append('h;i\n"' + "line\n" * 60 + '";end\nlast;"open\nto the end\n')
    check(spark, tmp_path, [t.encode("utf-8" if n % 3 else "latin-1") for n, t in enumerate(texts)])


def test_a_quoted_value_stays_open_over_line_ends():
    assert open_after(b'a;"b', False) and not open_after(b'a;b"c', False)
    assert not open_after(b'b";c', True) and open_after(b'b"";c', True) and open_after(b'b"x;"c', True)


def test_quoted_line_breaks_and_empty_files_reach_the_landing(spark, tmp_path, sf0001):
    raw = tmp_path / "raw"
    raw.mkdir()
    header = ";".join(f"c{i}" for i in range(24))
    (raw / "a.csv").write_text(f'{header}\n2023;x;1;"Institut\nde Test";{";" * 18}\n')
    (raw / "b.csv").write_text("")
    data = str(tmp_path / "data")
    write_landing(spark, [([f"{raw}/*.csv"], "survey_master", None)], data)
    lines = spark.read.parquet(f"{data}/survey_lines.parquet").collect()
    assert [(r.line_no, r.nom_etab) for r in lines] == [(1, "Institut\nde Test")]
    spark.read.parquet(f"{sf0001}/campaigns.parquet").write.parquet(f"{data}/campaigns.parquet")
    reasons = {r.path.rsplit("/", 1)[1]: r.reason for r in source_guard(spark, data).collect()}
    assert reasons == {"a.csv": None, "b.csv": "no_header"}
