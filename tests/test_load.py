"""Warehouse loads: admissions against reference SQL, reruns, reset and volumes."""

from __future__ import annotations

from pyspark.sql import functions as F

from campuslens.plans import load as L
from campuslens.plans.admissions import selectivity_ranking
from campuslens.sources import read_table


def test_reloading_the_same_lines_changes_nothing(spark, sf001, tmp_path):
    first = L.run_admissions_load(spark, sf001, [2023], L.Warehouse.at(sf001), str(tmp_path / "a"))
    again = L.run_admissions_load(spark, sf001, [2023], first.warehouse, str(tmp_path / "b"))
    for table in ("institutions", "programmes", "admission_stats"):
        one, two = first.warehouse.read(spark, table), again.warehouse.read(spark, table)
        assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0, table


def test_rejected_lines_never_change_stored_facts(spark, sf001, tmp_path):
    result = L.run_admissions_load(spark, sf001, [2023], L.Warehouse.at(sf001), str(tmp_path / "a"))
    stored = spark.read.parquet(f"{sf001}/admission_stats.parquet")
    new = result.warehouse.read(spark, "admission_stats")
    assert new.count() >= stored.count()
    counters = result.counters.agg(F.sum("ok"), F.sum("ko")).first()
    assert counters[0] > 0 and counters[1] > 0


def test_reset_warehouse_twice_gives_the_same_volumes(spark, sf001):
    one = sorted(L.reset_warehouse(spark, sf001).collect())
    two = sorted(L.reset_warehouse(spark, sf001).collect())
    assert one == two
    counts = dict((r.table_name, r.row_count) for r in one)
    assert counts["study_fields"] == 12 and counts["campaigns"] == 3
    assert counts["institutions"] == counts["programmes"] == 0


def test_table_volumes_reports_unreadable_tables_as_null(spark, tmp_path, sf001):
    part = tmp_path / "wh"
    spark.read.parquet(f"{sf001}/campaigns.parquet").write.parquet(str(part / "campaigns.parquet"))
    rows = {r.table_name: r.row_count for r in L.table_volumes(spark, str(part)).collect()}
    assert rows["campaigns"] == 3 and rows["institutions"] is None and len(rows) == 6


def test_cascade_delete_removes_dependents(spark, sf001):
    inst = spark.read.parquet(f"{sf001}/institutions.parquet")
    codes = [r.uai for r in inst.orderBy("id_etab").limit(3).collect()]
    rows = {r.table_name: (r.deleted, r.remaining)
            for r in L.cascade_delete_institutions(spark, sf001, codes).collect()}
    progs = spark.read.parquet(f"{sf001}/programmes.parquet")
    gone = progs.join(inst.filter(F.col("uai").isin(codes)), "id_etab", "left_semi")
    assert rows["institutions"][0] == 3
    assert rows["programmes"][0] == gone.count()
    facts = spark.read.parquet(f"{sf001}/admission_stats.parquet")
    assert rows["admission_stats"][0] == facts.join(gone, "id_form", "left_semi").count()


def test_a_reset_can_be_repeated_in_one_folder(spark, sf0001, tmp_path):
    one, two = (sorted(map(tuple, L.reset_warehouse(spark, sf0001, str(tmp_path)).collect()))
                for _ in range(2))
    assert one == two


def test_loads_build_on_each_other_and_on_the_last_complete_state(spark, sf001, tmp_path):
    folder = str(tmp_path / "warehouse")
    L.reset_warehouse(spark, sf001, folder)
    first = L.load_admissions(spark, sf001, 2021, folder).count()
    before = L.Warehouse.current(spark, folder)
    second = L.load_admissions(spark, sf001, 2022, folder).count()
    after = L.Warehouse.current(spark, folder)
    assert first and second and after.loads == 2
    stats = after.parts["admission_stats"]
    assert len(stats) == 2 and before.parts["admission_stats"].items() <= stats.items()
    assert read_table(spark, folder, "admission_stats").count() == first + second
    assert selectivity_ranking(spark, folder, 2022).count() > 0
    # A load that stops halfway has registered nothing.
    L.run_admissions_load(spark, sf001, [2023], after, str(tmp_path / "stopped"))
    assert L.Warehouse.current(spark, folder).parts == after.parts
    L.reset_warehouse(spark, sf001, folder)
    assert {r.row_count for r in L.table_volumes(spark, folder).filter("table_name like '%_stats'").collect()} == {0}


def test_a_rebuild_grows_the_tables_load_by_load(spark, sf001, tmp_path):
    folder = str(tmp_path / "warehouse")
    rows = {(r.load_no, r.table_name): r.row_count for r in L.rebuild_warehouse(spark, sf001, folder).collect()}
    assert len(rows) == 5 * 4 and {rows[0, t] for t in L.GROWING_TABLES} == {0}
    for t in L.GROWING_TABLES:
        counts = [rows[n, t] for n in range(5)]
        assert counts == sorted(counts) and counts[-1] > 0, t
    for year in (2021, 2022, 2023):
        L.load_admissions(spark, sf001, year, folder)
    L.load_surveys(spark, sf001, folder)
    now = L.Warehouse.current(spark, folder)
    assert {t: now.read(spark, t).count() for t in L.GROWING_TABLES} == {t: rows[4, t] for t in L.GROWING_TABLES}
