"""Facts read from the history equal those of loading only what had landed by then."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from campuslens.plans import history as H
from campuslens.plans import load as L
from campuslens.plans.history import FACT, MEASURES, admission_fact_history, facts_at


def loaded(spark, data_dir, lines, folder):
    """All facts after loading ``lines`` in place of the landed ones."""
    for name in ("landed_files", "file_headers", *L.WAREHOUSE_TABLES):
        spark.read.parquet(f"{data_dir}/{name}.parquet").write.parquet(f"{folder}/data/{name}.parquet")
    lines.write.parquet(f"{folder}/data/admission_lines.parquet")
    data = f"{folder}/data"
    result = L.run_admissions_load(spark, data, [2021, 2022, 2023], L.Warehouse.at(data), f"{folder}/load")
    return L.admission_facts_view(spark, result.warehouse)


def test_facts_at_a_moment(spark, odd_dir, tmp_path):
    history = admission_fact_history(spark, odd_dir)
    lines = spark.read.parquet(f"{odd_dir}/admission_lines.parquet")
    landings = [r.landed_at for r in lines.select("landed_at").distinct().orderBy("landed_at").collect()]
    rows = lambda df: sorted(map(repr, df.select(*FACT, *MEASURES).collect()))
    for n, moment in enumerate([landings[len(landings) // 3], landings[-1]]):
        known = lines.filter(F.col("landed_at") <= F.lit(moment))
        assert rows(facts_at(history, moment)) == rows(loaded(spark, odd_dir, known, str(tmp_path / str(n))))
    assert rows(history.filter("valid_to is null")) == rows(facts_at(history, landings[-1] + datetime.timedelta(1)))
    versions = history.groupBy(*FACT).agg(F.max("version").alias("last"), F.count(F.lit(1)).alias("n"))
    assert versions.filter("last <> n").count() == 0 and versions.filter("n > 1").count() > 0


def test_lines_are_parsed_once_and_sorted_only_after_the_shuffle(spark, odd_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(H, "written", lambda df, path: plans.append(
        df._jdf.queryExecution().optimizedPlan().toString()) or df)
    admission_fact_history(spark, odd_dir)
    # Seven measures, and the code in the filter and in the list of failed checks.
    assert plans[0].count("RLIKE") <= len(MEASURES) + 2
    assert "max(line" in plans[0] and "Aggregate [uai" not in plans[0]
