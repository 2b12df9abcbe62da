"""Survey exports load like the same records landed as lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from campuslens.plans.exports import load_survey_exports
from campuslens.plans.load import Warehouse, load_surveys, reset_warehouse
from tests.test_raw_exports import decoded, slow_records

POSITIONS = {"annee": 0, "nom_etab": 3, "discipline": 10, "situation": 11, "nb_repondants": 13, "taux_insertion": 16,
             "pct_cadre": 19, "pct_stables": 20, "pct_temps_plein": 21, "salaire_median": 22, "uai": 2, "academie": 6,
             "code_domaine": 7, "domaine": 8}


def test_exports_equal_landed_lines(spark, odd_dir, tmp_path):
    exports = [r for r in spark.read.parquet(f"{odd_dir}/raw_exports.parquet").collect() if "/insertion/" in r.path]
    landing = str(tmp_path / "landing")
    files, headers, lines = [], [], []
    for e in exports:
        records = slow_records(decoded(bytes(e.content))[1])
        files.append((e.export_id, e.path, "survey_master", None))
        headers += [(e.export_id, i, h) for i, h in enumerate(records[0] if records else [])]
        lines += [(e.export_id, n, len(f), *(f[p] if p < len(f) else None for p in POSITIONS.values()))
                  for n, f in enumerate(records) if n]
    for name, rows, schema in (
            ("landed_files", files, "file_id long, path string, kind string, campaign_year smallint"),
            ("file_headers", headers, "file_id long, col_index int, header string"),
            ("survey_lines", lines, "file_id long, line_no long, n_fields int, " + ", ".join(f"{c} string" for c in POSITIONS))):
        df = spark.createDataFrame(rows, schema)
        if name == "survey_lines":
            df = df.withColumn("landed_at", F.lit(None).cast("timestamp"))
        df.write.parquet(f"{landing}/{name}.parquet")
    for t in ("institutions", "programmes", "admission_stats", "outcome_stats", "campaigns", "study_fields"):
        spark.read.parquet(f"{odd_dir}/{t}.parquet").write.parquet(f"{landing}/{t}.parquet")
    got = sorted(map(repr, load_survey_exports(spark, odd_dir).collect()))
    assert got == sorted(map(repr, load_surveys(spark, landing).collect()))
    assert len(got) > spark.read.parquet(f"{odd_dir}/outcome_stats.parquet").count()


def test_loading_the_same_exports_again_changes_nothing(spark, sf0001, tmp_path):
    folder = str(tmp_path / "warehouse")
    reset_warehouse(spark, sf0001, folder)
    load_survey_exports(spark, sf0001, folder)
    facts = lambda: sorted(map(tuple, Warehouse.current(spark, folder).read(spark, "outcome_stats").collect()))
    first = facts()
    load_survey_exports(spark, sf0001, folder)
    assert first and facts() == first
