"""Merging reviewed institutions keeps the warehouse whole and is done once."""

from __future__ import annotations

from pyspark.sql import functions as F

from campuslens.plans import reference_sql
from campuslens.plans.merge import merge_institution_clusters
from tests.oracle import assert_same_rows

TABLES = ("institutions", "programmes", "admission_stats", "outcome_stats")


def test_matches_reference_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same_rows(merge_institution_clusters(spark, d), reference_sql("merge_institution_clusters"), d)


def test_merged_tables_are_whole_and_merging_again_changes_nothing(spark, sf001, tmp_path):
    report = merge_institution_clusters(spark, sf001, str(tmp_path)).cache()
    (merged,) = (tmp_path / "merge_institution_clusters").iterdir()
    t = {name: spark.read.parquet(f"{merged}/{name}.parquet") for name in TABLES}
    assert report.filter("id != kept_id").count() > 0
    for name in TABLES:
        assert t[name].count() == report.filter((F.col("table_name") == name) & (F.col("id") == F.col("kept_id"))).count()
    assert t["programmes"].join(t["institutions"], "id_etab", "left_anti").count() == 0
    assert t["programmes"].groupBy("id_etab", "libelle").count().filter("count > 1").count() == 0
    for name in ("admission_stats", "outcome_stats"):
        assert t[name].join(t["programmes"], "id_form", "left_anti").count() == 0
        assert t[name].groupBy("id_form", "id_campagne").count().filter("count > 1").count() == 0
    spark.read.parquet(f"{sf001}/cluster_reviews.parquet").write.parquet(f"{merged}/cluster_reviews.parquet")
    again = merge_institution_clusters(spark, str(merged), str(tmp_path / "again"))
    assert again.filter("id != kept_id").count() == 0
