"""The datasets behind the dashboard, computed for every campaign and written ready to serve.

A refresh writes all datasets into a folder of its own and then registers it.  Readers
take the refresh registered last, so they see either the old datasets or the new ones,
never a mixture, and a refresh that stops halfway changes nothing.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.plans import admissions, outcomes
from campuslens.session import new_run_dir, shared_root, written
from campuslens.sources import read_table

PER_CAMPAIGN = {
    "selectivity_ranking": admissions.selectivity_ranking,
    "top_selective_by_district": admissions.top_selective_by_district,
    "admitted_profile_by_level": admissions.admitted_profile_by_level,
    "admissions_kpis": admissions.admissions_kpis,
}
OVERALL = {
    "admissions_trend": admissions.admissions_trend,
    "salary_by_field": outcomes.salary_by_field,
    "employment_trend": outcomes.employment_trend,
    "top_programmes_by_outcome": outcomes.top_programmes_by_outcome,
    "employment_kpis": outcomes.employment_kpis,
}


def _served_root(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else f"{shared_root(spark)}/campuslens/dashboard"


def refresh_dashboard_data(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the nine datasets and replace those served before; return their row counts.

    Datasets by campaign hold its ``annee`` and are computed for all campaigns in one pass over
    the facts; the others are counted under year 0.
    """
    root = _served_root(spark, out_dir)
    run = new_run_dir(spark, "refresh", root)
    campaigns = read_table(spark, data_dir, "campaigns").select(F.col("annee").cast("smallint").alias("annee"))
    years = campaigns.distinct().dropna()
    counts = []
    for name, query in PER_CAMPAIGN.items():
        each = query(spark, data_dir, annee=None)
        rows = written(each.withColumn("annee", F.col("annee").cast("smallint")), f"{run}/{name}")
        counts.append(years.join(rows.groupBy("annee").agg(F.count(F.lit(1)).alias("n")), "annee", "left")
                      .select(F.lit(name).alias("dataset"), "annee",
                              F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count")))
    for name, query in OVERALL.items():
        rows = written(query(spark, data_dir), f"{run}/{name}")
        counts.append(rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"), F.lit(0).cast("smallint").alias("annee"), "row_count"))
    report = written(reduce(DataFrame.unionByName, counts), f"{run}/report")
    spark.createDataFrame([(time.time_ns(), run)], "refreshed_ns long, folder string").write.mode(
        "append").parquet(f"{root}/refreshes")
    return report


def served_dataset(spark: SparkSession, name: str, out_dir: str | None = None) -> DataFrame:
    """Dataset ``name`` as the last finished refresh wrote it."""
    refreshes = spark.read.parquet(f"{_served_root(spark, out_dir)}/refreshes")
    return spark.read.parquet(f"{refreshes.agg(F.max_by('folder', 'refreshed_ns')).first()[0]}/{name}")
