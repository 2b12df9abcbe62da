"""Admissions totals along all dimensions of the dashboard at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.functions.numeric import round_fraction, scaled_sum
from campuslens.plans.star import load_star

DIMENSIONS = ("annee", "academie", "domaine", "niveau")


def admissions_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions totals for every combination of campaign, district, field and level, with subtotals.

    ``dims`` names the dimensions that a row is broken down by; the others are NULL there.  The
    facts are read once and first summed per programme and campaign into the finest cells, one
    row per programme and cell, so that the sixteen subtotals expand these instead of the facts.
    """
    s = load_star(spark, data_dir)
    facts = (s.admission_stats.join(s.campaign_years(), "id_campagne")
             .join(s.programmes.select("id_form", "id_etab", "id_domaine", "niveau"), "id_form")
             .join(s.institutions.select("id_etab", "academie"), "id_etab")
             .join(s.fields().select("id_domaine", "domaine"), "id_domaine", "left"))
    cells = facts.groupBy(*DIMENSIONS, "id_etab", "id_form").agg(
        F.sum("capacite").alias("capacite"), F.sum("nb_voeux").alias("voeux"), F.sum("nb_admis").alias("admis"),
        scaled_sum(F.col("taux_acces"), 2).alias("rates"), F.count("taux_acces").alias("n_rates"))
    present = F.array_compact(F.array(*[F.when(F.grouping(d) == 0, d) for d in DIMENSIONS]))
    cube = cells.cube(*DIMENSIONS).agg(
        F.array_join(present, ",").alias("dims"), F.count_distinct("id_form").alias("n_programmes"),
        F.count_distinct("id_etab").alias("n_institutions"), F.sum("capacite").cast("bigint").alias("total_capacite"),
        F.sum("voeux").cast("bigint").alias("total_voeux"), F.sum("admis").cast("bigint").alias("total_admis"),
        round_fraction(F.sum("rates"), F.sum("n_rates"), 2, 2).alias("taux_acces_moyen"))
    # Without facts a cube has no grand total, a plain aggregate does.
    total = cells.agg(F.count(F.lit(1)).alias("cells")).filter(F.col("cells") == 0).select(
        F.lit("").alias("dims"), *[F.lit(None).cast(cube.schema[d].dataType).alias(d) for d in DIMENSIONS],
        *[F.lit(0).cast("bigint").alias(n) for n in ("n_programmes", "n_institutions")],
        *[F.lit(None).cast("bigint").alias(f"total_{n}") for n in ("capacite", "voeux", "admis")],
        F.lit(None).cast("double").alias("taux_acces_moyen"))
    out = cube.unionByName(total)
    return out.withColumn("annee", F.col("annee").cast("smallint")).select(
        "dims", *DIMENSIONS, *[c for c in total.columns[5:]])
