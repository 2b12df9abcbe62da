"""Approximate aggregates with bounded error, for dashboards over very large facts.

Distinct counts use mergeable HyperLogLog sketches: each task builds a sketch
per group, the sketches are merged after the shuffle, and one estimate is read
at the end, so memory per group is fixed whatever the cardinality.  The
sketches list their values exactly while they are small, so small groups get
exact counts.  Quantiles use Spark's mergeable quantile summaries with a
relative rank error of 1/``ACCURACY``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.functions.numeric import rounded_mean
from campuslens.functions.text import strip
from campuslens.plans.star import load_star
from campuslens.sources import read_lines, read_table

HLL_LG_K = 14
ACCURACY = 10000
QUARTILES = (0.25, 0.5, 0.75)


def approx_distinct(c: str) -> F.Column:
    """Estimated number of distinct non-NULL values of ``c``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), HLL_LG_K))


def approx_distinct_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct programmes and institutions per district and campaign year."""
    s = load_star(spark, data_dir)
    rows = (s.admission_stats.select("id_form", "id_campagne")
            .join(s.campaign_years(), "id_campagne")
            .join(s.programmes.select("id_form", "id_etab"), "id_form")
            .join(s.institutions.select("id_etab", "academie"), "id_etab"))
    return rows.groupBy("academie", "annee").agg(
        approx_distinct("id_form").alias("approx_programmes"),
        approx_distinct("id_etab").alias("approx_institutions"),
    ).select("academie", F.col("annee").cast("smallint"), "approx_programmes", "approx_institutions")


def _quartiles(rows: DataFrame, groups: list[str], value: str) -> DataFrame:
    q = F.percentile_approx(F.col(value), list(QUARTILES), ACCURACY)
    return rows.groupBy(*groups).agg(F.count(value).alias("n"), q.alias("q")).select(
        *groups, "n", *[F.col("q")[i].cast("double").alias(f"q{int(p * 100)}")
                        for i, p in enumerate(QUARTILES)])


def approx_access_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated access-rate quartiles per field and campaign year."""
    s = load_star(spark, data_dir)
    rows = (s.admission_stats.filter(F.col("taux_acces").isNotNull())
            .join(s.programmes.select("id_form", "id_domaine"), "id_form")
            .join(s.fields(), "id_domaine")
            .join(s.campaign_years(), "id_campagne")
            .select("domaine", F.col("annee").cast("smallint").alias("annee"), "taux_acces"))
    return _quartiles(rows, ["domaine", "annee"], "taux_acces")


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quartiles of programme median salaries per field (respondents at least 5)."""
    s = load_star(spark, data_dir)
    rows = (s.outcome_stats.filter((F.col("nb_repondants") >= 5) & F.col("salaire_median").isNotNull())
            .join(s.programmes.select("id_form", "id_domaine"), "id_form")
            .join(s.fields(), "id_domaine")
            .select("domaine", "salaire_median"))
    return _quartiles(rows, ["domaine"], "salaire_median")


def approx_top_tracks(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Aggregated tracks on more than ``min_share`` of the landed lines, repeated deliveries included.

    Counts are partial-aggregated per task before the shuffle, so a hot track
    costs one row per task; the distinct tracks are few, so the counts are exact,
    which is within any count-error bound.
    """
    t = strip(F.col("filiere_agregee"))
    counts = (read_lines(spark, data_dir, "admission_lines").select(t.alias("filiere_agregee"))
              .filter(F.col("filiere_agregee").isNotNull() & (F.col("filiere_agregee") != ""))
              .groupBy("filiere_agregee").agg(F.count(F.lit(1)).alias("approx_count")))
    total = counts.agg(F.sum("approx_count").alias("_total"))  # one row
    return counts.crossJoin(F.broadcast(total)).filter(
        F.col("approx_count") > min_share * F.col("_total")).drop("_total")


def approx_admissions_kpis(spark: SparkSession, data_dir: str, annee: int = 2023) -> DataFrame:
    """Headline admissions figures of a campaign with estimated distinct counts."""
    s = load_star(spark, data_dir)
    rows = (s.admission_stats.join(s.campaign_years(annee), "id_campagne")
            .join(s.programmes.select("id_form", "id_etab"), "id_form")
            .join(s.institutions.select("id_etab"), "id_etab"))
    return rows.agg(
        F.coalesce(approx_distinct("id_form"), F.lit(0)).alias("nb_formations"),
        F.coalesce(approx_distinct("id_etab"), F.lit(0)).alias("nb_etablissements"),
        F.coalesce(F.sum("nb_voeux"), F.lit(0)).cast("bigint").alias("total_voeux"),
        F.coalesce(F.sum("nb_admis"), F.lit(0)).cast("bigint").alias("total_admis"),
        F.coalesce(rounded_mean(F.col("taux_acces"), 1), F.lit(0.0)).alias("taux_acces_moyen"),
    )
