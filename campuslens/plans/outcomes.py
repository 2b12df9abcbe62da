"""Graduate-outcome queries: salaries, employment trends, composite scores and headline figures.

Survey facts are filtered on their respondent count before any join, so only
well-answered measurements are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslens.functions.numeric import mean, round_fraction, rounded_delta, rounded_mean, scaled_sum
from campuslens.plans.star import load_star
from campuslens.sources import read_table


def _answered(star, minimum: int) -> DataFrame:
    return star.outcome_stats.filter(F.col("nb_repondants") >= minimum)


def salary_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary, employment, managerial and full-time shares per field and sector."""
    s = load_star(spark, data_dir)
    rows = (_answered(s, 30).filter(F.col("salaire_median").isNotNull())
            .join(s.programmes.select("id_form", "id_domaine"), "id_form")
            .join(s.fields(), "id_domaine"))
    return rows.groupBy("domaine", "secteur").agg(
        F.count(F.lit(1)).alias("nb_formations"),
        rounded_mean(F.col("salaire_median"), 0, scale=0).alias("salaire_median_moyen"),
        rounded_mean(F.col("taux_emploi_18m"), 1).alias("taux_emploi_moyen"),
        rounded_mean(F.col("pct_emploi_cadre"), 1).alias("pct_cadre_moyen"),
        rounded_mean(F.col("pct_temps_plein"), 1).alias("pct_temps_plein_moyen"),
    ).orderBy(F.col("salaire_median_moyen").desc_nulls_last())


def employment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment rate and median salary per field and campaign year, with yearly changes."""
    s = load_star(spark, data_dir)
    rows = (_answered(s, 5)
            .join(s.programmes.select("id_form", "id_domaine"), "id_form")
            .join(s.fields(), "id_domaine")
            .join(s.campaign_years(), "id_campagne"))
    g = rows.groupBy("domaine", "annee").agg(
        scaled_sum(F.col("taux_emploi_18m"), 2).alias("s_t"),
        F.count("taux_emploi_18m").alias("n_t"),
        scaled_sum(F.col("salaire_median"), 0).alias("s_s"),
        F.count("salaire_median").alias("n_s"),
        F.count(F.lit(1)).alias("nb_observations"),
    )
    w = Window.partitionBy("domaine").orderBy("annee")
    return g.select(
        "domaine",
        F.col("annee").cast("smallint"),
        round_fraction(F.col("s_t"), F.col("n_t"), 1, 2).alias("taux_emploi_moyen"),
        round_fraction(F.col("s_s"), F.col("n_s"), 0, 0).alias("salaire_median_moyen"),
        "nb_observations",
        rounded_delta(F.col("s_t"), F.col("n_t"), F.lag("s_t").over(w), F.lag("n_t").over(w), 1)
        .alias("delta_taux"),
        rounded_delta(F.col("s_s"), F.col("n_s"), F.lag("s_s").over(w), F.lag("n_s").over(w), 0,
                      scale=0).alias("delta_salaire"),
    ).orderBy("domaine", "annee")


def composite_score(e, s, c):
    """0.4 e + 0.3 min(s / 25, 100) + 0.3 c rounded half away from zero to 1 place.

    e and c are percentages with two places, s a salary; NULL counts as 0.  The
    score is computed exactly in ten-thousandths.
    """
    e100 = (F.coalesce(e, F.lit(0)).cast("decimal(20,2)") * 100).cast("decimal(38,0)")
    c100 = (F.coalesce(c, F.lit(0)).cast("decimal(20,2)") * 100).cast("decimal(38,0)")
    s4 = F.least(F.coalesce(s, F.lit(0)).cast("decimal(38,0)") * 4, F.lit(10000).cast("decimal(38,0)"))
    num = e100 * 40 + s4 * 30 + c100 * 30
    return round_fraction(num, F.lit(1), 1, 4)


def top_programmes_by_outcome(spark: SparkSession, data_dir: str, top_n: int = 15) -> DataFrame:
    """Best programmes by composite outcome score, at most three per field."""
    s = load_star(spark, data_dir)
    rows = (_answered(s, 30)
            .filter(F.col("taux_emploi_18m").isNotNull() & F.col("salaire_median").isNotNull())
            .join(s.programmes.select("id_form", "id_etab", "id_domaine", "libelle", "niveau"),
                  "id_form")
            .join(s.institutions.select("id_etab", "uai", "nom"), "id_etab")
            .join(s.fields().filter(F.col("domaine") != "Autre"), "id_domaine")
            .withColumn("score", composite_score(F.col("taux_emploi_18m"), F.col("salaire_median"),
                                                 F.col("pct_emploi_cadre"))))
    best = Window.partitionBy("nom", "libelle").orderBy(
        F.col("score").desc(), F.col("id_campagne").desc(), F.col("uai").asc())
    order = [F.col("score").desc(), F.col("nom").asc(), F.col("libelle").asc()]
    per_field = Window.partitionBy("domaine").orderBy(*order)
    kept = (rows.withColumn("_b", F.row_number().over(best)).filter(F.col("_b") == 1)
            .withColumn("_f", F.row_number().over(per_field)).filter(F.col("_f") <= 3))
    return kept.orderBy(*order).limit(top_n).select(
        F.substring("nom", 1, 55).alias("etablissement"),
        F.concat(F.substring("nom", 1, 40), F.lit(" — "), F.substring("libelle", 1, 40))
        .alias("formation"),
        "domaine", "niveau", "taux_emploi_18m", "salaire_median", "pct_emploi_cadre",
        "pct_temps_plein", "nb_repondants",
        F.col("score").alias("score_composite"),
    )


def employment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline outcome figures; zeros when nothing matches."""
    s = load_star(spark, data_dir)
    rows = _answered(s, 20).filter(F.col("taux_emploi_18m").isNotNull())
    return rows.agg(
        F.count(F.lit(1)).alias("nb_mesures"),
        F.coalesce(rounded_mean(F.col("taux_emploi_18m"), 1), F.lit(0.0)).alias("taux_emploi_moyen"),
        F.coalesce(rounded_mean(F.col("salaire_median"), 0, scale=0), F.lit(0.0))
        .alias("salaire_median_moyen"),
        F.coalesce(rounded_mean(F.col("pct_emploi_cadre"), 1), F.lit(0.0)).alias("pct_cadre_moyen"),
    )


def employment_series_default(spark: SparkSession, data_dir: str,
                              labels: Sequence[str] | None = None) -> DataFrame:
    """The employment trend of chosen fields; by default the first five labels in code-point order."""
    trend = employment_trend(spark, data_dir)
    if labels is not None:
        return trend.filter(F.col("domaine").isin(*labels))
    # The trend has a row per field and year, so one task can rank it.
    ranked = trend.withColumn("_nth", F.dense_rank().over(Window.orderBy("domaine")))
    return (ranked.filter((F.col("_nth") <= 5) & F.col("domaine").isNotNull()).drop("_nth")
            .orderBy("domaine", "annee"))


def district_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment and salary per education district over well-answered surveys."""
    s = load_star(spark, data_dir)
    rows = (_answered(s, 30)
            .join(s.programmes.select("id_form", "id_etab"), "id_form")
            .join(s.institutions.select("id_etab", "academie"), "id_etab"))
    return rows.groupBy("academie").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.count_distinct("id_etab").alias("n_institutions"),
        mean(F.col("taux_emploi_18m")).alias("mean_taux_emploi"),
        mean(F.col("salaire_median")).alias("mean_salaire"),
    )


def field_selectivity_vs_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field and campaign year, admission selectivity beside graduate outcomes."""
    s = load_star(spark, data_dir)
    prog = s.programmes.select("id_form", "id_domaine")

    def by_field_year(facts: DataFrame) -> DataFrame:
        return (facts.join(prog, "id_form").join(s.fields(), "id_domaine")
                .join(s.campaign_years(), "id_campagne"))

    adm = by_field_year(s.admission_stats).groupBy("domaine", "annee").agg(
        F.count(F.lit(1)).alias("n_admission_facts"),
        mean(F.col("taux_acces")).alias("mean_taux_acces"))
    out = by_field_year(_answered(s, 5)).groupBy("domaine", "annee").agg(
        F.count(F.lit(1)).alias("n_outcome_facts"),
        mean(F.col("taux_emploi_18m")).alias("mean_taux_emploi"),
        mean(F.col("salaire_median")).alias("mean_salaire"))
    return adm.join(out, ["domaine", "annee"], "full").select(
        "domaine", F.col("annee").cast("smallint"),
        F.coalesce("n_admission_facts", F.lit(0)).cast("bigint").alias("n_admission_facts"),
        "mean_taux_acces",
        F.coalesce("n_outcome_facts", F.lit(0)).cast("bigint").alias("n_outcome_facts"),
        "mean_taux_emploi", "mean_salaire")


def programme_selectivity_outcome_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each programme's admission selectivity beside its graduates' outcomes, same campaign."""
    s = load_star(spark, data_dir)
    adm = s.admission_stats.select("id_form", "id_campagne", "taux_acces", "nb_voeux")
    out = _answered(s, 5).select("id_form", "id_campagne", "taux_emploi_18m", "salaire_median",
                                 "nb_repondants")
    return (adm.join(out, ["id_form", "id_campagne"]).join(s.campaign_years(), "id_campagne")
            .select("id_form", F.col("annee").cast("smallint"), "taux_acces", "nb_voeux",
                    "taux_emploi_18m", "salaire_median", "nb_repondants"))


def programme_outcome_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each programme's employment rate and salary from its previous answered campaign."""
    s = load_star(spark, data_dir)
    rows = _answered(s, 5).join(F.broadcast(read_table(spark, data_dir, "campaigns")), "id_campagne").select(
        "id_form", F.col("annee").cast("smallint").alias("annee"), "taux_emploi_18m", "salaire_median")
    before = Window.partitionBy("id_form").orderBy("annee")
    previous = lambda c: F.lag(c).over(before)
    return rows.withColumns({
        "prev_annee": previous("annee"),
        "delta_taux": (F.col("taux_emploi_18m") - previous("taux_emploi_18m")).cast("decimal(6,2)"),
        "delta_salaire": F.col("salaire_median").cast("long") - previous("salaire_median")})
