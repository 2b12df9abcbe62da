"""Admissions queries: selectivity, demand, admitted-student profiles and headline figures.

All joins go from the fact table to its dimensions; the year filter is applied to
the broadcast campaign table so it prunes the facts before any shuffle.  Means
are exact (see :mod:`campuslens.functions.numeric`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslens.functions.numeric import mean, round_fraction, rounded_delta, rounded_mean, scaled_sum
from campuslens.plans.star import load_star

LEVELS = ("Licence", "Licence Pro", "Master", "BTS", "BUT", "CPGE", "Autre")


def _campaign_facts(star, annee: int | None) -> DataFrame:
    """Admission facts with their campaign year, optionally of one campaign."""
    return star.admission_stats.join(star.campaign_years(annee), "id_campagne")


def selectivity_ranking(spark: SparkSession, data_dir: str, annee: int | None = 2023,
                        domaine: str | None = None, limite: int = 20) -> DataFrame:
    """Most selective programmes of a campaign, or with ``annee=None`` of each, lowest access rate first.

    Each row carries its rank with gaps among all kept rows of its field.  The
    global top ``limite`` rows are taken first and ranked afterwards: a row with a
    strictly lower rate in the same field sorts earlier globally, so it is always
    among the kept rows, and the ranks equal those over the whole field.
    """
    s = load_star(spark, data_dir)
    facts = _campaign_facts(s, annee).filter((F.col("taux_acces") > 0) & (F.col("nb_voeux") > 10))
    programmes = s.programmes.filter(
        (F.col("libelle") != "Non renseigne") & (F.col("niveau") != "Autre"))
    fields = s.fields().filter(F.col("domaine") != "Autre")
    if domaine:
        fields = fields.filter(F.col("domaine") == F.lit(domaine))
    rows = (facts.join(programmes, "id_form")
            .join(fields, "id_domaine")
            .join(s.institutions.select("id_etab", "uai", "nom", "academie"), "id_etab"))
    order = [F.col("taux_acces").asc(), F.col("uai").asc(), F.col("libelle").asc()]
    if annee is None:
        nth = F.row_number().over(Window.partitionBy("annee").orderBy(*order))
        top, order = rows.withColumn("nth", nth).filter(F.col("nth") <= limite), ["annee", *order]
    else:
        top = rows.orderBy(*order).limit(limite)
    ranked = top.withColumn(
        "rang_selectivite",
        F.rank().over(Window.partitionBy("annee", "id_domaine").orderBy("taux_acces")))
    return ranked.orderBy(*order).select(
        F.substring("nom", 1, 60).alias("etablissement"),
        "academie",
        "domaine",
        "niveau",
        F.substring("libelle", 1, 80).alias("formation"),
        "taux_acces",
        "nb_admis",
        "nb_voeux",
        F.col("rang_selectivite").cast("int"),
        F.col("annee").cast("smallint"),
    )


def admissions_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted, applications and mean access rate per field and year, with yearly changes."""
    s = load_star(spark, data_dir)
    rows = (s.admission_stats.filter(F.col("nb_admis").isNotNull())
            .join(s.programmes.select("id_form", "id_domaine"), "id_form")
            .join(s.fields(), "id_domaine")
            .join(s.campaign_years(), "id_campagne"))
    g = rows.groupBy("domaine", "annee").agg(
        F.sum("nb_admis").alias("total_admis"),
        F.sum("nb_voeux").alias("total_voeux"),
        scaled_sum(F.col("taux_acces"), 2).alias("s_taux"),
        F.count("taux_acces").alias("n_taux"),
    )
    w = Window.partitionBy("domaine").orderBy("annee")
    return g.select(
        "domaine",
        F.col("annee").cast("smallint"),
        F.col("total_admis").cast("bigint"),
        round_fraction(F.col("s_taux"), F.col("n_taux"), 2, 2).alias("taux_acces_moyen"),
        F.col("total_voeux").cast("bigint"),
        (F.col("total_admis") - F.lag("total_admis").over(w)).cast("bigint").alias("delta_admis"),
        rounded_delta(F.col("s_taux"), F.col("n_taux"), F.lag("s_taux").over(w),
                      F.lag("n_taux").over(w), 2).alias("delta_taux"),
    ).orderBy("domaine", "annee")


def _with_year(annee: int | None) -> list[str]:
    """The column that tells campaigns apart, where a query covers all of them."""
    return ["annee"] if annee is None else []


def top_selective_by_district(spark: SparkSession, data_dir: str, annee: int | None = 2023,
                              top_n: int = 3) -> DataFrame:
    """The ``top_n`` most selective programmes of each education district; ``annee=None`` for each campaign.

    ``row_number <= n`` is planned with a group limit on both sides of the
    shuffle, so a large district sends at most ``n`` rows per task.
    """
    s = load_star(spark, data_dir)
    rows = (_campaign_facts(s, annee)
            .filter(F.col("taux_acces").isNotNull() & (F.col("nb_voeux") > 50))
            .join(s.programmes.select("id_form", "id_etab", "libelle", "niveau"), "id_form")
            .join(s.institutions.filter(F.col("academie").isNotNull())
                  .select("id_etab", "uai", "nom", "academie"), "id_etab"))
    w = Window.partitionBy("annee", "academie").orderBy(
        F.col("taux_acces").asc(), F.col("uai").asc(), F.col("libelle").asc())
    return (rows.withColumn("rang", F.row_number().over(w))
            .filter(F.col("rang") <= top_n)
            .select(
                "academie",
                F.col("rang").cast("int"),
                F.substring("libelle", 1, 70).alias("formation"),
                F.substring("nom", 1, 50).alias("etablissement"),
                "taux_acces",
                "nb_voeux",
                "niveau",
                *_with_year(annee),
            ).orderBy("academie", "rang"))


def admitted_profile_by_level(spark: SparkSession, data_dir: str, annee: int | None = 2023) -> DataFrame:
    """Mean access rate and admitted-student shares per degree level for a campaign, or with None for each."""
    s = load_star(spark, data_dir)
    rows = _campaign_facts(s, annee).join(s.programmes.select("id_form", "niveau"), "id_form")
    profile = rows.groupBy("niveau", *_with_year(annee)).agg(
        F.count(F.lit(1)).alias("nb_formations"),
        rounded_mean(F.col("taux_acces"), 1).alias("moy_taux_acces"),
        rounded_mean(F.col("pct_femmes"), 1).alias("moy_pct_femmes"),
        rounded_mean(F.col("pct_boursiers"), 1).alias("moy_pct_boursiers"),
        rounded_mean(F.col("pct_mention_tb"), 1).alias("moy_pct_mention_tb"),
        F.sum("nb_admis").cast("bigint").alias("total_admis"),
    )
    return profile.select(*[c for c in profile.columns if c != "annee"], *_with_year(annee)).orderBy(
        F.col("moy_taux_acces").asc_nulls_last())


PROFILE_METRICS = ("moy_pct_femmes", "moy_pct_boursiers", "moy_pct_mention_tb")


def admitted_profile_long(spark: SparkSession, data_dir: str, annee: int = 2023) -> DataFrame:
    """The level profile as (level, metric, value) rows for profile charts; missing is 0."""
    wide = admitted_profile_by_level(spark, data_dir, annee).select("niveau", *PROFILE_METRICS)
    return (wide.fillna(0.0, subset=list(PROFILE_METRICS))
            .unpivot("niveau", list(PROFILE_METRICS), "metric", "value"))


def admissions_kpis(spark: SparkSession, data_dir: str, annee: int | None = 2023) -> DataFrame:
    """One row of headline figures for a campaign; zeros when nothing matches.

    With ``annee=None`` one row for each stored campaign.
    """
    s = load_star(spark, data_dir)
    rows = (_campaign_facts(s, annee)
            .join(s.programmes.select("id_form", "id_etab"), "id_form")
            .join(s.institutions.select("id_etab"), "id_etab"))
    figures = (
        F.count_distinct("id_form").alias("nb_formations"),
        F.count_distinct("id_etab").alias("nb_etablissements"),
        F.coalesce(F.sum("nb_voeux"), F.lit(0)).cast("bigint").alias("total_voeux"),
        F.coalesce(F.sum("nb_admis"), F.lit(0)).cast("bigint").alias("total_admis"),
        F.coalesce(rounded_mean(F.col("taux_acces"), 1), F.lit(0.0)).alias("taux_acces_moyen"),
    )
    if annee is not None:
        return rows.agg(*figures)
    each = s.campaign_years().select("annee").join(rows.groupBy("annee").agg(*figures), "annee", "left")
    return each.fillna(0).select(*[c for c in each.columns if c != "annee"], "annee")


def institution_scorecard(spark: SparkSession, data_dir: str, annee: int = 2023) -> DataFrame:
    """Per institution of a campaign: programmes, seats, demand, selectivity and employment."""
    s = load_star(spark, data_dir)
    prog = s.programmes.select("id_form", "id_etab")
    adm = (_campaign_facts(s, annee).join(prog, "id_form").groupBy("id_etab").agg(
        F.count_distinct("id_form").alias("n_programmes"),
        F.sum("capacite").cast("bigint").alias("total_capacite"),
        F.sum("nb_voeux").cast("bigint").alias("total_voeux"),
        F.sum("nb_admis").cast("bigint").alias("total_admis"),
        mean(F.col("taux_acces")).alias("mean_taux_acces"),
    ))
    out = (s.outcome_stats.join(s.campaign_years(annee), "id_campagne").join(prog, "id_form")
           .groupBy("id_etab").agg(
               F.count_distinct("id_form").alias("n_outcome_programmes"),
               mean(F.col("taux_emploi_18m")).alias("mean_taux_emploi")))
    return (adm.join(out, "id_etab", "left")
            .join(s.institutions.select("id_etab", "uai", "nom"), "id_etab")
            .select("uai", "nom", "n_programmes", "total_capacite", "total_voeux", "total_admis",
                    "mean_taux_acces",
                    F.coalesce("n_outcome_programmes", F.lit(0)).cast("bigint")
                    .alias("n_outcome_programmes"),
                    "mean_taux_emploi"))


def district_demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats, applications, admitted and applications per seat per district and year."""
    s = load_star(spark, data_dir)
    rows = (_campaign_facts(s, None)
            .join(s.programmes.select("id_form", "id_etab"), "id_form")
            .join(s.institutions.select("id_etab", "academie"), "id_etab"))
    both = F.col("nb_voeux").isNotNull() & F.col("capacite").isNotNull()
    g = rows.groupBy("academie", "annee").agg(
        F.count(F.lit(1)).alias("n_programmes"),
        F.sum("capacite").cast("bigint").alias("total_capacite"),
        F.sum("nb_voeux").cast("bigint").alias("total_voeux"),
        F.sum("nb_admis").cast("bigint").alias("total_admis"),
        F.sum(F.when(both, F.col("nb_voeux"))).alias("v_both"),
        F.sum(F.when(both, F.col("capacite"))).alias("c_both"),
        mean(F.col("pct_boursiers")).alias("mean_pct_boursiers"),
    )
    return g.select(
        "academie", F.col("annee").cast("smallint"), "n_programmes", "total_capacite",
        "total_voeux", "total_admis",
        F.when(F.col("c_both") != 0, F.col("v_both").cast("double") / F.col("c_both").cast("double"))
        .alias("voeux_per_place"),
        "mean_pct_boursiers",
    )


def programme_demand_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in applications of each programme from its previous recorded campaign."""
    s = load_star(spark, data_dir)
    rows = _campaign_facts(s, None).select("id_form", "annee", "nb_voeux")
    earlier = (Window.partitionBy("id_form").orderBy("annee")
               .rangeBetween(Window.unboundedPreceding, -1))
    prev = F.max(F.struct("annee", "nb_voeux")).over(earlier)
    t = rows.withColumn("prev", prev)
    delta = (F.col("nb_voeux").cast("bigint") - F.col("prev.nb_voeux").cast("bigint"))
    return t.select(
        "id_form",
        F.col("annee").cast("smallint"),
        "nb_voeux",
        F.col("prev.annee").cast("smallint").alias("prev_annee"),
        F.col("prev.nb_voeux").alias("prev_nb_voeux"),
        delta.alias("delta_voeux"),
        F.when(F.col("prev.nb_voeux") != 0,
               F.lit(100.0) * delta.cast("double") / F.col("prev.nb_voeux").cast("double"))
        .alias("pct_change"),
    )


def selectivity_quartiles_by_field(spark: SparkSession, data_dir: str,
                                   annee: int = 2023) -> DataFrame:
    """Exact quartiles of the access rate per field for a campaign."""
    from campuslens.operators.quantiles import exact_quantiles

    s = load_star(spark, data_dir)
    rows = (_campaign_facts(s, annee).filter(F.col("taux_acces").isNotNull())
            .join(s.programmes.select("id_form", "id_domaine"), "id_form")
            .join(s.fields(), "id_domaine")
            .select("domaine", F.col("taux_acces").cast("double").alias("v")))
    q = exact_quantiles(rows, ["domaine"], "v", (0.25, 0.5, 0.75))
    return q.select("domaine", F.col("n").cast("bigint"), "min",
                    F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"),
                    "max")


def admitted_profile_by_district(spark: SparkSession, data_dir: str,
                                 annee: int = 2023) -> DataFrame:
    """Mean admitted-student shares and admitted total per district for a campaign."""
    s = load_star(spark, data_dir)
    rows = (_campaign_facts(s, annee)
            .join(s.programmes.select("id_form", "id_etab"), "id_form")
            .join(s.institutions.filter(F.col("academie").isNotNull())
                  .select("id_etab", "academie"), "id_etab"))
    return rows.groupBy("academie").agg(
        F.count(F.lit(1)).alias("n_rows"),
        mean(F.col("pct_femmes")).alias("mean_pct_femmes"),
        mean(F.col("pct_boursiers")).alias("mean_pct_boursiers"),
        mean(F.col("pct_mention_tb")).alias("mean_pct_mention_tb"),
        F.sum("nb_admis").cast("bigint").alias("total_admis"),
    )


def programme_count_by_field_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored programmes per field and degree level, one column per level."""
    s = load_star(spark, data_dir)
    rows = s.programmes.select("id_domaine", "niveau").join(
        s.fields().select("id_domaine", "domaine"), "id_domaine", "left")
    counts = [F.count_if(F.col("niveau") == lv).alias("n_" + lv.lower().replace(" ", "_"))
              for lv in LEVELS]
    return rows.groupBy("domaine").agg(*counts, F.count(F.lit(1)).alias("total"))


def programme_churn_by_field(spark: SparkSession, data_dir: str, annee: int = 2023) -> DataFrame:
    """Programmes kept, opened and closed between a campaign and the previous one, per field."""
    s = load_star(spark, data_dir)
    years = s.campaign_years().filter(F.col("annee").isin(annee, annee - 1))
    present = (s.admission_stats.select("id_form", "id_campagne").join(years, "id_campagne")
               .groupBy("id_form").agg(
                   F.max(F.col("annee") == annee).alias("in_y"),
                   F.max(F.col("annee") == annee - 1).alias("in_p")))
    rows = (present.join(s.programmes.select("id_form", "id_domaine"), "id_form")
            .join(s.fields().select("id_domaine", "domaine"), "id_domaine"))
    return rows.groupBy("domaine").agg(
        F.count_if(F.col("in_y") & F.col("in_p")).alias("kept"),
        F.count_if(F.col("in_y") & ~F.col("in_p")).alias("opened"),
        F.count_if(~F.col("in_y") & F.col("in_p")).alias("closed"),
    )


def admission_consistency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts whose figures contradict each other although every constraint holds."""
    s = load_star(spark, data_dir)
    a = s.admission_stats
    reasons = F.array_compact(F.array(
        F.when(F.col("nb_admis") > F.col("nb_voeux"), F.lit("admitted_over_applications")),
        F.when(F.col("nb_admis").cast("bigint") > F.col("capacite").cast("bigint") * 2,
               F.lit("admitted_over_twice_capacity")),
        F.when((F.col("taux_acces") == 0) & (F.col("nb_admis") > 0),
               F.lit("zero_rate_with_admitted")),
    ))
    return (a.select("id_ps", "id_form", "id_campagne", reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))
