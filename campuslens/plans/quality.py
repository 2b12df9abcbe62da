"""Landing quality: what became of every delivered line, and whether name matching can be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.functions.text import strip
from campuslens.operators import staging as st
from campuslens.operators import warehouse as wh
from campuslens.operators.validation import rounded_count, validate_admissions, validate_surveys
from campuslens.plans.ingest import guarded_files
from campuslens.plans.resolution import match_names
from campuslens.session import new_run_dir, written
from campuslens.sources import read_lines, read_table

#: Reported name of each check, by the name under which staging or validation lists it.
ADMISSION_CHECKS = {"invalid_uai": "uai", "too_many_fields": "field_count"} | {
    rule: rule for rule in (
        "capacite_positive", "nb_voeux_nonnegative", "nb_admis_nonnegative", "int_range",
        "taux_acces_range", "pct_femmes_range", "pct_boursiers_range", "pct_mention_tb_range")}
SURVEY_CHECKS = {"annee_missing_or_early": "annee_minimum"} | {
    rule: rule for rule in (
        "nb_repondants_nonnegative", "salaire_median_positive", "int_range",
        "taux_insertion_range", "pct_cadre_range", "pct_temps_plein_range")}


def _failures(lines: DataFrame, checks: dict[str, str]) -> DataFrame:
    """(file_id, failed_check, n_lines) from lines (file_id, line_no, broken), copies included."""
    per_file = lines.distinct().groupBy("file_id").agg(*[
        F.count_if(F.array_contains("broken", rule)).alias(name) for rule, name in checks.items()])
    return per_file.unpivot("file_id", list(checks.values()), "failed_check", "n_lines")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines failing each check, per landed file and check of its kind, zeros included.

    Repeated deliveries count once; a line failing several checks counts in each.
    Admissions lines that are quarantined are not validated further.
    """
    files = read_table(spark, data_dir, "landed_files")
    headers = read_table(spark, data_dir, "file_headers")
    admissions = read_lines(spark, data_dir, "admission_lines")
    surveys = read_lines(spark, data_dir, "survey_lines")
    checked = validate_admissions(st.classify_admission_lines(admissions, files, headers, dedupe=False))
    typed = validate_surveys(st.typed_survey_lines(surveys, files, headers, dedupe=False))
    parts = []
    for kinds, lines, broken, checks in (
            (("admissions",), admissions, checked.select(
                "file_id", "line_no",
                F.when(F.size("failed") > 0, F.col("failed")).otherwise(F.col("rules")).alias("broken")),
             ADMISSION_CHECKS),
            (st.SURVEY_KINDS, surveys, typed.filter("in_horizon").select(
                "file_id", "line_no", F.col("rules").alias("broken")), SURVEY_CHECKS)):
        totals = (lines.select("file_id", "line_no").distinct()
                  .groupBy("file_id").agg(F.count(F.lit(1)).alias("file_lines")))
        listed = (files.filter(F.col("kind").isin(*kinds)).select("file_id", "path", "landed_at")
                  .withColumn("failed_check", F.explode(F.array(*map(F.lit, checks.values())))))
        parts.append(listed.join(_failures(broken, checks), ["file_id", "failed_check"], "left")
                     .join(totals, "file_id", "left"))
    return parts[0].unionByName(parts[1]).select(
        "file_id", "path", "landed_at", "failed_check",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("file_lines", F.lit(0)).cast("bigint").alias("file_lines"))


def _whole(c: str) -> Column:
    return F.coalesce(rounded_count(c), F.lit(0)).cast("bigint")


def reconcile_admissions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every delivered line of each admissions file that the loads read.

    ``received = repeated + quarantined + rejected + overwritten + stored``.  A stored
    line is the last accepted one of its programme and campaign over all files, so
    that its measures are those of the fact; the sums say how many applications and
    admitted students the other accepted lines carried.
    """
    files = read_table(spark, data_dir, "landed_files")
    headers = read_table(spark, data_dir, "file_headers")
    loaded = guarded_files(spark, data_dir).filter(
        F.col("accepted") & (F.col("kind") == "admissions")).select("file_id")
    listed = files.join(loaded, "file_id").select(
        "file_id", "path", F.col("campaign_year").cast("smallint").alias("campaign_year"))
    checked = validate_admissions(st.classify_admission_lines(
        read_lines(spark, data_dir, "admission_lines"), files, headers, dedupe=False))
    fate = (F.when(F.size("failed") > 0, "quarantined").when(F.col("accepted"), "accepted")
            .otherwise("rejected"))
    accepted = fate == "accepted"
    delivered = checked.select(
        "file_id", "line_no", fate.alias("fate"),
        F.when(accepted, F.col("uai")).alias("uai"),
        F.when(accepted, wh.programme_label(F.col("filiere_detaillee"))).alias("libelle"),
        F.when(accepted, _whole("nb_voeux")).alias("voeux"),
        F.when(accepted, _whole("nb_admis")).alias("admis"))
    lines = written(delivered.groupBy(*delivered.columns).agg(F.count(F.lit(1)).alias("copies")),
                    f"{new_run_dir(spark, 'reconcile_admissions_load')}/lines")

    winners = (lines.filter(F.col("fate") == "accepted").join(st.file_side(listed, files), "file_id")
               .groupBy("campaign_year", "uai", "libelle")
               .agg(F.max_by(F.struct("file_id", "voeux", "admis"), F.struct("path", "line_no")).alias("w"))
               .groupBy("w.file_id").agg(F.count(F.lit(1)).alias("stored"),
                                         F.sum("w.voeux").alias("voeux_stored"),
                                         F.sum("w.admis").alias("admis_stored")))
    totals = lines.groupBy("file_id").agg(
        F.sum("copies").alias("received"),
        F.sum(F.col("copies") - 1).alias("repeated"),
        F.count_if(F.col("fate") == "quarantined").alias("quarantined"),
        F.count_if(F.col("fate") == "rejected").alias("rejected"),
        F.count_if(F.col("fate") == "accepted").alias("accepted"),
        F.sum("voeux").alias("voeux"), F.sum("admis").alias("admis"))
    return (listed.join(totals, "file_id", "left").join(winners, "file_id", "left")
            .fillna(0, subset=[c for c in totals.columns + winners.columns if c != "file_id"])
            .select("file_id", "path", "campaign_year", "received", "repeated", "quarantined", "rejected",
                    (F.col("accepted") - F.col("stored")).alias("overwritten"), "stored",
                    "voeux_stored", (F.col("voeux") - F.col("voeux_stored")).alias("voeux_overwritten"),
                    "admis_stored", (F.col("admis") - F.col("admis_stored")).alias("admis_overwritten")))


def survey_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The institution found by name beside the one whose code the survey lines carry.

    Only lines with the code of a stored institution can be checked.  Should several
    institutions share a code, the one with the smallest id speaks for it.
    """
    files = read_table(spark, data_dir, "landed_files")
    headers = read_table(spark, data_dir, "file_headers")
    institutions = read_table(spark, data_dir, "institutions")
    coded = institutions.groupBy("uai").agg(F.min("id_etab").alias("coded_id"))
    staged = st.typed_survey_lines(read_lines(spark, data_dir, "survey_lines"), files, headers,
                                   carry=("uai",)).filter("in_horizon")
    pairs = (staged.groupBy("nom_etab", strip(F.col("uai")).alias("uai"))
             .agg(F.count(F.lit(1)).alias("n_lines")).join(coded, "uai"))
    pairs = written(pairs, f"{new_run_dir(spark, 'survey_match_audit')}/pairs")
    matches = match_names(pairs, institutions).select(
        F.col("survey_name").alias("nom_etab"), F.col("id_etab").alias("matched_id"))
    return pairs.join(matches, "nom_etab").select(
        F.col("nom_etab").alias("survey_name"), "uai", "coded_id", "matched_id",
        F.coalesce(F.col("coded_id") == F.col("matched_id"), F.lit(False)).alias("agrees"), "n_lines")
