"""Ingestion jobs over landed files: guard, staging, validation, counters and line audits.

Jobs that must leave tables behind write them below a fresh run folder of the
shared checkpoint root and return what they wrote, read back from storage, so
the result no longer depends on the lineage that produced it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from campuslens.functions.rules import discipline_field, track_field, track_level
from campuslens.functions.text import is_missing, plain_number, strip
from campuslens.operators import staging as st
from campuslens.operators.resolve import nearest_campaigns
from campuslens.sources.raw_exports import file_encoding
from campuslens.operators.validation import validate_admissions, validate_surveys
from campuslens.session import configured, new_run_dir
from campuslens.sources import read_lines, read_table

log = logging.getLogger(__name__)


def _landing(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "landed_files"), read_table(spark, data_dir, "file_headers"))


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    with configured(df.sparkSession, st.OUTCOME_WRITERS if partition_by else {}):
        w.parquet(path)
    return df.sparkSession.read.parquet(path)


def guarded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each landed file may be read by the loads, and the first reason why not."""
    files, headers = _landing(spark, data_dir)
    years = F.broadcast(read_table(spark, data_dir, "campaigns")
                        .select(F.col("annee").alias("campaign_year")).distinct()
                        .withColumn("has_campaign", F.lit(True)))
    f = st.files_with_width(files, headers).join(years, "campaign_year", "left")
    reason = (F.when(F.col("width") == 0, "no_header")
              .when(~F.coalesce(F.col("kind").isin(*st.KNOWN_KINDS), F.lit(False)), "unknown_kind")
              .when((F.col("kind") == "admissions") & F.col("has_campaign").isNull(), "no_campaign")
              .when(F.col("kind").isin(*st.SURVEY_KINDS) & (F.col("width") <= 2), "too_few_columns"))
    return f.select("file_id", "path", "kind", reason.isNull().alias("accepted"),
                    reason.alias("reason"))


def source_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files that the loads may read, and why not the others.

    Skipped files are logged one by one; a skipped file never stops the run.
    """
    out = _write(guarded_files(spark, data_dir), new_run_dir(spark, "source_guard"))
    for row in out.filter(~F.col("accepted")).select("file_id", "path", "reason").toLocalIterator():
        log.warning("skipping landed file %s (%s): %s", row.file_id, row.path, row.reason)
    return out


def stage_admission_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed staging rows and quarantined lines of admissions files; return the staging.

    The staging table is at ``<out_dir>/outcome=staged`` and the quarantine, with the
    failed checks of each line, at ``<out_dir>/outcome=quarantined``.
    """
    files, headers = _landing(spark, data_dir)
    classified = st.classify_admission_lines(read_lines(spark, data_dir, "admission_lines"),
                                             files, headers)
    out_dir = out_dir or new_run_dir(spark, "stage_admission_lines")
    written = _write(classified.withColumn(
        "outcome", F.when(F.size("failed") == 0, "staged").otherwise("quarantined")),
        out_dir, partition_by="outcome")
    return st.staged_admissions(written.filter(F.col("outcome") == "staged"))


def stage_survey_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed staging rows of readable survey files at the 18-month horizon; return them.

    The number of distinct lines dropped by the horizon filter is observed during
    the write and saved beside the staging as ``report``.
    """
    files, headers = _landing(spark, data_dir)
    typed = st.typed_survey_lines(read_lines(spark, data_dir, "survey_lines"), files, headers)
    obs = Observation("survey_staging")
    observed = typed.observe(obs, F.count(F.lit(1)).alias("distinct_lines"),
                             F.count_if(~F.col("in_horizon")).alias("dropped_by_horizon"))
    out_dir = out_dir or new_run_dir(spark, "stage_survey_lines")
    staged = _write(observed.filter(F.col("in_horizon")).select(*st.STAGED_SURVEY_COLUMNS),
                    f"{out_dir}/staged")
    metrics = obs.get
    log.info("survey staging: %s", metrics)
    spark.createDataFrame([metrics]).write.mode("errorifexists").parquet(f"{out_dir}/report")
    return staged


def staged_admissions(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    """Staged admissions rows; ``dedupe=False`` keeps repeated deliveries (identical copies)."""
    files, headers = _landing(spark, data_dir)
    return st.stage_admission_rows(read_lines(spark, data_dir, "admission_lines"), files, headers,
                                   dedupe)


def staged_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    files, headers = _landing(spark, data_dir)
    return st.stage_survey_rows(read_lines(spark, data_dir, "survey_lines"), files, headers)


def validate_admission_lines(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """The rules each staged admissions line breaks; rejected lines are written apart.

    Copies of a line break the same rules, so lines are checked as landed and
    only the narrow (line, rules) result is de-duplicated.
    """
    checked = validate_admissions(staged_admissions(spark, data_dir, dedupe=False)).select(
        "file_id", "line_no", "accepted", "rules").distinct()
    out_dir = out_dir or new_run_dir(spark, "validate_admission_lines")
    written = _write(checked, f"{out_dir}/checked")
    written.filter(~F.col("accepted")).write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    return written


def admission_load_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected staged lines per admissions file, as the load reports them."""
    checked = (validate_admissions(staged_admissions(spark, data_dir, dedupe=False))
               .select("file_id", "line_no", "accepted").distinct())
    counts = checked.groupBy("file_id").agg(F.count_if(F.col("accepted")).alias("ok"),
                                            F.count_if(~F.col("accepted")).alias("ko"))
    files = read_table(spark, data_dir, "landed_files").select(
        "file_id", "path", F.col("campaign_year").cast("smallint"))
    return counts.join(files, "file_id").select("file_id", "path", "campaign_year", "ok", "ko")


def survey_load_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected staged lines per survey file, as the survey load reports them."""
    checked = validate_surveys(staged_surveys(spark, data_dir))
    counts = checked.groupBy("file_id").agg(F.count_if(F.col("accepted")).alias("ok"),
                                            F.count_if(~F.col("accepted")).alias("ko"))
    files = read_table(spark, data_dir, "landed_files").select("file_id", "path")
    return counts.join(files, "file_id").select("file_id", "path", "ok", "ko")


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, distinct lines and extra copies of repeated deliveries."""
    parts = []
    for source, table in (("admissions", "admission_lines"), ("surveys", "survey_lines")):
        per_line = (read_lines(spark, data_dir, table).groupBy("file_id", "line_no")
                    .agg(F.count(F.lit(1)).alias("copies")))
        parts.append(per_line.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("distinct_lines"),
            (F.sum("copies") - F.count(F.lit(1))).alias("extra_copies"))
            .select(F.lit(source).alias("source"), "file_id", "distinct_lines", "extra_copies"))
    return parts[0].unionByName(parts[1])


def late_landed_lines(spark: SparkSession, data_dir: str, delay_days: int = 30) -> DataFrame:
    """Distinct landed lines that arrived more than ``delay_days`` after their file."""
    files = read_table(spark, data_dir, "landed_files").select(
        "file_id", F.col("landed_at").alias("file_landed_at"))
    day = 86400 * 1000000
    parts = []
    for source, table in (("admissions", "admission_lines"), ("surveys", "survey_lines")):
        lines = st.distinct_lines(read_lines(spark, data_dir, table).select(
            "file_id", "line_no", "landed_at"))
        gap = F.unix_micros("landed_at") - F.unix_micros("file_landed_at")
        parts.append(lines.join(st.file_side(files, files), "file_id")
                     .filter(gap > F.lit(delay_days * day)).select(
            F.lit(source).alias("source"), "file_id", "line_no", "file_landed_at", "landed_at",
            F.call_function("div", gap, F.lit(day)).cast("int").alias("days_late")))
    return parts[0].unionByName(parts[1])


def campaign_mismatch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged admissions lines whose own year differs from their file's campaign."""
    files, headers = _landing(spark, data_dir)
    c = st.classify_admission_lines(read_lines(spark, data_dir, "admission_lines"), files, headers,
                                    dedupe=False)
    y = plain_number(F.col("raw_annee"))
    integral = (y % 1 == 0) & (F.abs(y) < 9.0e18)
    return (c.filter(F.size("failed") == 0)
            .withColumn("y", y)
            .filter(integral & (F.col("y") != F.col("campaign_year")))
            .select("file_id", "line_no", "campaign_year", F.col("y").cast("bigint").alias("line_year"))
            .distinct())


def admission_source_order() -> F.Column:
    """Source order of admissions lines: campaign year, then path, file and line number."""
    return F.struct(F.coalesce(F.col("campaign_year"), F.lit(32767)).alias("y"),
                    F.col("path"), F.col("file_id"), F.col("line_no"))


def _staged_with_order(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "landed_files").select("file_id", "path")
    return staged_admissions(spark, data_dir, dedupe=False).join(
        st.file_side(files, files), "file_id").withColumn(
        "ord", admission_source_order())


def institution_name_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institution codes whose lines carry different names, and the name the load keeps."""
    per_name = (_staged_with_order(spark, data_dir).groupBy("uai", "nom_etab")
                .agg(F.min("ord").alias("ord")))
    g = per_name.groupBy("uai").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.min_by("nom_etab", "ord").alias("first_name"),
        F.array_sort(F.collect_list("nom_etab")).alias("names"))
    return g.filter(F.col("n_names") > 1)


def classify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree level and field code of every distinct aggregated admissions track.

    Tracks are compared after stripping; NULL and missing tokens are left out.
    """
    t = strip(F.col("filiere_agregee"))
    tracks = (read_lines(spark, data_dir, "admission_lines")
              .select(t.alias("filiere_agregee"))
              .filter(~is_missing(F.col("filiere_agregee")))
              .distinct())
    return tracks.select("filiere_agregee", track_level(F.col("filiere_agregee")).alias("niveau"),
                         track_field(F.col("filiere_agregee")).alias("field_code"))


def classify_survey_disciplines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field code of every distinct survey discipline ('Non renseigne' when missing)."""
    raw = read_lines(spark, data_dir, "survey_lines").select("discipline")
    d = F.when(is_missing(F.col("discipline")), F.lit("Non renseigne")).otherwise(F.col("discipline"))
    return (raw.select(d.alias("discipline")).distinct()
            .select("discipline", discipline_field(F.col("discipline")).alias("field_code")))


def nearest_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged survey year from 2010 mapped to its nearest admissions campaign."""
    years = (staged_surveys(spark, data_dir).select("annee")
             .filter(F.col("annee") >= 2010).distinct())
    return nearest_campaigns(years, read_table(spark, data_dir, "campaigns"))


def survey_campaign_mapping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged survey lines per (level, year) with the campaign each year maps to."""
    staged = staged_surveys(spark, data_dir).filter(F.col("annee").isNotNull())
    counts = staged.groupBy("niveau", "annee").agg(F.count(F.lit(1)).alias("lines"))
    years = counts.select("annee").filter(F.col("annee") >= 2010).distinct()
    mapping = nearest_campaigns(years, read_table(spark, data_dir, "campaigns"))
    return counts.join(mapping.select("annee", "campaign_year"), "annee", "left").select(
        "niveau", "annee", "campaign_year", "lines")


def detect_file_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """'utf-8' for each downloaded file that is valid UTF-8 as a whole, else 'latin-1'."""
    return read_table(spark, data_dir, "raw_exports").select(
        "export_id", "path", file_encoding(F.col("content")).alias("encoding"))
