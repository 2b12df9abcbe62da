"""Survey resolution jobs: match names to institutions, create new ones, find programmes.

Survey lines carry an institution *name*, not a usable code.  A name resolves
to the stored institution whose name contains its first 25 characters (any case);
names without a match create institutions, unless an institution created
earlier in the same load already contains them.  Each distinct name is resolved
once and joined back to its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.functions.rules import discipline_field
from campuslens.operators.staging import file_side
from campuslens.operators.resolve import absorb_new_names, linked_components, match_institutions
from campuslens.plans.ingest import staged_surveys
from campuslens.session import new_run_dir, written
from campuslens.sources import read_table

MIN_SURVEY_YEAR = 2010


def survey_source_order() -> F.Column:
    """Source order of survey lines: master files first, then path, then line number.

    Files of one kind and path follow each other by id.
    """
    return F.struct(F.when(F.col("kind") == "survey_master", 0).otherwise(1).alias("k"),
                    F.col("path"), F.col("file_id"), F.col("line_no"))


def ordered_survey_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged survey rows with their source order ``ord``."""
    files = read_table(spark, data_dir, "landed_files").select("file_id", "kind", "path")
    return staged_surveys(spark, data_dir).join(file_side(files, files), "file_id").withColumn(
        "ord", survey_source_order())


def staged_once(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """The ordered staged survey rows, written once below ``run_dir`` and read back.

    Resolution uses the staged names several times (as patterns, as texts and in
    joins); reading them from one written table keeps staging to a single pass.
    """
    path = f"{run_dir}/staged_survey_lines"
    ordered_survey_lines(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def match_names(staged: DataFrame, institutions: DataFrame) -> DataFrame:
    """The match of every distinct staged name, written once: resolution reads it several times."""
    names = staged.select(F.col("nom_etab").alias("survey_name")).distinct()
    return written(match_institutions(names, institutions),
                   f"{new_run_dir(staged.sparkSession, 'match_names')}/matches")


def match_survey_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(survey_name, id_etab) for every distinct staged survey name; NULL without a match."""
    staged = staged_once(spark, data_dir, new_run_dir(spark, "match_survey_institutions"))
    return match_names(staged, read_table(spark, data_dir, "institutions"))


def decide_new_names(staged: DataFrame, matches: DataFrame) -> DataFrame:
    """(survey_name, created, resolved_name) for the names without a stored institution."""
    firsts = staged.groupBy(F.col("nom_etab").alias("survey_name")).agg(F.min("ord").alias("ord"))
    unmatched = firsts.join(matches.filter(F.col("id_etab").isNull()).select("survey_name"),
                            "survey_name")
    return absorb_new_names(unmatched)


def created_institutions(decisions: DataFrame) -> DataFrame:
    """Institution rows for created names: type Université, a synthetic code, no location."""
    code = F.concat(F.lit("I"), F.substring(F.md5(F.col("survey_name")), 1, 15))
    return decisions.filter(F.col("created")).select(
        F.xxhash64(code).alias("id_etab"), code.alias("uai"), F.col("survey_name").alias("nom"),
        *[F.lit(None).cast("string").alias(c) for c in ("ville", "departement", "region", "academie")],
        F.lit("Université").alias("type_etab"))


def resolve_new_institutions(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Created or absorbed, for each unmatched survey name; writes the created institutions."""
    out_dir = out_dir or new_run_dir(spark, "resolve_new_institutions")
    staged = staged_once(spark, data_dir, out_dir)
    matches = match_names(staged, read_table(spark, data_dir, "institutions"))
    decisions = decide_new_names(staged, matches)
    created_institutions(decisions).write.mode("errorifexists").parquet(f"{out_dir}/institutions")
    return decisions


def line_institutions(staged: DataFrame, institutions: DataFrame) -> DataFrame:
    """Staged survey rows with ``institution``: the stored id as text, else the resolved name."""
    matches = match_names(staged, institutions)
    decisions = decide_new_names(staged, matches)
    names = (matches.join(decisions.select("survey_name", "resolved_name"), "survey_name", "left")
             .select(F.col("survey_name").alias("nom_etab"),
                     F.coalesce(F.col("id_etab").cast("string"), F.col("resolved_name"))
                     .alias("institution")))
    return staged.join(names, "nom_etab")


def survey_programmes(lines: DataFrame, programmes: DataFrame, study_fields: DataFrame) -> DataFrame:
    """(institution, libelle, niveau, field_code, is_new) for stored and newly seen programmes.

    ``lines`` are staged survey rows with ``institution`` and ``ord``.  A new
    programme takes the level of its first line and the field of its discipline.
    """
    codes = F.broadcast(study_fields.select("id_domaine", F.col("code").alias("field_code")))
    stored = (programmes.join(codes, "id_domaine", "left")
              .select(F.col("id_etab").cast("string").alias("institution"), "libelle", "niveau",
                      "field_code", F.lit(False).alias("is_new")))
    seen = (lines.groupBy("institution", F.col("discipline").alias("libelle"))
            .agg(F.min_by("niveau", "ord").alias("niveau")))
    new = (seen.join(stored.select("institution", "libelle"), ["institution", "libelle"], "left_anti")
           .select("institution", "libelle", "niveau",
                   discipline_field(F.col("libelle")).alias("field_code"),
                   F.lit(True).alias("is_new")))
    return stored.unionByName(new)


def resolve_survey_programmes(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Find or create the programme of every survey line from 2010; writes the programmes."""
    out_dir = out_dir or new_run_dir(spark, "resolve_survey_programmes")
    staged = staged_once(spark, data_dir, out_dir)
    lines = line_institutions(staged, read_table(spark, data_dir, "institutions")).filter(
        F.col("annee") >= MIN_SURVEY_YEAR)
    out = survey_programmes(lines, read_table(spark, data_dir, "programmes"),
                            read_table(spark, data_dir, "study_fields"))
    out.write.mode("errorifexists").parquet(f"{out_dir}/programmes")
    return spark.read.parquet(f"{out_dir}/programmes")


def level_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey programmes reported at both master and licence level (merged by the load)."""
    staged = staged_once(spark, data_dir, new_run_dir(spark, "level_collision_report"))
    lines = line_institutions(staged, read_table(spark, data_dir, "institutions"))
    g = lines.groupBy("institution", "discipline").agg(
        F.min_by("niveau", "ord").alias("first_level"),
        F.count_if(F.col("niveau") == "Master").alias("master_lines"),
        F.count_if(F.col("niveau") == "Licence Pro").alias("licence_lines"))
    return g.filter((F.col("master_lines") > 0) & (F.col("licence_lines") > 0))


def institution_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of stored and survey institution names linked by prefix containment."""
    stored = read_table(spark, data_dir, "institutions").select(F.col("nom").alias("name"))
    staged = staged_once(spark, data_dir, new_run_dir(spark, "institution_name_clusters"))
    survey = staged.select(F.col("nom_etab").alias("name"))
    return linked_components(stored.unionByName(survey).distinct())
