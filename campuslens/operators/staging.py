"""Staging of landed CSV lines into typed rows.

Landed lines arrive with every field as text, bound by position.  Staging drops
repeated deliveries, turns missing tokens into NULL, cleans text and parses
numbers, and sets apart the lines that cannot be loaded.  Everything is a
row-local expression except the de-duplication, which shuffles the line keys
(file_id, line_no) and the few lines that share one; keys have no hot values, so
the shuffle is even however skewed institutions or programmes are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.functions.text import (
    clean_text,
    french_number,
    null_if_missing,
    plain_number,
    prefix,
    strip,
    truncate_to_int,
)

UAI_RE = r"^[0-9]{7}[A-Z]$"
SURVEY_KINDS = ("survey_master", "survey_licence")
KNOWN_KINDS = ("admissions",) + SURVEY_KINDS

ADMISSION_TEXT_FIELDS = ("nom_etab", "ville", "dept_lib", "region", "academie", "filiere_agregee",
                         "filiere_detaillee")
ADMISSION_MEASURES = ("capacite", "nb_voeux", "nb_admis", "taux_acces", "pct_femmes",
                      "pct_boursiers", "pct_mention_tb")
# What staging reads of a landed admissions line.
ADMISSION_LINE_COLUMNS = ("file_id", "line_no", "landed_at", "n_fields", "annee", "uai") \
    + ADMISSION_TEXT_FIELDS + ADMISSION_MEASURES
SURVEY_MEASURES = ("nb_repondants", "taux_insertion", "pct_cadre", "pct_stables",
                   "pct_temps_plein", "salaire_median")

STAGED_ADMISSION_COLUMNS = ("file_id", "line_no", "campaign_year", "uai") + ADMISSION_TEXT_FIELDS \
    + ADMISSION_MEASURES
STAGED_SURVEY_COLUMNS = ("file_id", "line_no", "niveau", "annee", "nom_etab", "discipline") \
    + SURVEY_MEASURES

HORIZON = "18 mois"

# Largest per-file metadata table joined to lines by broadcast; beyond it the join
# shuffles both sides on file_id.
MAX_BROADCAST_FILES = 500_000

# Staged and quarantined lines are written side by side. With one open file at a time,
# each task would first sort its whole lines by outcome; it also does so when as many
# files are open as allowed, so one more is allowed than there are outcomes.
OUTCOME_WRITERS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

# Line numbers of a file that are looked up together when repeated lines are told apart.
LINES_PER_BLOCK = 1024


def file_side(files: DataFrame, landed_files: DataFrame) -> DataFrame:
    """``files`` (per-file attributes) prepared as the small side of a join with lines.

    Without a hint, adaptive execution may measure a shuffled lines table as
    small and broadcast it instead, running the whole line-level work in the
    few tasks of the files side.  The files side is broadcast when the manifest
    has at most ``MAX_BROADCAST_FILES`` rows, and joined by shuffle hash beyond.
    """
    n = landed_files.limit(MAX_BROADCAST_FILES + 1).count()
    return F.broadcast(files) if n <= MAX_BROADCAST_FILES else files.hint("shuffle_hash")


def header_widths(file_headers: DataFrame) -> DataFrame:
    """Number of header fields per file: (file_id, width)."""
    return file_headers.groupBy("file_id").agg(F.count(F.lit(1)).alias("width"))


def files_with_width(landed_files: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Landed files with their header width (0 without header rows)."""
    return (landed_files.join(header_widths(file_headers), "file_id", "left")
            .withColumn("width", F.coalesce(F.col("width"), F.lit(0))))


def split_repeats(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``lines`` in two parts: those alone with their key (file_id, line_no), and all others.

    Only the keys are shuffled, never the long text columns.  Few lines are delivered again;
    their numbers go to every task, packed into one array for each stretch of a file.
    """
    block = F.floor(F.col("line_no") / LINES_PER_BLOCK)
    again = (lines.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("copies"))
             .filter(F.col("copies") > 1).groupBy("file_id", block.alias("_block"))
             .agg(F.collect_list("line_no").alias("_again")))
    marked = lines.withColumn("_block", block).join(F.broadcast(again), ["file_id", "_block"], "left")
    # A key with a NULL joins nothing, so such lines count as repeated.
    alone = (F.col("file_id").isNotNull() & F.col("line_no").isNotNull()
             & ~F.coalesce(F.array_contains("_again", F.col("line_no")), F.lit(False)))
    return marked.filter(alone).select(*lines.columns), marked.filter(~alone).select(*lines.columns)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """``lines`` without identical copies, as repeated deliveries leave them.

    Only lines that share their key with another are compared as a whole.
    """
    alone, repeated = split_repeats(lines)
    return alone.unionByName(repeated.distinct())


def _nullify(lines: DataFrame, columns) -> DataFrame:
    return lines.withColumns({c: null_if_missing(F.col(c)) for c in columns})


def classify_admission_lines(lines: DataFrame, landed_files: DataFrame,
                             file_headers: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every distinct admissions line with its cleaned fields and ``failed`` checks.

    ``failed`` is empty for a line that stages, else it lists ``invalid_uai``
    and/or ``too_many_fields``.  ``dedupe=False`` is for input already free of
    repeated deliveries, such as a de-duplicated stream.
    """
    files = file_side(files_with_width(landed_files, file_headers)
                      .filter(F.col("kind") == "admissions")
                      .select("file_id", "campaign_year", "width"), landed_files)
    used = lines.select(*ADMISSION_LINE_COLUMNS)
    rows = _nullify(distinct_lines(used) if dedupe else used,
                    ("annee", "uai") + ADMISSION_TEXT_FIELDS + ADMISSION_MEASURES).join(files, "file_id")
    uai = strip(F.col("uai"))
    failed = F.array_compact(F.array(
        F.when(~F.coalesce(uai.rlike(UAI_RE), F.lit(False)), F.lit("invalid_uai")),
        F.when(F.col("n_fields") > F.col("width"), F.lit("too_many_fields")),
    ))
    cleaned = {c: clean_text(F.col(c)) for c in ADMISSION_TEXT_FIELDS}
    cleaned.update({c: plain_number(F.col(c)) for c in ADMISSION_MEASURES})
    return rows.select(
        "file_id", "line_no", "landed_at", "n_fields", "width",
        F.col("campaign_year").cast("smallint").alias("campaign_year"),
        F.col("annee").alias("raw_annee"),
        F.col("uai").alias("raw_uai"),
        uai.alias("uai"),
        *[e.alias(c) for c, e in cleaned.items()],
        failed.alias("failed"),
    )


def staged_admissions(classified: DataFrame) -> DataFrame:
    return classified.filter(F.size("failed") == 0).select(*STAGED_ADMISSION_COLUMNS)


def quarantined_admissions(classified: DataFrame) -> DataFrame:
    return classified.filter(F.size("failed") > 0).select(
        "file_id", "line_no", "landed_at", "n_fields", "width", "raw_uai", "failed")


def stage_admission_rows(lines: DataFrame, landed_files: DataFrame,
                         file_headers: DataFrame, dedupe: bool = True) -> DataFrame:
    """The staged admissions rows (lazy).

    With ``dedupe=False`` repeated deliveries stay in; consumers that only take
    the first or last line of a key, or that de-duplicate their own narrow
    result, avoid shuffling whole lines that way.
    """
    return staged_admissions(classify_admission_lines(lines, landed_files, file_headers, dedupe))


def survey_files(landed_files: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Survey files the loads may read: a survey kind and a header of more than 2 columns."""
    return (files_with_width(landed_files, file_headers)
            .filter(F.col("kind").isin(*SURVEY_KINDS) & (F.col("width") > 2))
            .select("file_id", "kind", "path"))


def in_horizon(situation: Column) -> Column:
    """True for the 18-month survey horizon (case-sensitive; NULL is not in it)."""
    return F.coalesce(situation.contains(HORIZON), F.lit(False))


def typed_survey_lines(lines: DataFrame, landed_files: DataFrame, file_headers: DataFrame,
                       dedupe: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Distinct lines of readable survey files, typed, with an ``in_horizon`` flag.

    Landed columns named in ``carry`` come along as they are.
    """
    files = file_side(survey_files(landed_files, file_headers), landed_files)
    used = lines.select("file_id", "line_no", "landed_at", "annee", "nom_etab", "discipline",
                        "situation", *SURVEY_MEASURES, *carry)
    rows = _nullify(distinct_lines(used) if dedupe else used,
                    ("annee", "nom_etab", "discipline", "situation") + SURVEY_MEASURES).join(
        files.select("file_id", "kind"), "file_id")
    return rows.select(
        "file_id", "line_no", "landed_at",
        F.when(F.col("kind") == "survey_master", F.lit("Master")).otherwise(F.lit("Licence Pro"))
        .alias("niveau"),
        truncate_to_int(french_number(F.col("annee"))).alias("annee"),
        prefix(F.coalesce(F.col("nom_etab"), F.lit("Inconnu")), 255).alias("nom_etab"),
        prefix(F.coalesce(F.col("discipline"), F.lit("Non renseigne")), 255).alias("discipline"),
        *[french_number(F.col(c)).alias(c) for c in SURVEY_MEASURES],
        in_horizon(F.col("situation")).alias("in_horizon"), *carry,
    )


def stage_survey_rows(lines: DataFrame, landed_files: DataFrame,
                      file_headers: DataFrame) -> DataFrame:
    """The staged survey rows (lazy): 18-month horizon only."""
    return (typed_survey_lines(lines, landed_files, file_headers)
            .filter(F.col("in_horizon")).select(*STAGED_SURVEY_COLUMNS))
