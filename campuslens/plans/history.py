"""Admission facts with all their versions, to read figures as they stood at any moment."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslens.operators import staging as st
from campuslens.operators import warehouse as wh
from campuslens.operators.validation import stored_counts, stored_pct, validate_admissions
from campuslens.plans.ingest import admission_source_order
from campuslens.plans.load import admission_facts_view
from campuslens.session import new_run_dir, written
from campuslens.sources import read_lines, read_table
from campuslens.sources.warehouse_state import Warehouse

FACT = ("uai", "libelle", "annee")
MEASURES = wh.ADMISSION_FACT_COUNTS + wh.ADMISSION_FACT_PCTS


def admission_fact_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each admission fact with its period of validity; writes and returns them.

    At any moment a fact has the measures of the last accepted line, in source order, that had
    landed by then, or its stored ones if none had.  So the lines of a fact are taken in the
    order of landing, each with the last line so far, those that landed together included; a
    version begins where the measures change.  Rejected lines come along without their measures:
    a filter on the checks would be moved ahead of the parsing and repeat it for every check.
    """
    files, headers, campaigns = (read_table(spark, data_dir, t) for t in ("landed_files", "file_headers", "campaigns"))
    lines = st.classify_admission_lines(read_lines(spark, data_dir, "admission_lines"), files, headers, dedupe=False)
    checked = (validate_admissions(lines.filter(F.size("failed") == 0))
               .join(F.broadcast(campaigns.select(F.col("annee").alias("campaign_year"))), "campaign_year")
               .join(st.file_side(files.select("file_id", "path"), files), "file_id"))
    measures = F.struct(*[stored_counts(c).alias(c) for c in wh.ADMISSION_FACT_COUNTS],
                        *[stored_pct(c).alias(c) for c in wh.ADMISSION_FACT_PCTS])
    line = F.struct(admission_source_order().alias("ord"), measures.alias("m"))
    landed = checked.select(
        "uai", wh.programme_label(F.col("filiere_detaillee")).alias("libelle"),
        F.col("campaign_year").cast("smallint").alias("annee"), F.col("landed_at").alias("valid_from"),
        F.when(F.col("accepted"), line).alias("line"))
    order = landed.schema["line"].dataType["ord"].dataType
    stored = admission_facts_view(spark, Warehouse.current(spark, data_dir)).select(
        *FACT, F.lit(None).cast("timestamp").alias("valid_from"),
        F.struct(F.lit(None).cast(order).alias("ord"), F.struct(*MEASURES).alias("m")).alias("line"))
    in_time = Window.partitionBy(*FACT).orderBy("valid_from")  # NULL, before any line, comes first
    so_far = in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    states = stored.unionByName(landed).select(*FACT, "valid_from", F.max("line").over(so_far)["m"].alias("m"))
    changes = states.withColumn("same", F.lag("m").over(in_time).eqNullSafe(F.col("m"))).filter(~F.col("same"))
    history = changes.select(*FACT, F.row_number().over(in_time).alias("version"), "valid_from",
                             F.lead("valid_from").over(in_time).alias("valid_to"), "m.*")
    return written(history, f"{new_run_dir(spark, 'admission_fact_history', out_dir)}/history")


def facts_at(history: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The admission facts as they stood at ``moment``, from their history."""
    at = F.lit(moment)
    known = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.filter(known & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*FACT, *MEASURES)
