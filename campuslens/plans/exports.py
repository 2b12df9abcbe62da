"""Loading the warehouse straight from downloaded exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.plans.load import SurveyLanding, load_survey_landing
from campuslens.session import new_run_dir, written
from campuslens.sources import read_table
from campuslens.sources.csv_landing import bound_fields
from campuslens.sources.raw_exports import land_exports

log = logging.getLogger(__name__)

SURVEY_FOLDER = "/insertion/"
#: Survey exports with fewer header fields hold no survey.
MIN_COLUMNS = 3


def load_survey_exports(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Load the survey exports of ``raw_exports`` as master surveys; every outcome fact after the load.

    Exports are taken in the order of path and id.  Those without records or with a header of
    two fields at most are logged, listed in ``skipped`` below the run's folder, and passed
    over.  ``warehouse_dir`` is used as by ``load_surveys``.
    """
    run = new_run_dir(spark, "load_survey_exports", out_dir or warehouse_dir)
    exports = read_table(spark, data_dir, "raw_exports").filter(F.col("path").contains(SURVEY_FOLDER))
    records = land_exports(exports, f"{run}/landing")
    headers = spark.read.parquet(f"{run}/landing/headers").withColumnRenamed("export_id", "file_id")
    files = spark.read.parquet(f"{run}/landing/files").select(
        F.col("export_id").alias("file_id"), "path", F.lit("survey_master").alias("kind"))
    usable = headers.groupBy("file_id").agg(F.count(F.lit(1)).alias("width")).filter(F.col("width") >= MIN_COLUMNS)
    skipped = written(files.join(usable, "file_id", "left_anti").select("file_id", "path"), f"{run}/skipped")
    for row in skipped.toLocalIterator():
        log.warning("skipping survey export %s (%s): no records or too few columns", row.file_id, row.path)
    lines = records.filter(F.col("line_no") > 0).select(
        F.col("export_id").alias("file_id"), "line_no", F.lit(None).cast("timestamp").alias("landed_at"), "n_fields",
        *bound_fields("survey_master"))
    return load_survey_landing(spark, SurveyLanding(files, headers, lines), data_dir, warehouse_dir, f"{run}/load")
