"""Merging duplicate institutions after a review, with everything that refers to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.operators.components import connected_components
from campuslens.session import new_run_dir, written
from campuslens.sources import read_table


def united_institutions(reviews: DataFrame, institutions: DataFrame) -> DataFrame:
    """(id_etab, kept_id) of the institutions that the reviews decided to merge.

    Reviews that share an institution unite all of theirs; the smallest id stays.
    Codes that no institution has, and repeated or NULL ones, are ignored.
    """
    named = (reviews.filter(F.col("decision") == "merge")
             .select("review_id", F.explode("uais").alias("uai"))
             .join(institutions.select("uai", "id_etab"), "uai"))
    first = named.groupBy("review_id").agg(F.min("id_etab").alias("a"))
    links = named.join(first, "review_id").select("a", F.col("id_etab").alias("b"))
    return connected_components(links).select(F.col("node").alias("id_etab"),
                                              F.col("component").alias("kept_id"))


def _merge_equal(rows: DataFrame, id_col: str, key: list[str], keep) -> DataFrame:
    """``rows`` with ``kept_id``: the id that ``keep`` picks among rows equal in ``key``."""
    return rows.join(rows.groupBy(*key).agg(keep(id_col).alias("kept_id")), key)


def merge_institution_clusters(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Merge reviewed institutions; return which row each stored row became.

    Programmes move to the institution that stays.  Those then equal in institution
    and label become the one with the smallest id, which takes over their facts; of
    facts then equal in programme and campaign the one with the greatest id stays.
    The four merged tables are written below a new folder of ``out_dir`` as
    ``<table>.parquet``.
    """
    out_dir = new_run_dir(spark, "merge_institution_clusters", out_dir)
    stored = {t: read_table(spark, data_dir, t)
              for t in ("institutions", "programmes", "admission_stats", "outcome_stats")}
    united = written(united_institutions(read_table(spark, data_dir, "cluster_reviews"),
                                         stored["institutions"]), f"{out_dir}/united")

    def moved(name: str, rows: DataFrame) -> DataFrame:
        return written(rows.select(*stored[name].columns, "kept_id"), f"{out_dir}/moved/{name}")

    institutions = moved("institutions", stored["institutions"].join(united, "id_etab", "left")
                         .withColumn("kept_id", F.coalesce("kept_id", "id_etab")))
    programmes = moved("programmes", _merge_equal(
        stored["programmes"].join(united, "id_etab", "left")
        .withColumn("id_etab", F.coalesce("kept_id", "id_etab")).drop("kept_id"),
        "id_form", ["id_etab", "libelle"], F.min))
    kept_form = programmes.filter(F.col("kept_id") != F.col("id_form")).select("id_form", "kept_id")
    facts = {name: moved(name, _merge_equal(
        stored[name].join(kept_form, "id_form", "left")
        .withColumn("id_form", F.coalesce("kept_id", "id_form")).drop("kept_id"),
        id_col, ["id_form", "id_campagne"], F.max))
        for name, id_col in (("admission_stats", "id_ps"), ("outcome_stats", "id_ins"))}

    report = None
    for name, rows, id_col, parent in (
            ("institutions", institutions, "id_etab", F.lit(None)),
            ("programmes", programmes, "id_form", F.col("id_etab")),
            ("admission_stats", facts["admission_stats"], "id_ps", F.col("id_form")),
            ("outcome_stats", facts["outcome_stats"], "id_ins", F.col("id_form"))):
        written(rows.filter(F.col(id_col) == F.col("kept_id")).drop("kept_id"), f"{out_dir}/{name}.parquet")
        part = rows.select(F.lit(name).alias("table_name"), F.col(id_col).alias("id"), "kept_id",
                           parent.cast("bigint").alias("parent_id"))
        report = part if report is None else report.unionByName(part)
    return report
