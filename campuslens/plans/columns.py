"""What the columns of landed files hold, and how they correspond to each other.

* Which header of a file carries each expected column, renamed ones included.
* Which columns of admissions and surveys share values, whatever their names.
* Profiles kept per file, whose totals per campaign need no line read again.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.functions.text import is_missing, null_if_missing, plain_number, strip
from campuslens.operators.assignment import best_pairs
from campuslens.operators.staging import distinct_lines
from campuslens.plans.profiling import ADMISSION_EXPECTED, LINE_TABLES, SURVEY_EXPECTED, cells, header_audit
from campuslens.session import new_run_dir, written
from campuslens.sources import read_lines, read_table

log = logging.getLogger(__name__)

MIN_SIMILARITY = 0.4
# Positions that the loads read, for the expected columns that they use.
LOAD_POSITIONS = {
    "session": 0, "cod_etab": 2, "nom_etablissement": 3, "dep_lib": 5, "region_etab": 6, "academie_etab": 7,
    "fili_agr": 11, "lib_formation": 15, "capa": 17, "nb_voeux_total": 18, "nb_admis_total": 46,
    "pct_admis_femmes": 76, "pct_admis_boursiers": 80, "pct_admis_mention_tb": 86, "taux_acces_ens": 112,
    "annee": 0, "domaine": 8, "discipline": 10, "situation": 11, "nombre_de_reponses": 13, "taux_insertion": 16,
    "emplois_cadre": 19, "emplois_stables": 20, "emplois_temps_plein": 21, "salaire_net_median": 22,
}
#: Sizes of the sketches: a relative error of 1% for distinct values, of 0.7% of all ranks for quantiles.
DISTINCT_LG_K, QUANTILE_K = 13, 400
PROFILE = ("file_id long, kind string, campaign_year smallint, column_name string, n_rows long, n_missing long, "
           "n_numbers long, min_value double, max_value double, distinct_sketch binary, number_sketch binary")


# ---------------------------------------------------------------- headers


def _paired(candidates: list[dict]) -> list[dict]:
    names = sorted({c["expected_name"] for c in candidates})
    places = sorted({c["col_index"] for c in candidates})
    known = {(names.index(c["expected_name"]), places.index(c["col_index"])): c for c in candidates}
    chosen = best_pairs({pair: c["similarity"] for pair, c in known.items()}, len(names), len(places))
    return [known[pair] for pair in chosen.items()]


def bind_expected_columns(spark: SparkSession, data_dir: str, admissions: Sequence[str] = ADMISSION_EXPECTED,
                          surveys: Sequence[str] = SURVEY_EXPECTED) -> DataFrame:
    """The header that carries each expected column of each file, NULL if none does.

    Equal headers are taken first.  The other names and headers are paired one to one so that
    their similarities (by edit distance, from ``MIN_SIMILARITY``) add up to the most.  Columns
    found elsewhere than where the loads read them are logged.
    """
    audit = header_audit(spark, data_dir, admissions, surveys)
    headers = read_table(spark, data_dir, "file_headers").select("file_id", "col_index", "header").distinct()
    equal = (audit.filter("found").join(headers, (audit.file_id == headers.file_id) & (audit.expected_name == headers.header))
             .groupBy(audit.file_id, "expected_name").agg(F.min("col_index").alias("col_index"))
             .withColumn("header", F.col("expected_name")).withColumn("similarity", F.lit(1.0)))
    free = headers.join(equal.select("file_id", "col_index"), ["file_id", "col_index"], "left_anti")
    name, header = (F.lower(strip(c)) for c in ("expected_name", "header"))
    longest = F.greatest(F.length(name), F.length(header))
    similar = (audit.filter(~F.col("found")).select("file_id", "expected_name").join(free, "file_id")
               .withColumn("similarity", 1 - F.levenshtein(name, header) / longest)
               .filter(F.col("similarity") >= MIN_SIMILARITY))
    pair = F.struct("expected_name", "col_index", "header", "similarity")
    result = pa.list_(pa.struct([("expected_name", pa.string()), ("col_index", pa.int32()), ("header", pa.string()),
                                 ("similarity", pa.float64())]))
    solve = F.arrow_udf(lambda files: pa.array([_paired(f.as_py()) for f in files], result),
                        "array<struct<expected_name:string,col_index:int,header:string,similarity:double>>")
    renamed = similar.groupBy("file_id").agg(F.collect_list(pair).alias("pairs")).select(
        "file_id", F.inline(solve("pairs")))
    bound = written(audit.select("file_id", "expected_name").join(
        equal.unionByName(renamed), ["file_id", "expected_name"], "left").select(
        "file_id", "expected_name", "col_index", "header", "similarity"),
        f"{new_run_dir(spark, 'bind_expected_columns')}/columns")
    read_at = F.create_map(*[F.lit(x) for pair in LOAD_POSITIONS.items() for x in pair])[F.col("expected_name")]
    for row in bound.withColumn("read_at", read_at).filter(F.col("read_at") != F.col("col_index")).toLocalIterator():
        log.warning("file %s: %s is column %s (%s), but the loads read column %s", row.file_id, row.expected_name,
                    row.col_index, row.header, row.read_at)
    return bound


# ---------------------------------------------------------------- shared values


def join_value_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every admissions and survey column, how many values they have and how many they share.

    Values are compared without case and outer white space.  Each distinct value is reduced to
    the set of columns that hold it, as the bits of a number; few such sets exist, and all
    figures are exact sums over them.
    """
    bits = {(table, c): n for n, (table, c) in enumerate((t, c) for t, columns in LINE_TABLES for c in columns)}
    parts = []
    for table, columns in LINE_TABLES:
        held = F.array(*[F.struct(F.lower(strip(null_if_missing(c))).alias("value"),
                                  F.lit(1 << bits[table, c]).cast("long").alias("bit")) for c in columns])
        parts.append(read_lines(spark, data_dir, table).select(F.inline(held)))
    sets = parts[0].unionByName(parts[1]).filter(F.col("value") != "").groupBy("value").agg(
        F.bit_or("bit").alias("holders")).groupBy("holders").agg(F.count(F.lit(1)).alias("n"))

    def held_by(*columns: tuple[str, str]) -> Column:
        mask = F.lit(sum(1 << bits[c] for c in columns)).cast("long")
        return F.coalesce(F.sum(F.when(F.col("holders").bitwiseAND(mask) == mask, F.col("n"))), F.lit(0))

    left, right = ([(table, c) for c in columns] for table, columns in LINE_TABLES)
    sums = sets.agg(F.array(*[F.struct(
        F.lit(a[1]).alias("admissions_column"), F.lit(b[1]).alias("survey_column"), held_by(a).alias("n_admissions"),
        held_by(b).alias("n_survey"), held_by(a, b).alias("shared")) for a in left for b in right]).alias("pairs"))
    share = lambda n: F.when(F.col(n) > 0, F.col("shared") / F.col(n))
    return sums.select(F.inline("pairs")).select(
        "admissions_column", "survey_column", "n_admissions", "n_survey",
        share("n_admissions").alias("admissions_covered"), share("n_survey").alias("survey_covered"))


# ---------------------------------------------------------------- profiles per file


def file_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The profiles kept in ``folder``, one per file and column."""
    try:
        return spark.read.schema(PROFILE).parquet(f"{folder}/profiles")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PROFILE)


def profile_new_files(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Add the profiles of landed files that have none in ``folder``; reads the lines of these only."""
    files = read_table(spark, data_dir, "landed_files").select("file_id", "kind", "campaign_year")
    new = written(files.join(file_profiles(spark, folder).select("file_id").distinct(), "file_id", "left_anti"),
                  f"{new_run_dir(spark, 'profile_new_files')}/files")
    value = null_if_missing(F.col("value"))
    number = plain_number(value)
    parts = []
    for table, columns in LINE_TABLES:
        lines = distinct_lines(read_lines(spark, data_dir, table).join(new.select("file_id"), "file_id", "left_semi"))
        parts.append(cells(lines, columns))
    profiles = parts[0].unionByName(parts[1]).groupBy("file_id", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(is_missing(F.col("value"))).alias("n_missing"),
        F.count(number).alias("n_numbers"), F.min(number).alias("min_value"), F.max(number).alias("max_value"),
        F.hll_sketch_agg(value, DISTINCT_LG_K).alias("distinct_sketch"),
        F.kll_sketch_agg_double(number, QUANTILE_K).alias("number_sketch"))
    columns = [f.split()[0] for f in PROFILE.split(", ")]
    profiles.join(new, "file_id").select(*columns).write.mode("append").parquet(f"{folder}/profiles")


def campaign_column_profiles(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """A profile of each landed column per kind of file and campaign, from the profiles of the files.

    The profiles of files are kept in ``folder``; those that are missing are added first.
    Counts and extremes are exact, distinct values and quartiles come from sketches.
    """
    folder = folder or new_run_dir(spark, "campaign_column_profiles")
    profile_new_files(spark, data_dir, folder)
    merged = file_profiles(spark, folder).groupBy("kind", "campaign_year", "column_name").agg(
        F.count(F.lit(1)).alias("n_files"), *[F.sum(c).alias(c) for c in ("n_rows", "n_missing", "n_numbers")],
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("n_distinct"),
        F.kll_merge_agg_double("number_sketch").alias("numbers"))
    quantile = lambda p: F.when(F.col("n_numbers") > 0, F.kll_sketch_get_quantile_double("numbers", F.lit(p)))
    return merged.select(
        "kind", "campaign_year", "column_name", "n_files", "n_rows", "n_missing", "n_distinct", "n_numbers", "min_value",
        "max_value", quantile(0.25).alias("q25"), quantile(0.5).alias("q50"), quantile(0.75).alias("q75"))
