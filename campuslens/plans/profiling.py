"""Profiling of landed files: shapes and types, missing values, numeric summaries,
header audits, rename hints, join-key candidates and previews.

Per-file column statistics unpivot each line into (column, value) cells inside
the task and aggregate them per (file, column) at once, so the partial
aggregation folds the cells before anything is shuffled, and each statistic is
a single expression.  The numeric summary unpivots only the columns typed as
numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslens.functions.text import INTEGER_RE, is_missing, null_if_missing, plain_number, strip
from campuslens.operators.quantiles import exact_quantiles
from campuslens.operators.staging import distinct_lines, file_side
from campuslens.session import new_run_dir, written
from campuslens.sources import ADMISSION_TEXT_COLUMNS, SURVEY_TEXT_COLUMNS, read_lines, read_table

LINE_TABLES = (("admission_lines", ADMISSION_TEXT_COLUMNS), ("survey_lines", SURVEY_TEXT_COLUMNS))

# Column names a profiler expects in each kind of file, in header order.
ADMISSION_EXPECTED = (
    "session", "cod_etab", "nom_etablissement", "dep_lib", "region_etab", "academie_etab",
    "fili_agr", "lib_formation", "capa", "nb_voeux_total", "nb_admis_total", "pct_admis_femmes",
    "pct_admis_boursiers", "pct_admis_mention_tb", "taux_acces_ens",
)
SURVEY_EXPECTED = (
    "annee", "diplome", "domaine", "discipline", "situation", "nombre_de_reponses",
    "taux_insertion", "emplois_cadre", "emplois_stables", "emplois_temps_plein",
    "salaire_net_median",
)
ADMISSION_JOIN_KEYWORDS = ("fili", "domaine", "lib_for")
SURVEY_JOIN_KEYWORDS = ("domaine", "diplome", "disc")


def _distinct_lines(spark: SparkSession, data_dir: str, table: str,
                    lines: dict[str, DataFrame] | None = None) -> DataFrame:
    """Distinct lines of landed files; taken from ``lines`` when the caller has them already."""
    if lines is not None:
        return lines[table]
    files = read_table(spark, data_dir, "landed_files").select("file_id")
    return distinct_lines(read_lines(spark, data_dir, table)).join(files, "file_id", "left_semi")


def cells(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (line, bound column): file_id, line_no, column_name, value.

    The unpivot happens inside each task and is folded by the partial
    aggregation that follows, so only per-(file, column) partial results are
    shuffled; each statistic is then one expression instead of one per column.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in columns])
    return lines.select("file_id", "line_no", F.explode(cells).alias("x")).select(
        "file_id", "line_no", "x.column_name", "x.value")


def _all_cells(spark: SparkSession, data_dir: str,
               lines_by_table: dict[str, DataFrame] | None) -> DataFrame:
    parts = [cells(_distinct_lines(spark, data_dir, table, lines_by_table), cols)
             for table, cols in LINE_TABLES]
    return parts[0].unionByName(parts[1])


def _type_stats(spark: SparkSession, data_dir: str,
                lines_by_table: dict[str, DataFrame] | None = None) -> DataFrame:
    v = null_if_missing(F.col("value"))
    t = strip(v)
    integral = t.rlike(INTEGER_RE) & t.try_cast("bigint").isNotNull()
    return _all_cells(spark, data_dir, lines_by_table).groupBy("file_id", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(v).alias("present"),
        F.count_if(F.coalesce(integral, F.lit(False))).alias("integer"),
        F.count(plain_number(v)).alias("number"))


def infer_column_types(spark: SparkSession, data_dir: str,
                       lines: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per landed file and bound column: line count and the type the column reads as."""
    s = _type_stats(spark, data_dir, lines)
    inferred = (F.when(F.col("present") == 0, "empty")
                .when(F.col("integer") == F.col("n_rows"), "bigint")
                .when(F.col("number") == F.col("present"), "double")
                .otherwise("string"))
    return s.select("file_id", "column_name", "n_rows", inferred.alias("inferred_type"))


def _half_even_pct(n_missing: F.Column, n_rows: F.Column) -> F.Column:
    """100 * n_missing / n_rows rounded to 1 place, half to even, from exact integers."""
    num = n_missing.cast("decimal(38,0)") * 1000
    den = n_rows.cast("decimal(38,0)")
    q = F.call_function("div", num, den)
    r = num - q * den
    up = F.when(r * 2 > den, 1).when((r * 2 == den) & (q % 2 == 1), 1).otherwise(0)
    return ((q + up).cast("double") / 10.0)


def missing_value_profile(spark: SparkSession, data_dir: str,
                          lines_by_table: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per landed file and bound column: missing count and share, and the first present value.

    The numbers of the first lines are found before their values: sums that carry texts
    would have every cell sorted.
    """
    miss = is_missing(F.col("value"))
    found = written(_all_cells(spark, data_dir, lines_by_table).groupBy("file_id", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(miss).alias("n_missing"),
        F.min(F.when(~miss, F.col("line_no"))).alias("line_no")), f"{new_run_dir(spark, 'missing_values')}/counts")
    files = read_table(spark, data_dir, "landed_files")
    key = ["file_id", "line_no"]
    firsts = [cells(lines.join(file_side(found.select(*key).distinct(), files), key, "left_semi"), cols)
              for table, cols in LINE_TABLES
              for lines in [lines_by_table[table] if lines_by_table else read_table(spark, data_dir, table)]]
    first = (firsts[0].unionByName(firsts[1]).filter(~miss).join(found, [*key, "column_name"], "left_semi")
             .groupBy("file_id", "column_name").agg(F.min("value").alias("first")))
    s = found.join(first, ["file_id", "column_name"], "left")
    return s.select("file_id", "column_name", "n_missing",
                    _half_even_pct(F.col("n_missing"), F.col("n_rows")).alias("pct_missing"),
                    F.coalesce(F.col("first"), F.lit("N/A")).alias("first_example"))


def numeric_summary(spark: SparkSession, data_dir: str,
                    lines_by_table: dict[str, DataFrame] | None = None,
                    types: DataFrame | None = None) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of each numeric column of each file.

    Only the bound columns typed as numbers in at least one file are unpivoted
    (there are at most 34 such names), and a semi-join on the (file, column)
    types keeps each file's own numeric columns; that table grows with the number
    of files, so adaptive execution chooses its join from its measured size.
    """
    types = (types if types is not None else infer_column_types(spark, data_dir, lines_by_table)) \
        .filter(F.col("inferred_type").isin("bigint", "double")).select("file_id", "column_name")
    numeric = {r.column_name for r in types.select("column_name").distinct().collect()}
    parts = []
    for table, cols in LINE_TABLES:
        chosen = [c for c in cols if c in numeric]
        if not chosen:
            continue
        lines = _distinct_lines(spark, data_dir, table, lines_by_table)
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                   plain_number(null_if_missing(F.col(c))).alias("v"))
                          for c in chosen])
        parts.append(lines.select("file_id", F.explode(cells).alias("x"))
                     .select("file_id", "x.column_name", "x.v"))
    if not parts:
        return spark.createDataFrame([], "file_id bigint, column_name string, count bigint, "
                                         "mean double, std double, min double, q25 double, "
                                         "q50 double, q75 double, max double")
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    values = (values.filter(F.col("v").isNotNull())
              .join(types, ["file_id", "column_name"], "left_semi"))
    summary = exact_quantiles(values, ["file_id", "column_name"], "v", (0.25, 0.5, 0.75), spread=True)
    return summary.select("file_id", "column_name", F.col("n").alias("count"), "mean", "std", "min",
                          F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max")


def _expected(spark: SparkSession, admissions: Sequence[str], surveys: Sequence[str]) -> DataFrame:
    rows = [("admissions", n) for n in admissions]
    rows += [(k, n) for k in ("survey_master", "survey_licence") for n in surveys]
    return spark.createDataFrame(rows, "kind string, expected_name string")


def header_audit(spark: SparkSession, data_dir: str, admissions: Sequence[str] = ADMISSION_EXPECTED,
                 surveys: Sequence[str] = SURVEY_EXPECTED) -> DataFrame:
    """Per file with a header and per expected name of its kind: whether the header has it."""
    headers = read_table(spark, data_dir, "file_headers")
    files = (read_table(spark, data_dir, "landed_files").select("file_id", "kind")
             .join(headers.select("file_id").distinct(), "file_id"))
    wanted = files.join(F.broadcast(_expected(spark, admissions, surveys)), "kind")
    present = headers.select("file_id", F.col("header").alias("expected_name")).distinct() \
        .withColumn("found", F.lit(True))
    return (wanted.join(present, ["file_id", "expected_name"], "left")
            .select("file_id", "expected_name", F.coalesce("found", F.lit(False)).alias("found")))


def rename_suggestions(spark: SparkSession, data_dir: str,
                       admissions: Sequence[str] = ADMISSION_EXPECTED,
                       surveys: Sequence[str] = SURVEY_EXPECTED) -> DataFrame:
    """Headers that look like renamed versions of each missing expected column.

    A candidate contains the missing name's first four characters, ignoring case.
    The pairs compared are the missing names and headers of one file, so their
    number is bounded by the file's header width.
    """
    missing = header_audit(spark, data_dir, admissions, surveys).filter(~F.col("found"))
    headers = read_table(spark, data_dir, "file_headers").select(
        "file_id", "col_index", F.col("header").alias("candidate"))
    return (missing.join(headers, "file_id")
            .filter(F.lower("candidate").contains(F.lower(F.substring("expected_name", 1, 4))))
            .select("file_id", "expected_name", "col_index", "candidate"))


def default_join_files(spark: SparkSession, data_dir: str) -> tuple[int | None, int | None]:
    """The latest campaign's first admissions file and the first readable master survey file."""
    files = read_table(spark, data_dir, "landed_files")
    widths = read_table(spark, data_dir, "file_headers").groupBy("file_id").count()
    a = (files.filter(F.col("kind") == "admissions")
         .orderBy(F.col("campaign_year").desc_nulls_last(), "path", "file_id").select("file_id").first())
    b = (files.filter(F.col("kind") == "survey_master").join(widths, "file_id")
         .filter(F.col("count") > 2).orderBy("path", "file_id").select("file_id").first())
    return (a.file_id if a else None, b.file_id if b else None)


def join_key_discovery(spark: SparkSession, data_dir: str, admissions_file: int | None = None,
                       survey_file: int | None = None) -> DataFrame:
    """Columns that could join an admissions file with a survey file."""
    if admissions_file is None or survey_file is None:
        da, db = default_join_files(spark, data_dir)
        admissions_file = da if admissions_file is None else admissions_file
        survey_file = db if survey_file is None else survey_file
    headers = read_table(spark, data_dir, "file_headers")
    a = headers.filter(F.col("file_id") == F.lit(admissions_file)).select("header")
    b = headers.filter(F.col("file_id") == F.lit(survey_file)).select("header")

    def keyword(df: DataFrame, words: Sequence[str]) -> F.Column:
        low = F.lower("header")
        cond = None
        for w in words:
            cond = low.contains(w) if cond is None else (cond | low.contains(w))
        return cond

    shared = (a.select(F.lower("header").alias("header")).distinct()
              .join(b.select(F.lower("header").alias("header")).distinct(), "header", "left_semi")
              .select(F.lit("shared").alias("side"), "header"))
    left = a.filter(keyword(a, ADMISSION_JOIN_KEYWORDS)).distinct().select(
        F.lit("admissions").alias("side"), "header")
    right = b.filter(keyword(b, SURVEY_JOIN_KEYWORDS)).distinct().select(
        F.lit("survey").alias("side"), "header")
    return shared.unionByName(left).unionByName(right)


def file_preview(spark: SparkSession, data_dir: str, n: int = 3,
                 lines_by_table: dict[str, DataFrame] | None = None) -> DataFrame:
    """The first ``n`` distinct lines of every landed file, with their bound fields."""
    parts = []
    files = read_table(spark, data_dir, "landed_files").select("file_id")
    w = Window.partitionBy("file_id").orderBy("line_no")
    for table, cols in LINE_TABLES:
        lines = lines_by_table[table] if lines_by_table else read_table(spark, data_dir, table)
        # The lowest line numbers are found without the texts: n for each file, or fewer.
        lowest = (lines.select("file_id", "line_no").withColumn("_r", F.dense_rank().over(w))
                  .filter(F.col("_r") <= n).select(F.col("file_id").alias("_file"), F.col("line_no").alias("_line"))
                  .distinct())
        wanted = (F.col("file_id") == F.col("_file")) & F.col("line_no").eqNullSafe(F.col("_line"))
        lines = (lines.join(F.broadcast(lowest), wanted, "left_semi")
                 .distinct().join(files, "file_id", "left_semi"))
        parts.append(lines.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
                     .select("file_id", "line_no", F.array(*[F.col(c) for c in cols]).alias("fields")))
    return parts[0].unionByName(parts[1])


def profile_landed_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every profile over all landed files, write each report, and list them.

    The distinct lines of each table are written once and every profile reads
    them from there; the numeric summary reuses the written column types.
    """
    out_dir = out_dir or new_run_dir(spark, "profile_landed_files")
    lines = {}
    for table, _ in LINE_TABLES:
        path = f"{out_dir}/distinct_{table}"
        _distinct_lines(spark, data_dir, table).write.mode("errorifexists").parquet(path)
        lines[table] = spark.read.parquet(path)

    def report(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    types = report("column_types", infer_column_types(spark, data_dir, lines))
    audit = report("header_audit", header_audit(spark, data_dir))
    reports = {
        "column_types": types,
        "missing_values": report("missing_values", missing_value_profile(spark, data_dir, lines)),
        "numeric_summary": report("numeric_summary", numeric_summary(spark, data_dir, lines, types)),
        "header_audit": audit,
        "rename_suggestions": report("rename_suggestions", rename_suggestions(spark, data_dir)),
        "join_keys": report("join_keys", join_key_discovery(spark, data_dir)),
        "preview": report("preview", file_preview(spark, data_dir, lines_by_table=lines)),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("report"), "rows", F.lit(f"{out_dir}/{name}").alias("path"))
             for name, df in reports.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
