"""Land raw `;`-separated CSV exports as the landed tables the jobs read.

Input: CSV files with one header record, UTF-8 (with or without a byte-order mark)
or Latin-1, fields separated by ``;``.  Quoted values may hold separators and line
breaks; ``csv_records`` reads them in parallel.
Output: the three landing tables, in the layout of the stored ones:

* ``landed_files``: one row per file, empty ones too (file_id, path, kind, campaign_year,
  declared_encoding, landed_at);
* ``file_headers``: one row per header field (file_id, col_index, header);
* the lines table: one row per record after the header (file_id, line_no, landed_at,
  n_fields, then the bound text columns taken by position).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.sources.csv_records import read_csv_records
from campuslens.sources.tables import ADMISSION_TEXT_COLUMNS, SURVEY_TEXT_COLUMNS

# Positions of the bound columns in each kind of file, in the order of the
# column lists of the landed tables.
ADMISSION_POSITIONS = (0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 11, 13, 15, 17, 18, 46, 76, 80, 86, 112)
SURVEY_POSITIONS = (0, 2, 3, 6, 7, 8, 10, 11, 13, 16, 19, 20, 21, 22)


def bound_fields(kind: str) -> list[Column]:
    """The text columns of a line of ``kind``, taken from ``fields`` by position; NULL beyond its last field."""
    admissions = kind == "admissions"
    names, positions = ((ADMISSION_TEXT_COLUMNS, ADMISSION_POSITIONS) if admissions
                        else (SURVEY_TEXT_COLUMNS, SURVEY_POSITIONS))
    return [F.get("fields", F.lit(p)).alias(n) for n, p in zip(names, positions)]


def header_fields(records: DataFrame, id_col: str = "file_id") -> DataFrame:
    """(file_id, col_index, header) from the header record of each file."""
    return records.filter(F.col("line_no") == 0).select(
        F.col(id_col).alias("file_id"), F.posexplode("fields").alias("col_index", "header"))


def land_csv_files(spark: SparkSession, paths: Sequence[str], kind: str,
                   campaign_year: int | None = None) -> dict[str, DataFrame]:
    """Landed tables for the CSV files at ``paths`` (files or globs), all of one ``kind``.

    ``kind`` is 'admissions', 'survey_master' or 'survey_licence'; admissions
    files carry their ``campaign_year``.  The lines table is keyed
    ``admission_lines`` or ``survey_lines`` accordingly.
    """
    files, records = read_csv_records(spark, paths)
    landed = files.select("file_id", "path", F.lit(kind).alias("kind"),
                          F.lit(campaign_year).cast("smallint").alias("campaign_year"),
                          F.col("encoding").alias("declared_encoding"), "landed_at")
    lines = records.filter(F.col("line_no") > 0).join(files.select("file_id", "landed_at"), "file_id").select(
        "file_id", "line_no", "landed_at", "n_fields", *bound_fields(kind))
    table = "admission_lines" if kind == "admissions" else "survey_lines"
    return {"landed_files": landed, "file_headers": header_fields(records), table: lines}


def write_landing(spark: SparkSession, sources: Sequence[tuple[Sequence[str], str, int | None]],
                  out_dir: str) -> str:
    """Land several groups of files (paths, kind, campaign year) into one data folder.

    The folder then holds ``landed_files``, ``file_headers``, ``admission_lines``
    and ``survey_lines`` as the jobs expect them.
    """
    tables: dict[str, DataFrame] = {}
    for paths, kind, year in sources:
        for name, df in land_csv_files(spark, paths, kind, year).items():
            tables[name] = df if name not in tables else tables[name].unionByName(df)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}.parquet")
    return out_dir
