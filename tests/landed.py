"""Landed tables built row by row."""

from __future__ import annotations

from pyspark.sql import SparkSession

from campuslens.sources import ADMISSION_TEXT_COLUMNS, SURVEY_TEXT_COLUMNS


def write_landed(spark: SparkSession, folder: str, lines: list[dict]) -> str:
    """Write one admissions file, number 1, of ``lines``; fields that a line does not name are NULL."""
    line = {"file_id": "long", "line_no": "long", "landed_at": "timestamp", "n_fields": "int"}
    schema = lambda texts: ", ".join(f"{c} {t}" for c, t in (line | dict.fromkeys(texts, "string")).items())
    rows = [tuple(({"file_id": 1, "n_fields": 1} | given).get(c) for c in (*line, *ADMISSION_TEXT_COLUMNS))
            for given in lines]
    tables = {
        "admission_lines": (rows, schema(ADMISSION_TEXT_COLUMNS)),
        "survey_lines": ([], schema(SURVEY_TEXT_COLUMNS)),
        "landed_files": ([(1, "a.csv", "admissions", 2023)],
                         "file_id long, path string, kind string, campaign_year int"),
        "file_headers": ([(1, 0, "session")], "file_id long, col_index int, header string"),
    }
    for name, (data, columns) in tables.items():
        spark.createDataFrame(data, columns).write.parquet(f"{folder}/{name}.parquet")
    return folder
