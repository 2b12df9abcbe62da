"""Downloaded export files as records.

The files are ``;``-separated CSV of unknown encoding.  Quoted values may hold
separators and line breaks, so a file is read as a whole; files are spread over tasks.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.session import new_run_dir, written
from campuslens.sources.tables import read_table

#: Records that a task hands over at a time.
BATCH = 5_000
_FIELDS = pa.schema([("export_id", pa.int64()), ("line_no", pa.int64()), ("n_fields", pa.int32()),
                     ("fields", pa.list_(pa.string()))])


def file_encoding(content: Column) -> Column:
    """'utf-8' if all bytes together are valid UTF-8, else 'latin-1'."""
    valid = F.is_valid_utf8(F.coalesce(content, F.lit(b"")).cast("string"))
    return F.when(valid, "utf-8").otherwise("latin-1")


def parse_records(text: str) -> Iterator[list[str]]:
    """The records of a file.  Blank lines are no records; a quoted blank is one."""
    csv.field_size_limit(2**31 - 1)
    began = [""]

    def lines() -> Iterator[str]:
        for line in io.StringIO(text, newline=""):
            began.append(line)
            yield line

    for fields in csv.reader(lines(), delimiter=";"):
        first = began[1]
        began[:] = [""]
        if fields and (len(fields) > 1 or fields[0].strip(" \t") or first.startswith('"')):
            yield fields


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            codec = "utf-8-sig" if file["encoding"] == "utf-8" else "latin-1"
            text = (file["content"] or b"").decode(codec)
            rows = []
            for n, fields in enumerate(parse_records(text)):
                rows.append({"export_id": file["export_id"], "line_no": n, "n_fields": len(fields), "fields": fields})
                if len(rows) == BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _FIELDS)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, _FIELDS)


def land_exports(exports: DataFrame, run: str) -> DataFrame:
    """The records of ``exports`` (export_id, path, content); writes three tables below ``run``.

    ``files`` lists every file with its encoding, empty ones too; ``headers`` has one row per
    header field; ``records`` holds what is returned, line 0 being the header.
    """
    exports = exports.withColumn("encoding", file_encoding(F.col("content")))
    written(exports.select("export_id", "path", "encoding", F.octet_length("content").alias("bytes")), f"{run}/files")
    tasks = exports.sparkSession.sparkContext.defaultParallelism
    spread = exports.select("export_id", "encoding", "content").repartition(4 * tasks, "export_id")
    records = written(spread.mapInArrow(_records, "export_id long, line_no long, n_fields int, fields array<string>"),
                      f"{run}/records")
    written(records.filter(F.col("line_no") == 0).select(
        "export_id", F.posexplode("fields").alias("col_index", "header")), f"{run}/headers")
    return records


def land_raw_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The records (export_id, line_no, n_fields, fields) of all downloaded files, written as ``land_exports`` says."""
    return land_exports(read_table(spark, data_dir, "raw_exports"), new_run_dir(spark, "land_raw_exports", out_dir))
