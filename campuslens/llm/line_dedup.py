"""Removal of lines that many documents share.

Lines are compared by a 128-bit hash of their key (the line without ASCII white
space at both ends, A-Z lower-cased).  The hashes of long enough keys are
range-partitioned and sorted by hash, document and position, so each task streams
over whole runs of equal lines and keeps one row per run; a line that a large part
of the corpus shares spans several tasks, each of which adds one partial row.
What comes back to a document is a bitmap of its kept lines, compressed as run
lengths, never text.  The whole path consists of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.llm.texts import ASCII_SPACE, lower_ascii
from campuslens.session import new_run_dir, written
from campuslens.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCUMENTS = 3
#: Tasks that look up one line.
SALTS = 16


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _runs(dropped: Column, n_lines: Column) -> Column:
    """Run lengths of kept and dropped lines in turn, the first one kept (0 if none is)."""
    gaps = F.transform(dropped, lambda p, i: F.concat(
        F.repeat(F.lit("1"), (p - F.when(i > 0, F.get(dropped, i - 1)).otherwise(-1) - 1)
                 .cast("int")), F.lit("0")))
    tail = F.repeat(F.lit("1"), (n_lines - 1 - F.coalesce(
        F.get(dropped, F.size(dropped) - 1), F.lit(-1))).cast("int"))
    bits = F.concat(F.array_join(gaps, ""), tail)
    runs = F.transform(F.regexp_extract_all(bits, F.lit("(0+|1+)"), F.lit(1)), F.length)
    return F.when(bits.startswith("0"), F.concat(F.array(F.lit(0)), runs)).otherwise(runs)


def kept_lines(text: Column, runs: Column) -> Column:
    """The lines of ``text`` that the bitmap ``runs`` keeps, joined by line feeds."""
    keeps = F.flatten(F.transform(runs, lambda n, i: F.array_repeat(i % 2 == 0, n)))
    marked = F.arrays_zip(_lines(text).alias("line"), keeps.alias("kept"))
    return F.array_join(F.transform(F.filter(marked, lambda m: m["kept"]), lambda m: m["line"]), "\n")


def _n_lines(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1


def shared_line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(id, text_hash, dropped): the sorted positions of lines to drop from each document.

    A key of at least ``min_chars`` characters found in at least ``min_documents``
    documents loses its lines everywhere but in the largest id that holds it.
    Documents that lose nothing have no row.  Rows with one id are one document;
    ``text_hash`` tells their texts apart.  Rows without an id neither count nor
    lose lines.

    Texts are split once; the hashes of their lines are written, since choosing the
    ranges, counting documents and looking up what is shared all read them.
    """
    run = new_run_dir(docs.sparkSession, "line_dedup")
    # Split first: a text that is still needed beside its lines would be copied to each of them.
    split = docs.filter(F.col(id_col).isNotNull() & (F.length(text_col) >= min_chars)).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), _lines(F.col(text_col)).alias("lines"))
    lines = split.select("id", "text_hash", F.posexplode("lines").alias("pos", "line"))
    keyed = lines.select("id", "text_hash", "pos", lower_ascii(
        F.btrim("line", F.lit(ASCII_SPACE))).alias("key")).filter(F.length("key") >= min_chars)
    hashed = written(keyed.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                                  "id", "text_hash", "pos"), f"{run}/lines")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = hashed.repartitionByRange(n, "h1", "h2", "id", "text_hash").sortWithinPartitions(
        "h1", "h2", "id", "text_hash", "pos")
    # Texts under one id share a range of documents: count ids, not rows.
    per_document = ordered.groupBy("h1", "h2", "id").agg(F.lit(1).alias("one"))
    shared = per_document.groupBy("h1", "h2").agg(
        F.count("one").alias("documents"), F.max("id").alias("stays")).filter(
        F.col("documents") >= min_documents).drop("documents")
    # A line that fills much of the corpus is looked up in several tasks.
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    return (hashed.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
            .join(shared.withColumn("salt", salts), ["h1", "h2", "salt"]).filter(F.col("id") != F.col("stays"))
            .groupBy("id", "text_hash").agg(F.array_sort(F.collect_list("pos")).alias("dropped")))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every row of ``docs`` with ``n_lines``, ``n_dropped``, ``keep_runs`` and ``kept_text``.

    ``keep_runs`` is the bitmap of kept lines as run lengths, kept and dropped in
    turn.  A NULL or empty text is one empty line, which stays.  Columns of
    ``docs`` with the names of the new ones are replaced; all others stay, whatever
    their names.
    """
    new = ("n_lines", "n_dropped", "keep_runs", "kept_text")
    dropped = shared_line_bitmaps(docs, id_col, text_col, min_chars, min_documents)
    rest = docs.drop(*new)
    rows = rest.select(F.struct(*[rest[c] for c in rest.columns]).alias("row"), F.col(id_col).alias("id"),
                       F.xxhash64(text_col).alias("text_hash"))
    text = F.col("row")[text_col]
    described = rows.join(dropped, ["id", "text_hash"], "left").select(
        "row", "dropped", _n_lines(text).alias("n_lines"))
    runs = F.when(F.col("dropped").isNull(), F.array("n_lines")).otherwise(_runs(F.col("dropped"), F.col("n_lines")))
    kept = F.when(F.col("dropped").isNull(), F.coalesce(text, F.lit(""))).otherwise(
        kept_lines(text, F.col("keep_runs")))
    return described.withColumn("keep_runs", runs).select(
        "row.*", F.col("n_lines").cast("long"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        "keep_runs", kept.alias("kept_text"))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines in, lines dropped and a digest of the text left, for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"), "keep_runs")
