"""Web pages as archives: one record per page, repeated payloads stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.llm.warc import read_warc, write_warc
from campuslens.session import new_run_dir
from campuslens.sources.tables import read_table

PAGE = "urn:page:"


def page_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Archive records for ``pages`` (page_id, url, html).

    Of pages with equal html of at least ``min_bytes`` bytes, the one with the largest
    id is a response and the others revisit it; NULL html is empty.  Rows that repeat
    an id and its html are alike.  A page without an id gets a random record id and
    is a response where no equal page has an id.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    repeated = rows.filter(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(
        F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    first = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    name = lambda i: F.concat(F.lit(PAGE), i.cast("string"))
    return rows.join(repeated, "digest", "left").select(
        F.coalesce(name(F.col("page_id")), F.concat(F.lit("urn:uuid:"), F.uuid())).alias("record_id"),
        F.when(first.isNull(), "response").otherwise("revisit").alias("type"), F.col("url").alias("target_uri"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        name(first).alias("refers_to"), "payload")


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives below the shared folder and list the records read back."""
    path = new_run_dir(spark, "page_archive")
    write_warc(page_records(read_table(spark, data_dir, "pages")), path)
    page = lambda c: F.regexp_extract(c, f"^{PAGE}(-?[0-9]+)$", 1).try_cast("long")
    return read_warc(spark, path).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), page(F.col("refers_to")).alias("refers_to"), "target_uri")
