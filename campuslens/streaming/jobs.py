"""Streaming staging, counters and first-seen detection over a landing folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from campuslens.operators import staging as st
from campuslens.operators.validation import validate_admissions
from campuslens.session import configured
from campuslens.sources import read_table

LINE_KEY = ("file_id", "line_no")
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def landing_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                   max_files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir))


def new_lines(spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int,
              columns: Sequence[str] = ("*",)) -> DataFrame:
    """The landed lines without copies, however late these come: their keys are kept as state.

    Every line is shuffled to the state of its key, so only the ``columns`` in use should come along.
    """
    lines = landing_stream(spark, landing_dir, schema, max_files_per_trigger)
    return lines.select(*columns).dropDuplicates(list(LINE_KEY))


def run_stream(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint_dir: str,
               available_now: bool, output_mode: str = "append") -> StreamingQuery | None:
    """Start the stream; None once it has read all that has landed, else the running query.

    State is kept in RocksDB, on disk and with changes only in each checkpoint, so a batch
    costs what its own lines cost.
    """
    writer = df.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with configured(df.sparkSession, STATE_STORE | st.OUTCOME_WRITERS):
        query = writer.start()  # takes the settings over
    if not available_now:
        return query
    query.awaitTermination()
    return None


def batch_writer(out_dir: str, partition_by: str | None = None) -> Callable[[DataFrame, int], None]:
    """Writes each batch into a folder of its own, which a replay of the batch replaces."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        w = batch.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(f"{out_dir}/batch_id={batch_id}")
    return sink


def schema_of(spark: SparkSession, landing_dir: str, schema: StructType | None) -> StructType:
    return schema if schema is not None else spark.read.parquet(landing_dir).schema


def stream_stage_admission_lines(spark: SparkSession, landing_dir: str, data_dir: str,
                                 out_dir: str, checkpoint_dir: str, schema: StructType | None = None,
                                 max_files_per_trigger: int = 1,
                                 available_now: bool = True) -> DataFrame | StreamingQuery:
    """Stage admission lines as they land; return the staging written so far.

    Staged rows go to ``<out_dir>/staged/batch_id=<n>/outcome=staged`` and lines
    failing the code or width check to ``outcome=quarantined``.
    """
    files = read_table(spark, data_dir, "landed_files")
    headers = read_table(spark, data_dir, "file_headers")
    schema = schema_of(spark, landing_dir, schema)
    lines = new_lines(spark, landing_dir, schema, max_files_per_trigger, st.ADMISSION_LINE_COLUMNS)
    classified = st.classify_admission_lines(lines, files, headers, dedupe=False).withColumn(
        "outcome", F.when(F.size("failed") == 0, "staged").otherwise("quarantined"))
    if query := run_stream(classified, batch_writer(f"{out_dir}/staged", "outcome"), checkpoint_dir,
                     available_now):
        return query
    written = spark.read.parquet(f"{out_dir}/staged")
    return st.staged_admissions(written.filter(F.col("outcome") == "staged"))


def stream_stage_survey_lines(spark: SparkSession, landing_dir: str, data_dir: str, out_dir: str,
                              checkpoint_dir: str, schema: StructType | None = None,
                              max_files_per_trigger: int = 1,
                              available_now: bool = True) -> DataFrame | StreamingQuery:
    """Stage survey lines as they land (18-month horizon); return the staging written so far."""
    files = read_table(spark, data_dir, "landed_files")
    headers = read_table(spark, data_dir, "file_headers")
    schema = schema_of(spark, landing_dir, schema)
    lines = new_lines(spark, landing_dir, schema, max_files_per_trigger)
    typed = st.typed_survey_lines(lines, files, headers, dedupe=False)
    staged = typed.filter(F.col("in_horizon")).select(*st.STAGED_SURVEY_COLUMNS)
    if query := run_stream(staged, batch_writer(f"{out_dir}/staged"), checkpoint_dir, available_now):
        return query
    return spark.read.parquet(f"{out_dir}/staged").select(*st.STAGED_SURVEY_COLUMNS)


def stream_load_counters(spark: SparkSession, landing_dir: str, data_dir: str, out_dir: str,
                         checkpoint_dir: str, schema: StructType | None = None,
                         max_files_per_trigger: int = 1,
                         available_now: bool = True) -> DataFrame | StreamingQuery:
    """Accepted and rejected staged lines per admissions file, kept current while lines land."""
    files = read_table(spark, data_dir, "landed_files")
    headers = read_table(spark, data_dir, "file_headers")
    schema = schema_of(spark, landing_dir, schema)
    # No check reads the long texts, so they stay behind.
    lines = new_lines(spark, landing_dir, schema, max_files_per_trigger,
                      [c for c in st.ADMISSION_LINE_COLUMNS if c not in st.ADMISSION_TEXT_FIELDS]).withColumns(
        {c: F.lit(None).cast("string") for c in st.ADMISSION_TEXT_FIELDS})
    staged = st.staged_admissions(st.classify_admission_lines(lines, files, headers, dedupe=False))
    checked = validate_admissions(staged).select(*LINE_KEY, "accepted")
    if query := run_stream(checked, batch_writer(f"{out_dir}/lines"), checkpoint_dir, available_now):
        return query
    totals = spark.read.parquet(f"{out_dir}/lines").groupBy("file_id").agg(
        F.count_if("accepted").alias("ok"), F.count_if(~F.col("accepted")).alias("ko"))
    return totals.join(files.select("file_id", "path", F.col("campaign_year").cast("smallint")),
                       "file_id").select("file_id", "path", "campaign_year", "ok", "ko")


def stream_landing_volume(spark: SparkSession, admissions_dir: str, surveys_dir: str, out_dir: str,
                          checkpoint_dir: str, admissions_schema: StructType | None = None,
                          surveys_schema: StructType | None = None, max_files_per_trigger: int = 1,
                          available_now: bool = True) -> DataFrame | StreamingQuery:
    """Landed lines and files per source and UTC day, repeated deliveries included."""
    parts = []
    for source, folder, schema in (("admissions", admissions_dir, admissions_schema),
                                   ("surveys", surveys_dir, surveys_schema)):
        stream = landing_stream(spark, folder, schema_of(spark, folder, schema),
                                 max_files_per_trigger)
        parts.append(stream.select(F.lit(source).alias("source"), "file_id", "landed_at"))
    day = F.date_from_unix_date(
        F.call_function("div", F.unix_micros("landed_at"), F.lit(86400 * 1000000)).cast("int"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("source", day.alias("day"), "file_id").agg(F.count(F.lit(1)).alias("lines"))
         .write.mode("overwrite").parquet(f"{out_dir}/partials/batch_id={batch_id}"))

    if query := run_stream(parts[0].unionByName(parts[1]), sink, checkpoint_dir, available_now):
        return query
    per_file = (spark.read.parquet(f"{out_dir}/partials")
                .groupBy("source", "day", "file_id").agg(F.sum("lines").alias("lines")))
    return per_file.groupBy("source", "day").agg(F.sum("lines").alias("lines"),
                                                 F.count(F.lit(1)).alias("files"))


def stream_first_seen_institutions(spark: SparkSession, landing_dir: str, data_dir: str,
                                   out_dir: str, checkpoint_dir: str,
                                   schema: StructType | None = None,
                                   max_files_per_trigger: int = 1,
                                   available_now: bool = True) -> DataFrame | StreamingQuery:
    """Institution codes with the staged line where each first appeared, and whether it is stored.

    A code is written when it first appears, and again only if a line that arrives
    late turns out to have landed earlier; reading takes the earliest.
    """
    files = read_table(spark, data_dir, "landed_files")
    headers = read_table(spark, data_dir, "file_headers")
    schema = schema_of(spark, landing_dir, schema)
    lines = landing_stream(spark, landing_dir, schema, max_files_per_trigger)
    # The current time is one and the same within a batch: it tells which codes have their line from this batch.
    staged = (st.classify_admission_lines(lines, files, headers, dedupe=False).filter(F.size("failed") == 0)
              .select("uai", F.unix_micros("landed_at").alias("landed_us"), "file_id", "line_no",
                      F.current_timestamp().alias("taken_in")))
    seen = (staged.groupBy("uai").agg(F.min(F.struct("landed_us", "file_id", "line_no", "taken_in")).alias("first"))
            .filter(F.col("first.taken_in") == F.current_timestamp())
            .select("uai", "first.landed_us", "first.file_id", "first.line_no"))
    if query := run_stream(seen, batch_writer(f"{out_dir}/codes"), checkpoint_dir, available_now, "update"):
        return query
    first = (spark.read.parquet(f"{out_dir}/codes").groupBy("uai")
             .agg(F.min(F.struct("landed_us", "file_id", "line_no")).alias("first")))
    stored = read_table(spark, data_dir, "institutions").select("uai").distinct().withColumn(
        "is_stored", F.lit(True))
    return (first.join(stored, "uai", "left").select(
        "uai", F.timestamp_micros("first.landed_us").alias("first_landed_at"),
        F.col("first.file_id").alias("first_file_id"), F.col("first.line_no").alias("first_line_no"),
        F.coalesce("is_stored", F.lit(False)).alias("is_stored")))
