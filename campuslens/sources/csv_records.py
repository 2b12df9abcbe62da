"""Records of ``;``-separated CSV files, read in parallel although values may hold line breaks.

A file is read in blocks of whole lines, by many tasks.  Whether a block begins inside a
quoted value depends on all that comes before it, so each block first tells in which state
it ends for either state it may begin in.  These few facts are chained along the file, and
every task then starts at the first true record of its block.  A record that runs over a
block's end is put together from its pieces.

Quoting, encodings and blank lines are those of ``raw_exports``, which reads files held in
a table.  One thing differs: a leading UTF-8 byte order mark is always dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslens.session import new_run_dir, written
from campuslens.sources.raw_exports import parse_records

#: Blocks whose facts are sent to all tasks; beyond that, lines are shuffled to them.
MAX_BROADCAST_BLOCKS = 500_000
#: Characters that a task parses, and records that it hands over, at a time.
PARSE_CHARS, BATCH = 2**20, 5_000

_QUOTED_FIELD = re.compile(rb'[;\r]"')
_PIECE = pa.schema([("file_id", pa.int64()), ("block", pa.int64()), ("seq", pa.int64()),
                    ("fields", pa.list_(pa.string())), ("part", pa.int64()), ("closed", pa.bool_()),
                    ("text", pa.string())])
_PIECE_DDL = "file_id long, block long, seq long, fields array<string>, part long, closed boolean, text string"


def open_after(line: bytes, inside: bool) -> bool:
    """Whether a quoted value is open at the end of a line, given whether one was at its start."""
    at = 0
    if not inside and line.startswith(b'"'):
        at, inside = 1, True
    while True:
        if inside:
            close = line.find(b'"', at)
            while close != -1 and line[close + 1:close + 2] == b'"':
                close = line.find(b'"', close + 2)
            if close == -1:
                return True
            at = close + 1
        quoted = _QUOTED_FIELD.search(line, at)
        if quoted is None:
            return False
        at, inside = quoted.end(), True


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: the end state for each start state, and whether a value open at the start ends."""
    blocks: dict[tuple[int, int], tuple[bool, bool, bool]] = {}
    for batch in batches:
        for file_id, block, line in zip(*(c.to_pylist() for c in batch.columns)):
            outside, inside, closes = blocks.get((file_id, block), (False, True, False))
            same = outside == inside
            outside = open_after(line, outside)
            blocks[file_id, block] = (outside, outside if same else open_after(line, inside),
                                      closes or b'"' in line.replace(b'""', b""))
    names = ["file_id", "block", "if_outside", "if_inside", "closes"]
    yield pa.RecordBatch.from_pylist([dict(zip(names, (*key, *ends))) for key, ends in blocks.items()], pa.schema(
        [(n, pa.int64() if n in ("file_id", "block") else pa.bool_()) for n in names]))


def _chained(blocks: list[dict]) -> list[dict]:
    """The start state of each block of a file and the block where a value open at its start began."""
    inside, owner, out = False, 0, []
    for b in sorted(blocks, key=lambda b: b["block"]):
        out.append({"block": b["block"], "inside": inside, "owner": owner if inside else b["block"]})
        stays = inside and not b["closes"]
        inside = b["if_inside"] if inside else b["if_outside"]
        owner = owner if stays else b["block"]
    return out


def _block_starts(lines: DataFrame) -> DataFrame:
    """(file_id, block, inside, owner, encoding, bytes) for every block of every file."""
    quoted = lines.filter(F.col("value").contains('"')).select(
        "file_id", "block", F.col("value").cast("binary")).mapInArrow(
        _block_ends, "file_id long, block long, if_outside boolean, if_inside boolean, closes boolean")
    blocks = lines.groupBy("file_id", "block").agg(
        F.bool_and(F.is_valid_utf8("value")).alias("valid"), F.sum(F.octet_length("value") + 1).alias("bytes"))
    facts = blocks.join(quoted, ["file_id", "block"], "left").groupBy("file_id").agg(
        F.collect_list(F.struct("block", F.coalesce("if_outside", F.lit(False)).alias("if_outside"),
                                F.coalesce("if_inside", F.lit(True)).alias("if_inside"),
                                F.coalesce("closes", F.lit(False)).alias("closes"))).alias("blocks"),
        F.when(F.bool_and("valid"), "utf-8").otherwise("latin-1").alias("encoding"), F.sum("bytes").alias("bytes"))
    start = pa.list_(pa.struct([("block", pa.int64()), ("inside", pa.bool_()), ("owner", pa.int64())]))
    chain = F.arrow_udf(lambda files: pa.array([_chained(f.as_py()) for f in files], start),
                        "array<struct<block:long,inside:boolean,owner:long>>")
    return facts.select("file_id", "encoding", "bytes", F.explode(chain("blocks")).alias("b")).select(
        "file_id", "b.*", "encoding", "bytes")


class _Block:
    """Collects the lines of one block into records and pieces of records."""

    def __init__(self, file_id: int, block: int, inside: bool, owner: int, encoding: str) -> None:
        self.key, self.owner, self.encoding = (file_id, block), owner, encoding
        self.inside = self.leading = inside
        self.complete: list[bytes] = []  # lines of whole records, not yet parsed
        self.open: list[bytes] = []  # lines of a record that has not ended
        self.seq, self.size = 0, 0

    def _piece(self, seq: int | None, block: int, closed: bool) -> dict:
        text = b"\n".join(self.open).decode(self.encoding, "replace")
        self.open = []
        return {"file_id": self.key[0], "block": block, "seq": seq, "part": self.key[1], "closed": closed, "text": text}

    def parsed(self) -> Iterator[dict]:
        text = b"\n".join(self.complete).decode(self.encoding, "replace")
        self.complete, self.size = [], 0
        for fields in parse_records(text):
            yield {"file_id": self.key[0], "block": self.key[1], "seq": self.seq, "fields": fields}
            self.seq += 1

    def add(self, line: bytes) -> Iterator[dict]:
        self.open.append(line)
        if b'"' in line:
            self.inside = open_after(line, self.inside)
        if self.inside:
            return
        if self.leading:
            self.leading = False
            yield self._piece(None, self.owner, True)
            return
        self.complete += self.open
        self.size += sum(map(len, self.open))
        self.open = []
        if self.size > PARSE_CHARS:
            yield from self.parsed()

    def end(self) -> Iterator[dict]:
        yield from self.parsed()
        if self.open:
            yield self._piece(None if self.leading else self.seq, self.owner if self.leading else self.key[1], False)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each block in order, and the pieces of those that cross its borders."""
    block, out = None, []
    for batch in batches:
        for *about, line in zip(*(c.to_pylist() for c in batch.columns)):
            if block is None or block.key != (about[0], about[1]):
                out += block.end() if block else ()
                block = _Block(*about)
            out += block.add(line)
            if len(out) >= BATCH:
                yield pa.RecordBatch.from_pylist(out, _PIECE)
                out = []
    out += block.end() if block else ()
    yield pa.RecordBatch.from_pylist(out, _PIECE)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            out += [{**row, "text": None, "seq": row["seq"] + n, "fields": fields}
                    for n, fields in enumerate(parse_records(row["text"]))]
        yield pa.RecordBatch.from_pylist(out, _PIECE)


def read_csv_records(spark: SparkSession, paths: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The files at ``paths`` (files, folders or globs), empty ones too, and their records.

    Files: (file_id, path, bytes, landed_at, encoding); ``landed_at`` is when a file was last
    changed, or for an empty one when it was read.  Records: (file_id, line_no, n_fields,
    fields), where record 0 is the header.  Files are read twice and written once, as records,
    below the shared folder.
    """
    run = new_run_dir(spark, "csv_records")
    file_id = F.abs(F.xxhash64("path")).alias("file_id")
    text = spark.read.option("lineSep", "\n").text(list(paths))
    known = spark.read.format("binaryFile").load(list(paths)).select(
        F.input_file_name().alias("path"), F.col("length").alias("bytes"), F.col("modificationTime").alias("landed_at"))
    # Scans pass over empty files; only the list of files has them.
    manifest = (spark.createDataFrame([(f,) for f in text.inputFiles()], "path string").join(known, "path", "left")
                .fillna(0, "bytes").withColumn("landed_at", F.coalesce("landed_at", F.current_timestamp())))
    lines = text.select(F.input_file_name().alias("path"), F.col("_metadata.file_block_start").alias("block"),
                        "value").select(file_id, "block", "value")
    starts = written(_block_starts(lines), f"{run}/blocks")
    facts = starts.select("file_id", "block", "inside", "owner", "encoding")
    if starts.limit(MAX_BROADCAST_BLOCKS + 1).count() <= MAX_BROADCAST_BLOCKS:
        placed = lines.join(F.broadcast(facts), ["file_id", "block"])  # keeps lines in order
    else:
        placed = (lines.withColumn("nth", F.monotonically_increasing_id()).join(facts, ["file_id", "block"])
                  .sortWithinPartitions("file_id", "block", "nth"))
    found = written(placed.select("file_id", "block", "inside", "owner", "encoding", F.col("value").cast("binary"))
                    .mapInArrow(_split, _PIECE_DDL), f"{run}/pieces")
    per_file = starts.groupBy("file_id").agg(F.first("encoding").alias("encoding"), F.first("bytes").alias("line_bytes"))
    files = written(manifest.select(file_id, "path", "bytes", "landed_at").join(per_file, "file_id", "left").withColumn(
        "encoding", F.coalesce("encoding", F.lit("utf-8"))), f"{run}/files")
    # Lines count one byte for their end; a byte order mark has three.  An open value includes the last end.
    ends = files.filter((F.col("bytes") - F.col("line_bytes")).isin(0, 3)).select("file_id", F.lit("\n").alias("end"))
    broken = (found.filter(F.col("text").isNotNull()).groupBy("file_id", "block").agg(
        F.max("seq").alias("seq"), F.array_join(F.transform(F.array_sort(F.collect_list(
            F.struct("part", "text"))), lambda p: p["text"]), "\n").alias("text"), F.bool_or("closed").alias("closed"))
        .join(ends, "file_id", "left"))
    whole = broken.select("file_id", "block", "seq", F.lit(None).cast("array<string>").alias("fields"),
                          F.lit(0).cast("long").alias("part"), "closed", F.when(F.col("closed"), F.col("text")).otherwise(
                              F.concat("text", F.coalesce("end", F.lit("")))).alias("text"))
    records = found.filter(F.col("fields").isNotNull()).unionByName(
        written(whole.mapInArrow(_joined, _PIECE_DDL), f"{run}/joined"))
    sizes = records.groupBy("file_id", "block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_id", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = records.join(offsets, ["file_id", "block"]).select(
        "file_id", (F.col("offset") + F.col("seq")).alias("line_no"), F.size("fields").alias("n_fields"), "fields")
    return files.drop("line_bytes"), numbered
