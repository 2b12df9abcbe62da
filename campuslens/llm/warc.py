"""A Spark data source for web archives (WARC files), reading and writing.

    spark.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)
    spark.read.format("warc").load(path).filter("type = 'response'")

Every record is a gzip member of its own whose extra field ``sl`` states its length.
A reader unpacks the headers first, applies the filters that Spark hands down (on
type, ids, address and digest) and goes on to the next member without unpacking the
payload of a record that they exclude.  Files from elsewhere, without that field or
not compressed, are read too.

Paths are URIs that pyarrow can open on every machine: file:, hdfs:, s3: and so on.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)

SCHEMA = ("record_id string, type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
#: Columns that can be told from the headers, and the header of each.
HEADERS = {"record_id": "warc-record-id", "type": "warc-type", "target_uri": "warc-target-uri",
           "date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
MANIFEST = "_files.json"
#: A task starts another file beyond this size; a reading task takes small files together up to it.
FILE_BYTES = 64 * 2**20
BATCH_BYTES = 8 * 2**20
_FIRST = 4096


def payload_digest(payload: bytes) -> str:
    """The bare base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(row: dict) -> bytes:
    """A response or revisit record as a gzip member.  A revisit has the headers of its payload alone."""
    clean = lambda value: value.replace("\r", "%0D").replace("\n", "%0A")
    payload = row["payload"] or b""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload))
    block = http if row["type"] == "revisit" else http + payload
    head = {"WARC-Type": row["type"], "WARC-Record-ID": f"<{clean(row['record_id'])}>", "WARC-Date": row["date"],
            "WARC-Target-URI": row["target_uri"] and clean(row["target_uri"]),
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            "WARC-Refers-To": row["refers_to"] and f"<{clean(row['refers_to'])}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            if row["type"] == "revisit" else None,
            "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    record = b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    size = 24 + len(body) + 8
    start = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size, len(record) % 2**32)
    return start + body + struct.pack("<II", zlib.crc32(record), len(record) % 2**32)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


def _member(file: io.BufferedReader) -> tuple[bytes, Callable[[], bytes]]:
    """The start of a gzip member and a function that unpacks all of it; the file moves past it."""
    at = file.tell()
    start = file.read(24)
    unpack = zlib.decompressobj(31)
    if start[3] & 4 and start[12:14] == b"sl":
        data = start + file.read(struct.unpack("<I", start[16:20])[0] - 24)
        first = unpack.decompress(data, _FIRST)
        return first, cache(lambda: first + unpack.decompress(unpack.unconsumed_tail) + unpack.flush())
    whole = [unpack.decompress(start)]
    used = len(start)
    while not unpack.eof and (data := file.read(2**16)):
        whole.append(unpack.decompress(data))
        used += len(data)
    file.seek(at + used - len(unpack.unused_data))
    record = b"".join(whole)
    return record, lambda: record


def _plain(file: io.BufferedReader) -> tuple[bytes, Callable[[], bytes]]:
    """The headers of an uncompressed record and a function that reads all of it."""
    lines = []
    while (line := file.readline()) not in (b"\r\n", b""):
        lines.append(line)
    head, at = b"".join(lines) + b"\r\n", file.tell()
    size = int(_fields(head).get("content-length", 0))
    file.seek(at + size + 4)

    def whole() -> bytes:
        after = file.tell()
        file.seek(at)
        block = file.read(size)
        file.seek(after)
        return head + block

    return head, whole


def read_records(file: io.BufferedReader, wanted: Callable[[dict], bool]) -> Iterator[dict]:
    """The records of a WARC file whose header columns satisfy ``wanted``.

    Raises ``ValueError`` where a payload does not have the digest that its headers state.
    """
    while magic := file.peek(2)[:2]:
        first, whole = _member(file) if magic == b"\x1f\x8b" else _plain(file)
        head, end, _ = first.partition(b"\r\n\r\n")
        if not end:  # headers beyond the part unpacked first
            head = whole().partition(b"\r\n\r\n")[0]
        fields = _fields(head)
        row = {column: fields.get(name) for column, name in HEADERS.items()}
        row |= {k: row[k] and row[k].strip("<>") for k in ("record_id", "refers_to")}
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        if not wanted(row):
            continue
        block = whole()[len(head) + 4:][:int(fields.get("content-length", 0))]
        size, payload = len(block), block
        if "application/http" in fields.get("content-type", ""):
            http, _, payload = block.partition(b"\r\n\r\n")
            size = int(_fields(http).get("content-length", len(payload)))
        if row["type"] == "revisit":
            payload = None
        elif row["type"] == "response" and row["payload_digest"] not in (None, payload_digest(payload)):
            raise ValueError(f"record {row['record_id']}: its payload is damaged")
        yield row | {"payload_bytes": size, "payload": payload}


@dataclass
class Files(InputPartition):
    names: list[str]


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str) -> None:
        self.path, self.allowed = path, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, EqualTo | In) else None
            if column not in HEADERS:
                yield f
                continue
            values = {f.value} if isinstance(f, EqualTo) else set(f.value)
            self.allowed[column] = self.allowed.get(column, values) & values

    def partitions(self) -> list[Files]:
        """Files of about ``FILE_BYTES`` each or together; only those that finished writes list, if any do."""
        store, root = fs.FileSystem.from_uri(self.path)
        sizes = {f.base_name: f.size for f in store.get_file_info(fs.FileSelector(root)) if f.is_file}
        listed = [n for n in sizes if n.endswith(MANIFEST)]
        names = [n for n in sizes if n.endswith((".warc", ".warc.gz"))]
        if listed:
            names = [n for m in listed for n in json.loads(store.open_input_stream(f"{root}/{m}").read())]
        groups, room = [Files([])], FILE_BYTES
        for name in sorted(names):
            if groups[-1].names and sizes[name] > room:
                groups.append(Files([]))
                room = FILE_BYTES
            groups[-1].names.append(name)
            room -= sizes[name]
        return groups

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(self.path)
        wanted = lambda row: all(row[c] in values for c, values in self.allowed.items())
        schema = pa.schema([(c, pa.string()) for c in HEADERS] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
        rows, held = [], 0
        for name in partition.names:
            with io.BufferedReader(store.open_input_file(f"{root}/{name}"), 2**20) as file:
                for row in read_records(file, wanted):
                    rows.append(row)
                    held += len(row["payload"] or b"") + 200
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceArrowWriter):
    """Writes records into the folder ``path``; they are seen once all tasks have ended well."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        names, file = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None or file.tell() > FILE_BYTES:
                    if file:
                        file.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    file = store.open_output_stream(f"{root}/{names[-1]}", compression=None)
                file.write(pack_record(row))
        if file:
            file.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{uuid.uuid4().hex}{MANIFEST}") as file:
            file.write(json.dumps([n for m in messages if m for n in m.names]).encode())


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to: write with mode 'append'")
        return WarcWriter(self.options["path"])


def write_warc(records: DataFrame, path: str) -> None:
    """Add ``records`` (record_id, type, target_uri, date, refers_to, payload) to the archives at ``path``."""
    records.sparkSession.dataSource.register(WarcDataSource)
    records.select("record_id", "type", "target_uri", "date", "refers_to", "payload").write.format("warc").mode(
        "append").save(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in the folder ``path``, with filters on headers applied while reading."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").load(path)
