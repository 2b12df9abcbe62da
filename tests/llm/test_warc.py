import base64
import gzip
import hashlib
import io
from collections import defaultdict

import pytest

from campuslens.llm.page_archive import archive_report, page_records
from campuslens.llm.warc import pack_record, read_records, read_warc, write_warc

ROW = {"record_id": "urn:page:1", "type": "response", "target_uri": "http://a.example/é?\r\nX: y", "date": None,
       "refers_to": None, "payload": b"caf\xc3\xa9\r\n\r\n" * 3000}


def test_any_gzip_reader_can_unpack_records():
    record = gzip.decompress(pack_record(ROW) + pack_record(ROW | {"type": "revisit", "refers_to": "urn:page:9"}))
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and record.count(ROW["payload"]) == 1


def test_foreign_files_and_damaged_payloads():
    read = lambda data, wanted=lambda row: True: list(read_records(io.BufferedReader(io.BytesIO(data)), wanted))
    plain = gzip.decompress(pack_record(ROW)) * 2
    for data in (plain, gzip.compress(gzip.decompress(pack_record(ROW))) * 2, pack_record(ROW) * 2):
        rows = read(data)
        assert [r["payload"] for r in rows] == [ROW["payload"]] * 2 and rows[0]["payload_bytes"] == len(ROW["payload"])
    damaged = plain.replace(b"caf", b"cof", 1)
    with pytest.raises(ValueError, match="damaged"):
        read(damaged)
    assert read(damaged, lambda row: row["type"] == "revisit") == []  # payloads not asked for are not unpacked


@pytest.mark.parametrize("length", [4_000, 5_000, 100_000])
def test_long_headers(length):
    row = ROW | {"target_uri": "http://a.example/" + "x" * length}
    packed = pack_record(row)
    everything, nothing = (lambda r: True), (lambda r: r["type"] == "revisit")
    for data in (packed, gzip.decompress(packed), gzip.compress(gzip.decompress(packed))):
        read = lambda wanted: list(read_records(io.BufferedReader(io.BytesIO(data * 2)), wanted))
        assert [(r["target_uri"], r["payload"]) for r in read(everything)] == [(row["target_uri"], row["payload"])] * 2
        assert read(nothing) == []


def test_round_trip_and_header_filters(spark, tmp_path):
    rows = [(i, f"http://h.example/{i % 3}", h) for i, h in enumerate([None, "", "<p>é</p>", "x" * 300_000, "<p>é</p>", "b"])]
    pages = spark.createDataFrame(rows + [(None, None, "b"), (5, "again", "b")], "page_id long, url string, html string")
    path = f"file://{tmp_path}/archives"
    write_warc(page_records(pages.withColumn("digest", pages.url)), path)
    back = read_warc(spark, path)
    assert {(r.record_id[9:], r.type, r.refers_to and r.refers_to[9:]) for r in back.collect() if r.record_id[4] == "p"} == {
        ("0", "revisit", "1"), ("1", "response", None), ("2", "revisit", "4"), ("3", "response", None),
        ("4", "response", None), ("5", "response", None)}
    some = back.filter("type = 'response' and target_uri in ('http://h.example/0', 'http://h.example/1') and payload_bytes > 3")
    assert [bytes(r.payload) for r in some.collect()] in ([b"x" * 300_000, "<p>é</p>".encode()], ["<p>é</p>".encode(), b"x" * 300_000])
    write_warc(page_records(pages.limit(0)), f"file://{tmp_path}/empty")
    assert read_warc(spark, f"file://{tmp_path}/empty").count() == 0


def test_whole_table(spark, sf001):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    same = defaultdict(list)
    for i, payload in pages.items():
        same[payload].append(i)
    want = {(i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if i == max(same[p]) else "revisit",
             None if i == max(same[p]) else max(same[p])) for i, p in pages.items()}
    got = archive_report(spark, sf001).drop("target_uri").collect()
    assert len(got) == len(pages) and set(map(tuple, got)) == want
