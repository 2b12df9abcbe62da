"""Downloaded files: encodings and records, against a character-by-character reading."""

from __future__ import annotations

from campuslens.plans.ingest import detect_file_encoding
from campuslens.sources.raw_exports import land_raw_exports


def decoded(content: bytes) -> tuple[str, str]:
    try:
        return "utf-8", content.decode("utf-8").removeprefix("\ufeff")
    except UnicodeDecodeError:
        return "latin-1", content.decode("latin-1")


def slow_records(text: str) -> list[list[str]]:
    out, i = [], 0
    while i < len(text):
        record, quoted, end = [], False, False
        while not end:
            value = ""
            if text[i:i + 1] == '"':
                quoted, i = True, i + 1
                while i < len(text) and (text[i] != '"' or text[i:i + 2] == '""'):
                    value += text[i]
                    i += 2 if text[i] == '"' else 1
                i += 1
            while i < len(text) and text[i] not in ";\r\n":
                value += text[i]
                i += 1
            record.append(value)
            end = text[i:i + 1] != ";"
            i += 2 if text[i:i + 2] == "\r\n" else 1
        if len(record) > 1 or quoted or record[0].strip(" \t"):
            out.append(record)
    return out


# Made-up files for the test.
FILES = [b"a;b\n1;2\n", b"", b"\xef\xbb\xbfa;\xc3\xa9\r\n\r\n \t\n\"\"\n\" \"\nx", "é;à\n".encode("latin-1"),
         b'h\n"a;\r\nb ""c"" "d"e"f;g"h\rnext;"open\nto the end', b"\xc0\xaf;overlong", b"\xed\xa0\x80", b"cut \xc3",
         b";".join([b"w"] * 300), b";\n;;\n", None]


def test_odd_files(spark, tmp_path):
    rows = list(enumerate(FILES))
    spark.createDataFrame([(i, f"f{i}.csv", c) for i, c in rows], "export_id long, path string, content binary").write.parquet(
        f"{tmp_path}/raw_exports.parquet")
    check(spark, str(tmp_path), {i: c or b"" for i, c in rows})


def test_whole_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/raw_exports.parquet").collect()
    check(spark, sf001, {r.export_id: bytes(r.content) for r in rows})


def check(spark, folder, files):
    got = {r.export_id: r.encoding for r in detect_file_encoding(spark, folder).collect()}
    assert got == {i: decoded(c)[0] for i, c in files.items()}
    want = {(i, n): f for i, c in files.items() for n, f in enumerate(slow_records(decoded(c)[1]))}
    records = land_raw_exports(spark, folder).collect()
    assert {(r.export_id, r.line_no): r.fields for r in records} == want and len(records) == len(want)
    assert all(r.n_fields == len(r.fields) for r in records)
