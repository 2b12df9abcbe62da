"""All credentials below are made up for the tests."""

import hashlib
import random
import re

from campuslens.llm.format_grammar import FormatGrammar
from campuslens.llm.secret_scan import document_secrets, find_secrets, secret_report

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)


def stated(text):
    text = text or ""
    spans = [("assign", m) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    order = ["assign", "access", "hex"]
    spans.sort(key=lambda s: (s[1].start(), order.index(s[0])))
    listed = ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in spans)
    return (*(sum(kind == k for kind, _ in spans) for k in order), hashlib.sha256(listed.encode()).hexdigest(), listed)


def test_odd_rows(spark):
    hexed = "0123456789abcdef" * 2
    texts = [None, "", "Token: token: abcdefgh", f'é🙂 API_KEY = "{hexed}"', "secret: abc", "AKIA" + "A1" * 7,
             "AKIAAKIA" + "B2" * 9, hexed[:23], f"{hexed}{hexed}", "PAſſWORD=abcdefgh", "password" * 3000,
             f"apikey:{hexed} " * 2000]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, texts[3]), (3, "token=zzzzzz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "2 as spans", "'x' as kind")
    got = sorted((tuple(r)[1:5] for r in secret_report(find_secrets(docs)).collect()), key=repr)
    assert got == sorted((stated(t)[:4] for _, t in rows), key=repr)
    assert find_secrets(docs.limit(0)).count() == 0


def test_formats_add_spans_and_leave_the_stated_ones(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = document_secrets(spark, sf001).collect()
    assert len(got) == len(texts)
    for r in got:
        *counts, digest, listed = stated(texts[r.doc_id])
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == (*counts, digest)
        assert ",".join(s for s in r.spans.split(",") if not s.startswith("format")) == listed


def test_a_credential_without_a_telling_name_is_found_by_its_format(spark):
    r = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    key = lambda: "AKIA" + "".join(r.choices(letters, k=16))
    value = lambda: "-".join("".join(r.choices("0123456789abcdef", k=5)) for _ in range(4))
    prose = lambda: " ".join("".join(r.choices(["lan", "gua", "ge", "mo", "del"], k=7)) for _ in range(20))
    rows = [(i, f"{prose()} password={value()} {prose()} {key()}") for i in range(200)]
    hidden = value()
    docs = spark.createDataFrame([*rows, (900, f"{prose()} {hidden} {prose()}"), (901, prose())], "doc_id long, text string")
    found = {x.doc_id: [s.value for s in x.spans if s.kind == "format"] for x in find_secrets(docs).collect()}
    assert found.pop(900) == [hidden]
    assert not any(found.values())


def test_an_automaton_tells_formats_apart():
    r = random.Random(3)

    def some_length():
        n = 1
        while r.random() < 0.9:
            n += 1
        return n

    pairs = FormatGrammar("".join(r.choice("01") + r.choice("xyz") for _ in range(some_length())) for _ in range(500))
    digits = FormatGrammar("".join(r.choices("0123456789", k=some_length())) for _ in range(500))
    assert len(pairs.next) < 10 and len(digits.next) < 10  # the prefix trees have up to a hundred
    assert pairs.log_probability("0x1y0z1x") > digits.log_probability("0x1y0z1x")
    assert digits.log_probability("83920174") > pairs.log_probability("83920174")
    assert FormatGrammar([]).log_probability("a") == float("-inf")
