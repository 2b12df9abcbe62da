import re

import pytest

from campuslens.llm import license_rules
from campuslens.llm.license_rules import rules
from campuslens.llm.license_scan import license_report, scan_licenses

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def base_places(words):
    return sorted((i, label) for phrase, label in PHRASES.items() for p in [phrase.split()]
                  for i in range(len(words)) if words[i:i + len(p)] == p)


def test_rules_are_hundreds_of_valid_patterns():
    table = rules()
    assert len(table) > 200 and all(re.compile(r.pattern) for r in table)


def test_detections_and_suppression(spark):
    rows = [(1, "Licensed under the Apache License, Version 2.0."), (2, None), (3, ""),
            (4, "All  rights reserved - ALL RIGHTS\nRESERVED. all rights"),
            (5, "GNU General Public License, version 3"), (6, "x" * 200_000 + " Zürich mit Lizenz"),
            (7, "under CC BY-NC 4.0, cc. by"), (8, "All rights reserved. " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'clash' as detections", "'clash' as rule", "'clash' as label")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert [(p.label, p.level, p.start, p.end) for p in got[1].detections] == [("apache-2.0", 1, 0, 7)]
    assert not got[2].detections and got[2].n_words == 0 and got[3].n_words == 0
    assert [p.label for p in got[5].detections] == ["gpl-3.0"]
    assert [p.label for p in got[5].base_places] == ["gpl"]
    assert [p.label for p in got[7].detections] == ["cc-by-nc", "cc-by"]
    assert len(got[8].detections) == 3000
    for i, text in rows:
        assert sorted((p.start, p.label) for p in got[i].base_places) == base_places(words_of(text))


def test_whole_table(spark, sf001):
    texts = dict(map(tuple, spark.read.parquet(f"{sf001}/documents.parquet")
                     .select("doc_id", "text").collect()))
    got = license_report(spark, sf001).collect()
    assert len(got) == len(texts) and any(r.n_base for r in got)
    for r in got:
        words = words_of(texts[r.doc_id])
        places = base_places(words)
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert r.base_labels == ",".join(sorted({x for _, x in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_hundreds_of_patterns_are_written_out():
    tables = ("NAMES", "ABBREVIATIONS", "SHORT_NAMES", "SPDX", "WORDING", "BASE")
    assert sum(len(getattr(license_rules, t)) for t in tables) >= 200


FORMS = {
    "unversioned name": {
        "Released under the BSD license": "bsd", "Licensed under the Apache License": "apache",
        "the GNU Lesser General Public License": "lgpl", "Distributed under the MIT": "mit", "released under MIT": "mit"},
    "abbreviation": {
        "Licensed under the GNU GPL": "gpl", "LGPL v2.1": "lgpl-2.1", "AGPL-3.0": "agpl-3.0", "see the AGPL": "agpl",
        "GPLv3": "gpl-3.0", "LGPL": "lgpl", "released under the GPL v2": "gpl-2.0"},
    "name before licensed": {
        "MIT licensed": "mit", "It is Apache 2.0 licensed.": "apache-2.0", "BSD-licensed code": "bsd",
        "GPLv2 licensed": "gpl-2.0", "LGPL licenced": "lgpl"},
    "SPDX identifier": {
        "SPDX-License-Identifier: Apache-2.0": "apache-2.0", "// SPDX-License-Identifier: BSD-3-Clause": "bsd-3",
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: MIT-0": "mit-0",
        "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0"},
    "none": {"Wir kommen mit dem Zug, licensed or not": None, "under the mitten": None, "an apache helicopter": None}}


@pytest.mark.parametrize("form", FORMS)
def test_short_statements(spark, form):
    docs = spark.createDataFrame(list(FORMS[form].items()), "text string, label string")
    for r in scan_licenses(docs).collect():
        assert [p.label for p in r.detections] == ([r.label] if r.label else []), r.text
