"""Credentials in texts, found by stated patterns and by the format of known ones.

Patterns find values that are assigned to a telling name, access keys and long hexadecimal
strings.  The values they find, labelled by the pattern, teach one probabilistic automaton
for the format of each kind (``format_grammar``); one more learns how other long tokens
are built.  Every long token that no pattern covers is then scored by how much likelier a
credential format makes it than the format of ordinary tokens.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslens.llm.format_grammar import FormatGrammar
from campuslens.session import new_run_dir, written
from campuslens.sources.tables import read_table

ASSIGN, ACCESS, HEX, FORMAT, ORDINARY = "assign", "access", "hex", "format", "ordinary"
#: Spans with one start are listed in this order.
KINDS = (ASSIGN, ACCESS, HEX, FORMAT)
MIN_ASSIGNED = 6
#: Distinct values of each kind that the automata are learned from, at most.
SAMPLE_VALUES = 2_000
#: A token is reported if a credential format makes it so many times likelier.
MIN_ODDS = 10_000.0

_PATTERNS = (
    (ASSIGN, re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                        r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)),
    (ACCESS, re.compile(r"(AKIA[A-Z0-9]{16,})")),
    (HEX, re.compile(r"([0-9a-f]{24,})")),
)
#: Long tokens of the characters that credentials consist of, without dots at the ends.
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-][A-Za-z0-9+/_.=-]{14,}[A-Za-z0-9+/_=-]")

_SPAN = "kind string, start int, end int, value string"
Examples = Mapping[str, list[str]]


def find_spans(text: str | None) -> list[dict]:
    """Matches of the patterns, and as ``ordinary`` the long tokens that touch none of them."""
    text = text or ""
    spans = [{"kind": kind, "start": m.start(), "end": m.end(), "value": m[1]}
             for kind, pattern in _PATTERNS for m in pattern.finditer(text)
             if kind != ASSIGN or len(m[1]) >= MIN_ASSIGNED]
    known, next_span = sorted((s["start"], s["end"]) for s in spans), 0
    covered = 0  # where the last stated span that begins before the token ends
    ordinary = []
    for m in _TOKEN.finditer(text):
        while next_span < len(known) and known[next_span][0] < m.end():
            covered = max(covered, known[next_span][1])
            next_span += 1
        if covered <= m.start():
            ordinary.append({"kind": ORDINARY, "start": m.start(), "end": m.end(), "value": m[0]})
    return spans + ordinary


def spans_in(text: Column) -> Column:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])
    return F.arrow_udf(lambda texts: pa.array([find_spans(t.as_py()) for t in texts], pa.list_(span)),
                       f"array<struct<{_SPAN.replace(' ', ':').replace(',:', ',')}>>")(text)


def labelled_values(spans: DataFrame, limit: int = SAMPLE_VALUES) -> dict[str, list[str]]:
    """At most ``limit`` distinct values of each kind, the same ones for the same texts."""
    mixed = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    few = spans.select("kind", "value").distinct().withColumn("nth", F.row_number().over(mixed)).filter(
        F.col("nth") <= limit)
    examples: dict[str, list[str]] = {}
    for row in few.orderBy("kind", "nth").collect():
        examples.setdefault(row.kind, []).append(row.value)
    return examples


def format_scores(value: Column, examples: Examples) -> Column:
    """The logarithm of how much likelier a credential format makes a token than an ordinary one.

    Minus infinity if there are no examples of credentials.
    """
    ordinary = FormatGrammar(examples.get(ORDINARY, ()))
    formats = [FormatGrammar(values) for kind, values in sorted(examples.items()) if kind != ORDINARY]

    def score(token: str) -> float:
        best = max((g.log_probability(token) for g in formats), default=-math.inf)
        return best - ordinary.log_probability(token) if ordinary.known else best

    return F.arrow_udf(lambda tokens: pa.array([score(t.as_py() or "") for t in tokens], pa.float64()),
                       "double")(value)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 examples: Examples | None = None, min_odds: float = MIN_ODDS) -> DataFrame:
    """(id, spans) for every row: all credentials in its text, in order of place.

    A span has kind, start, end (in code points, end exclusive), value and, for kind
    ``format``, the score.  ``examples`` are known credentials by kind and ordinary tokens
    under ``ordinary``; by default the texts themselves provide them.  A NULL or empty text
    has no spans.  Rows that repeat an id are told apart.
    """
    run = new_run_dir(docs.sparkSession, "find_secrets")
    found = written(docs.select(F.col(id_col).alias("id"), spans_in(F.col(text_col)).alias("spans"))
                    .withColumn("row", F.monotonically_increasing_id()), f"{run}/spans")
    each = found.select("id", "row", F.explode("spans").alias("span")).select("id", "row", "span.*")
    if examples is None:
        examples = labelled_values(each)
    tokens = each.filter(F.col("kind") == ORDINARY).withColumn("score", format_scores(F.col("value"), examples))
    learned = tokens.filter(F.col("score") >= math.log(min_odds)).groupBy("row").agg(F.collect_list(
        F.struct(F.lit(FORMAT).alias("kind"), "start", "end", "value", "score")).alias("learned"))
    stated = F.transform(F.filter("spans", lambda s: s["kind"] != ORDINARY), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        F.lit(None).cast("double").alias("score")))
    both = F.when(F.col("learned").isNull(), F.col("stated")).otherwise(F.concat("stated", "learned"))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    placed = F.array_sort(F.transform(both, lambda s: F.struct(
        s["start"].alias("start"), rank(s).alias("rank"), s.alias("span"))))
    return (found.withColumn("stated", stated).join(learned, "row", "left")
            .select(F.col("id").alias(id_col), F.transform(placed, lambda p: p["span"]).alias("spans")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spans: DataFrame) -> DataFrame:
    """Numbers of stated matches per kind, and all places, from the result of ``find_secrets``."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    stated = F.filter("spans", lambda s: s["kind"] != FORMAT)
    return spans.select("doc_id", *map(count, (ASSIGN, ACCESS, HEX)), F.sha2(_listed(stated), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every text of ``documents``."""
    return secret_report(find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")))
