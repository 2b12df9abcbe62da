"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in sample texts of a
language; the language that needs the fewest phrases per character wins.  The samples
of each language form a suffix automaton, along which every text is read once.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslens.llm.suffix_automaton import SuffixAutomaton
from campuslens.sources.tables import read_table

#: The labelled sample: whole texts of so many characters together for each language, and so
#: many texts at most.
SAMPLE_CHARS = 21_000
SAMPLE_DOCUMENTS = 24
UNDETERMINED = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")

Samples = tuple[tuple[str, tuple[str, ...]], ...]


def normalised(text: str) -> str:
    return _NOT_LETTERS.sub(" ", text.lower())


def language_samples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     documents: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS) -> Samples:
    """Different texts of each language in ``labelled``, chosen by nothing but the texts.

    Whole texts are taken in hash order as long as they fit into ``chars`` characters, at most
    ``documents`` of them; where none of a language fits, its first text is taken alone.
    Copies count once, and rows without text or language are passed over.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.length(text_col).alias("size"),
                           F.xxhash64(text_col).alias("hash")).filter(F.col("lang").isNotNull() & (F.col("size") > 0))
    mixed = Window.partitionBy("lang").orderBy(F.col("size") > chars, "hash")
    known = rows.groupBy("lang", "hash").agg(F.min("size").alias("size"))
    few = known.withColumn("nth", F.row_number().over(mixed)).filter(F.col("nth") <= documents)
    chosen, room = [], {}
    for row in few.orderBy("lang", "nth").collect():
        left = room.setdefault(row.lang, chars)
        if row.size <= left or left == chars:
            chosen.append((row.lang, row.hash))
            room[row.lang] = max(left - row.size, 0)
    wanted = F.broadcast(labelled.sparkSession.createDataFrame(chosen, "lang string, hash long"))
    texts: dict[str, list[str]] = {}
    for row in rows.join(wanted, ["lang", "hash"]).groupBy("lang", "hash").agg(
            F.min("text").alias("text")).orderBy("lang", "hash").collect():
        texts.setdefault(row.lang, []).append(row.text)
    return tuple((lang, tuple(own)) for lang, own in texts.items())


@lru_cache(maxsize=2)
def _parsers(samples: Samples) -> dict[str, dict]:
    """The start state of each language's automaton; a state maps a character to the next one."""
    roots = {}
    for lang, texts in samples:
        automaton = SuffixAutomaton()
        for text in texts:
            automaton.add(normalised(text))
        states: list[dict] = [{} for _ in automaton.next]
        for state, steps in zip(states, automaton.next):
            state.update((char, states[to]) for char, to in steps.items())
        roots[lang] = states[0]
    return roots


def phrases(text: str, root: dict) -> int:
    """Number of longest phrases of a language that ``text`` falls into."""
    nowhere: dict = {}
    state, count = nowhere, 0
    for char in text:
        state = state.get(char)
        if state is None:
            count += 1
            state = root.get(char, nowhere)
    return count


def predict(text: str | None, samples: Samples) -> tuple[str, float]:
    """The language of a text and how clearly it wins: 0 for a tie, towards 1 for no rival.

    Of languages that tie, the first in the alphabet is given.  Repeated rows get equal results.
    """
    if not text or not samples or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    text = normalised(text)
    counts = sorted((phrases(text, root), lang) for lang, root in _parsers(samples).items())
    rival = counts[1][0] if len(counts) > 1 else len(text) + 1
    return counts[0][1], 1 - counts[0][0] / max(rival, counts[0][0])


def language(text: Column, samples: Samples) -> Column:
    """A struct (lang, score) for each text; ``und`` for one that is NULL or has no letter."""
    def run(texts: pa.Array) -> pa.Array:
        found = [predict(t.as_py(), samples) for t in texts]
        return pa.array([{"lang": lang, "score": score} for lang, score in found],
                        pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return F.arrow_udf(run, "lang string, score double")(text)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    samples = language_samples(docs.filter(~held_out))
    return docs.withColumn("found", language(F.col("text"), samples)).select(
        "doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")
