"""Licence and copyright statements in texts, found by ordered signature rules.

Keywords are looked up first; only the rules whose keyword occurs are tried.  Where
detections overlap, one that lies within another of the same or a stronger level is
suppressed, so "apache license 2 0" does not count beside the grant around it.
All steps are DataFrame functions within a row: nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.llm.license_rules import rules
from campuslens.sources.tables import read_table

_PLACE = "struct<start:int,before_end:int,level:int,label:string,base:boolean>"
#: Confidence by level.
CONFIDENCE = {1: 1.0, 2: 0.8, 3: 0.5}


def normalised(text: Column) -> Column:
    """Lower-case words separated by one space; a word is a run of digits, a-z and non-ASCII."""
    return F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))),
                                    r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def _places(text: Column, rule: Column) -> Column:
    """Where a rule's pattern stands, in words; the end is negated, so longer places sort first."""
    whole = F.concat(F.lit("(?<![^ ])(?:"), rule["pattern"], F.lit(")(?![^ ])"))
    words = F.split(F.regexp_replace(text, whole, F.lit("\x01$0\x02")), " ")
    at = lambda mark: F.filter(F.transform(words, lambda w, i: F.when(w.contains(mark), i)),
                               lambda i: i.isNotNull())
    return F.transform(F.arrays_zip(at("\x01").alias("s"), at("\x02").alias("e")), lambda p: F.struct(
        p["s"].alias("start"), (-p["e"]).alias("before_end"), rule["level"].alias("level"),
        rule["label"].alias("label"), rule["base"].alias("base")).cast(_PLACE))


def _unsuppressed(places: Column) -> Column:
    """Sorted places without those inside an earlier one of the same or a stronger level.

    A place that contains another sorts before it, so the furthest end seen so far
    on each level decides.
    """
    none = F.array().cast(f"array<{_PLACE}>")
    start = F.struct(*[F.lit(-1).alias(f"e{n}") for n in (1, 2, 3)], none.alias("kept"))

    def step(seen, place):
        end = -place["before_end"]
        furthest = F.when(place["level"] == 1, seen["e1"]).when(
            place["level"] == 2, seen["e2"]).otherwise(seen["e3"])
        ends = [F.when(place["level"] <= n, F.greatest(seen[f"e{n}"], end))
                .otherwise(seen[f"e{n}"]).alias(f"e{n}") for n in (1, 2, 3)]
        return F.struct(*ends, F.when(furthest >= end, seen["kept"]).otherwise(
            F.concat(seen["kept"], F.array(place))).alias("kept"))

    return F.aggregate(places, start, step, lambda seen: seen["kept"])


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``n_words``, ``base_places`` and ``detections``.

    Places are structs (start, end, level, label) in words from 0, the end
    included.  ``base_places`` lists every place of the base phrases, suppressed
    or not; ``detections`` what the rules find after suppression.  A NULL text has
    no words.  Columns of ``docs`` with the names of the new ones are replaced.
    """
    table = rules()
    keywords = F.array(*[F.lit(k) for k in sorted({r.keyword for r in table})])
    as_rows = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in r._asdict().items()]) for r in table])
    public = lambda places: F.transform(places, lambda p: F.struct(
        p["start"].alias("start"), (-p["before_end"]).alias("end"), p["level"].alias("level"),
        p["label"].alias("label")))
    found = (docs.drop("n_words", "base_places", "detections")
             .withColumn("_norm", normalised(F.col(text_col)))
             .withColumn("_keys", F.filter(keywords, lambda k: F.col("_norm").contains(k))))
    fired = F.filter(as_rows, lambda r: F.array_contains(F.col("_keys"), r["keyword"]))
    places = F.when(F.size("_keys") > 0, F.array_sort(F.flatten(
        F.transform(fired, lambda r: _places(F.col("_norm"), r))))).otherwise(
        F.array().cast(f"array<{_PLACE}>"))
    n_words = F.when(F.col("_norm") == "", 0).otherwise(
        F.length("_norm") - F.length(F.replace("_norm", F.lit(" "))) + 1).cast("long")
    return (found.withColumn("n_words", n_words).withColumn("_places", places)
            .withColumn("base_places", public(F.filter("_places", lambda p: p["base"])))
            .withColumn("detections", public(_unsuppressed(F.col("_places"))))
            .drop("_norm", "_keys", "_places"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, places of the base phrases, labels and confidence for every document."""
    labels = lambda *places: F.array_join(F.array_sort(F.array_distinct(
        F.concat(*[F.transform(p, lambda x: x["label"]) for p in places]))), ",")
    starts = F.transform("base_places", lambda p: p["start"].cast("long"))
    levels = F.array_min(F.transform(F.concat("detections", "base_places"), lambda p: p["level"]))
    score = F.coalesce(*[F.when(levels == n, F.lit(c)) for n, c in CONFIDENCE.items()], F.lit(0.0))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).select(
        "doc_id", "n_words", F.size("base_places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("base_places")).alias("base_labels"),
        labels(F.col("base_places"), F.col("detections")).alias("labels"), score.alias("score"),
        "detections")
