"""Links survey lines to stored institutions by what earlier lines with a code show.

Survey names are cut short, extended or written in another case, and namesakes exist in
several districts.  Stored names and the names of coded lines are kept under their
beginnings of several lengths, alone and with the district.  Each such key speaks for
the institution that carries it most often.  How far a kind of key can be trusted is
learned from coded lines that did not take part in building the keys.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.functions.text import null_if_missing, strip
from campuslens.operators.staging import typed_survey_lines
from campuslens.plans.resolution import match_names
from campuslens.session import new_run_dir, written
from campuslens.sources import read_lines, read_table

log = logging.getLogger(__name__)

#: Lengths of the beginnings that serve as keys; 255 stands for whole names.
LENGTHS = (4, 8, 12, 16, 20, 25, 30, 36, 44, 55, 255)
#: Links that are right less often than this are not made.
LEAST_TRUST = 0.5
#: Steps in which the share of a key's leading institution is told apart.
SHARE_STEPS = 5
#: The name of lines without one.
UNNAMED = "Inconnu"


def _keys(name: Column, district: Column) -> Column:
    """(kind, key) of a name: its beginnings, alone and after the district where there is one."""
    text = F.lower(F.regexp_replace(strip(name), r"\s+", " "))
    place = F.lower(district)
    keys = []
    for n in LENGTHS:
        start = F.when((F.length(text) >= n) | F.lit(n == LENGTHS[-1]), F.substring(text, 1, n))
        keys += [F.struct(F.lit(n).alias("kind"), start.alias("key")),
                 F.struct(F.lit(-n).alias("kind"), F.concat(place, F.lit("\n"), start).alias("key"))]
    return F.filter(F.array(*keys), lambda k: k["key"].isNotNull())


def _leaders(known: DataFrame) -> DataFrame:
    """(kind, key, id_etab, step): the institution that carries a key most often, and its share in steps.

    ``known`` has (name, academie, id_etab, n); ties go to the smaller id.
    """
    each = known.select("id_etab", "n", F.explode(_keys(F.col("name"), F.col("academie"))).alias("k")).groupBy(
        "k.kind", "k.key", "id_etab").agg(F.sum("n").alias("n"))
    most = F.max(F.struct("n", (-F.col("id_etab")).alias("order")))
    return each.groupBy("kind", "key").agg(most.alias("most"), F.sum("n").alias("total")).select(
        "kind", "key", (-F.col("most.order")).alias("id_etab"),
        F.floor(F.col("most.n") * SHARE_STEPS / F.col("total")).cast("int").alias("step"))


def _suggestions(names: DataFrame, known: DataFrame) -> DataFrame:
    """The leader of every key that a row of ``names`` (name, academie, ...) has."""
    keyed = names.withColumn("k", F.explode(_keys(F.col("name"), F.col("academie")))).select(
        *names.columns, "k.kind", "k.key")
    return keyed.join(_leaders(known), ["kind", "key"]).drop("key")


def learn_links(names: DataFrame, coded: DataFrame, institutions: DataFrame) -> DataFrame:
    """(name, academie, id_etab) for every row of ``names``; NULL where no institution fits.

    ``coded`` has (name, academie, true_id, fold, n): how many lines link a name to an
    institution.  Lines of fold 0 measure how often each kind of key is right, against keys
    built from the others; all lines and the stored names then build the keys that count.
    Without lines of fold 0 no key is trusted, and nothing is linked.
    """
    stored = institutions.select(F.col("nom").alias("name"), "academie", "id_etab", F.lit(1).cast("long").alias("n"))
    seen = coded.select("name", "academie", F.col("true_id").alias("id_etab"), "n", "fold")
    trial = _suggestions(coded.filter("fold = 0").select("name", "academie", "true_id", "n"),
                         stored.unionByName(seen.filter("fold <> 0").drop("fold")))
    # One row for each kind and step at most.
    trust = trial.groupBy("kind", "step").agg(
        ((F.sum(F.when(F.col("true_id") == F.col("id_etab"), F.col("n")).otherwise(0)) + 1)
         / (F.sum("n") + 2)).alias("trust"))
    found = _suggestions(names.select("name", "academie"), stored.unionByName(seen.drop("fold"))).join(
        F.broadcast(trust), ["kind", "step"]).filter(F.col("trust") >= LEAST_TRUST)
    best = found.groupBy("name", "academie").agg(
        F.max_by("id_etab", F.struct("trust", "step", F.abs("kind"), -F.col("kind"))).alias("id_etab"))
    same = (F.col("a.name") == F.col("b.name")) & F.col("a.academie").eqNullSafe(F.col("b.academie"))
    return names.alias("a").join(best.alias("b"), same, "left").select("a.name", "a.academie", "b.id_etab")


def link_survey_institutions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored institution that each survey name of a district most likely means.

    Lines whose code is stored teach the links, but for two lines of ten (by line number),
    which are held out.  The links are written for review, and beside them the share of
    held-out lines that they, and matching by name alone, link rightly.  Lines without a name
    are not linked.
    """
    run = new_run_dir(spark, "link_survey_institutions", out_dir)
    institutions = read_table(spark, data_dir, "institutions")
    lines = typed_survey_lines(read_lines(spark, data_dir, "survey_lines"), read_table(spark, data_dir, "landed_files"),
                               read_table(spark, data_dir, "file_headers"), carry=("academie", "uai")).filter("in_horizon")
    codes = institutions.groupBy("uai").agg(F.min("id_etab").alias("true_id"))
    fold = F.pmod("line_no", F.lit(10))
    counted = lines.groupBy(F.col("nom_etab").alias("name"), null_if_missing(strip("academie")).alias("academie"),
                            strip("uai").alias("uai"), fold.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    counted = written(counted.join(codes, "uai", "left"), f"{run}/names")
    named = counted.filter((F.col("name") != UNNAMED) & F.col("true_id").isNotNull())
    coded = named.filter("part >= 2").withColumn("fold", F.when(F.col("part") < 5, 0).otherwise(1))
    names = counted.select("name", "academie").distinct()
    links = learn_links(names.filter(F.col("name") != UNNAMED), coded, institutions).unionByName(
        names.filter(F.col("name") == UNNAMED).withColumn("id_etab", F.lit(None).cast("long")))
    links = written(links.select(F.col("name").alias("survey_name"), "academie", "id_etab"), f"{run}/links")

    by_name = match_names(counted.select(F.col("name").alias("nom_etab")), institutions).select(
        F.col("survey_name").alias("name"), F.col("id_etab").alias("matched_id"))
    held = named.filter("part < 2").alias("h").join(links.alias("l"), (F.col("h.name") == F.col("l.survey_name"))
                                                    & F.col("h.academie").eqNullSafe(F.col("l.academie"))).select(
        "name", "true_id", "id_etab", "n").join(by_name, "name", "left")
    share = lambda c: F.sum(F.when(F.col(c) == F.col("true_id"), F.col("n")).otherwise(0)) / F.sum("n")
    report = written(held.agg(F.sum("n").alias("lines"), share("id_etab").alias("linked_rightly"),
                              share("matched_id").alias("matched_rightly")), f"{run}/held_out")
    log.info("survey links, held-out lines: %s", report.first())
    return links
