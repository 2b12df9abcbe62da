"""Resolution of survey names and years against the warehouse.

* Nearest campaign: each survey year maps to the campaign whose year is nearest,
  the earlier one on a tie.
* Containment join: find every (probe, text) pair where the lower-cased text
  contains the probe's lower-cased pattern.  Instead of comparing all pairs, each
  pattern is blocked on its rarest character n-gram (trigrams, or shorter for
  patterns under three characters): a text containing the pattern contains all
  of its n-grams, so joining on one of them loses no match, and choosing the
  rarest keeps the candidate lists short.  Candidates are confirmed with
  ``contains``.
* Sequential absorption of new names and connected components of linked names
  are iterated to a fixed point; each round is written as a table below the
  shared checkpoint folder and read back, which cuts the lineage in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.operators.components import connected_components
from campuslens.session import new_run_dir, written

PREFIX_CHARS = 25
GRAM = 3


def nearest_campaigns(years: DataFrame, campaigns: DataFrame) -> DataFrame:
    """(annee, id_campagne, campaign_year): the nearest campaign of each year; ties go earlier.

    The campaigns are gathered into one row, which is sent to all years.
    Constraints limit them to one per year.
    """
    y = F.col("annee").cast("int")
    known = campaigns.select("annee", "id_campagne").distinct().agg(
        F.collect_list(F.struct(F.col("annee").cast("int").alias("a"), F.col("id_campagne").alias("id"))).alias("_known"))
    near = F.array_min(F.transform("_known", lambda c: F.struct(F.abs(y - c["a"]).alias("d"), c["a"], c["id"])))
    return (years.select("annee").crossJoin(F.broadcast(known)).withColumn("_near", near)
            .select("annee", F.col("_near.id").cast("bigint").alias("id_campagne"),
                    F.col("_near.a").cast("smallint").alias("campaign_year")))


def name_pattern(name: Column) -> Column:
    """The lower-cased first 25 characters of a name."""
    return F.lower(F.substring(name, 1, PREFIX_CHARS))


def _grams(text: Column, n: Column | int) -> Column:
    """Distinct substrings of length n of text (empty when text is shorter)."""
    n = F.lit(n) if isinstance(n, int) else n
    last = F.length(text) - n + 1
    return F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.substring(text, i, n)))


def _tagger(g: int):
    """A one-argument lambda tagging an n-gram with its length."""
    return lambda s: F.struct(F.lit(g).alias("g"), s.alias("gram"))


def containment_pairs(probes: DataFrame, texts: DataFrame) -> DataFrame:
    """All (pid, tid) with ``text`` containing ``pattern`` as a literal substring.

    ``probes`` has columns (pid, pattern) and ``texts`` (tid, text); both sides
    are compared as given (callers lower-case them).  An empty pattern matches
    every text.
    """
    probes = probes.select("pid", "pattern").withColumn("plen", F.length("pattern"))
    texts = texts.select("tid", "text")
    short_lengths = [r.g for r in probes.filter((F.col("plen") > 0) & (F.col("plen") < GRAM))
                     .select(F.col("plen").alias("g")).distinct().collect()]
    lengths = sorted(set(short_lengths) | {GRAM})
    text_grams = texts.select("tid", F.explode(F.array_distinct(F.flatten(F.array(
        *[F.transform(_grams(F.col("text"), g), _tagger(g)) for g in lengths])))).alias("e")).select(
        "tid", F.col("e.g").alias("g"), F.col("e.gram").alias("gram")).filter(
        F.length("gram") == F.col("g"))
    freq = text_grams.groupBy("g", "gram").agg(F.count(F.lit(1)).alias("freq"))
    nonempty = probes.filter(F.col("plen") > 0).withColumn("g", F.least(F.col("plen"), F.lit(GRAM)))
    probe_grams = nonempty.select("pid", "g", F.explode(_grams(F.col("pattern"), F.col("g")))
                                  .alias("gram"))
    chosen = (probe_grams.join(freq, ["g", "gram"])
              .groupBy("pid").agg(F.min_by(F.struct("g", "gram"), "freq").alias("k"))
              .select("pid", F.col("k.g").alias("g"), F.col("k.gram").alias("gram")))
    cands = chosen.join(text_grams, ["g", "gram"]).select("pid", "tid")
    confirmed = (cands.join(nonempty.select("pid", "pattern"), "pid").join(texts, "tid")
                 .filter(F.col("text").contains(F.col("pattern"))).select("pid", "tid"))
    empty = probes.filter(F.col("plen") == 0).select("pid", F.lit(0).alias("_k"))
    everything = texts.select("tid", F.lit(0).alias("_k")).join(empty, "_k").select("pid", "tid")
    return confirmed.unionByName(everything)


def _patterns(names: DataFrame) -> DataFrame:
    """Distinct patterns of a column of names as probes; names that begin alike share one."""
    return names.select(name_pattern(F.col(names.columns[0])).alias("pid")).distinct().select(
        "pid", F.col("pid").alias("pattern"))


def match_institutions(names: DataFrame, institutions: DataFrame) -> DataFrame:
    """(survey_name, id_etab): the first stored institution whose name contains the name's pattern.

    First is the one with the smallest id, or where ``institutions`` has a column
    ``created``, the one with the smallest value there; those with NULL are older.
    """
    order = ["created"] if "created" in institutions.columns else []
    ids = institutions.groupBy(F.lower("nom").alias("tid")).agg(F.min(F.struct(*order, "id_etab")).alias("first"))
    pairs = containment_pairs(_patterns(names.select("survey_name")), ids.select("tid", F.col("tid").alias("text")))
    best = pairs.join(ids, "tid").groupBy(F.col("pid").alias("pattern")).agg(F.min("first").alias("first"))
    return (names.select("survey_name", name_pattern(F.col("survey_name")).alias("pattern"))
            .join(best, "pattern", "left").select("survey_name", F.col("first.id_etab").alias("id_etab")))


def absorb_new_names(names: DataFrame, max_rounds: int = 10000) -> DataFrame:
    """Decide which new names are created and which are absorbed by an earlier created one.

    ``names`` has (survey_name, ord) with a distinct sortable ``ord`` per name.
    NULL names are left out.
    Names are taken in ``ord`` order; a name is absorbed by the earliest created
    name whose lower-cased text contains its pattern, else it is created.

    Of names with one pattern only the first can be created: it, or what absorbed
    it, absorbs the others.  So only these first names are compared, and the pairs
    grow with the patterns that other names contain, not with names that begin
    alike.  The decision of a name depends only on earlier names, so it is reached
    by rounds: a name with a created candidate is absorbed, a name whose candidates
    are all absorbed (or has none) is created.  Returns (survey_name, created,
    resolved_name).
    """
    run = new_run_dir(names.sparkSession, "absorb_new_names")
    names = written(names.select("survey_name", "ord", name_pattern(F.col("survey_name")).alias("pattern")),
                    f"{run}/names")
    first = written(names.groupBy("pattern").agg(F.min_by("survey_name", "ord").alias("name"),
                                                 F.min("ord").alias("ord")), f"{run}/first")
    pairs = containment_pairs(first.select(F.col("name").alias("pid"), "pattern"),
                              first.select(F.col("name").alias("tid"), F.lower("name").alias("text")))
    earlier = written(
        pairs.join(first.select(F.col("name").alias("pid"), F.col("ord").alias("p_ord")), "pid")
        .join(first.select(F.col("name").alias("tid"), F.col("ord").alias("t_ord")), "tid")
        .filter(F.col("t_ord") < F.col("p_ord")).select("pid", "tid", "t_ord"), f"{run}/candidates")
    status = first.select("name", F.lit(None).cast("boolean").alias("created"))
    for n in range(max_rounds):
        cand = (earlier.join(status.select(F.col("name").alias("tid"), F.col("created").alias("t_created")), "tid")
                .groupBy(F.col("pid").alias("name")).agg(
                    F.bool_or(F.coalesce("t_created", F.lit(False))).alias("any_created"),
                    F.bool_or(F.col("t_created").isNull()).alias("any_open")))
        decided = (F.when(F.coalesce("any_created", F.lit(False)), F.lit(False))
                   .when(~F.coalesce("any_open", F.lit(False)), F.lit(True)))
        status = written(status.join(cand, "name", "left").select(
            "name", F.coalesce("created", decided).alias("created")), f"{run}/round={n}")
        if status.filter(F.col("created").isNull()).isEmpty():
            break
    else:
        raise RuntimeError(f"names were not decided in {max_rounds} rounds")
    absorbers = (earlier.join(status.filter("created").select(F.col("name").alias("tid")), "tid")
                 .groupBy(F.col("pid").alias("name")).agg(F.min_by("tid", "t_ord").alias("absorber")))
    resolved = first.join(absorbers, "name", "left").select(
        "pattern", F.coalesce("absorber", "name").alias("resolved_name"))
    return names.join(resolved, "pattern").select(
        "survey_name", (F.col("survey_name") == F.col("resolved_name")).alias("created"), "resolved_name")


def linked_components(names: DataFrame) -> DataFrame:
    """Connected components of names linked by prefix containment in either direction.

    Returns (name, cluster, cluster_size) with cluster the smallest name of the
    component in code-point order.  Names with one pattern all contain it, so each
    text is linked to the smallest name of every pattern it contains: the links
    grow with the matches of distinct patterns, not with pairs of names.
    """
    run = new_run_dir(names.sparkSession, "linked_components")
    names = written(names.select("name").distinct(), f"{run}/names")
    pairs = containment_pairs(_patterns(names), names.select(F.col("name").alias("tid"),
                                                            F.lower("name").alias("text")))
    holders = names.groupBy(name_pattern(F.col("name")).alias("pid")).agg(F.min("name").alias("b"))
    found = connected_components(pairs.join(holders, "pid").select(F.col("tid").alias("a"), "b"))
    label = names.join(found, names["name"] == found["node"], "left").select(
        "name", F.coalesce("component", "name").alias("cluster"))
    sizes = label.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return label.join(sizes, "cluster").select("name", "cluster", "cluster_size")
