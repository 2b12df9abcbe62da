"""Approximate aggregates stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from campuslens.plans import approx as X
from campuslens.plans.star import load_star
from tests.oracle import duck


def _within(est, exact):
    if exact <= 100:
        return est == exact
    return abs(est - exact) <= round(0.1 * exact)


def test_distinct_by_district_is_within_ten_percent(spark, sf001):
    got = {(r.academie, r.annee): r for r in X.approx_distinct_by_district(spark, sf001).collect()}
    exact = duck(sf001).execute("""
        SELECT i.academie, c.annee, count(DISTINCT a.id_form), count(DISTINCT p.id_etab)
        FROM admission_stats a JOIN campaigns c ON c.id_campagne = a.id_campagne
        JOIN programmes p ON p.id_form = a.id_form JOIN institutions i ON i.id_etab = p.id_etab
        GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for academie, annee, n_form, n_etab in exact:
        r = got[(academie, annee)]
        assert _within(r.approx_programmes, n_form) and _within(r.approx_institutions, n_etab)


def test_hll_is_exact_for_small_and_close_for_large_groups(spark):
    df = spark.range(0, 300000).select((F.col("id") % 3).alias("g"), "id")
    small = spark.range(0, 100).select(F.lit(9).alias("g"), "id")
    rows = df.unionByName(small).groupBy("g").agg(X.approx_distinct("id").alias("e")).collect()
    est = {r.g: r.e for r in rows}
    assert est[9] == 100
    assert all(abs(est[g] - 100000) <= 10000 for g in (0, 1, 2))


def _rank_ok(values, q, p):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == q]
    return bool(ranks) and any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)


def test_access_rate_quantiles_have_bounded_rank_error(spark, sf001):
    s = load_star(spark, sf001)
    vals = defaultdict(list)
    for r in (s.admission_stats.filter(F.col("taux_acces").isNotNull())
              .join(s.programmes, "id_form").join(s.fields(), "id_domaine")
              .join(s.campaign_years(), "id_campagne").select("domaine", "annee", "taux_acces")
              .collect()):
        vals[(r.domaine, r.annee)].append(float(r.taux_acces))
    got = X.approx_access_rate_quantiles(spark, sf001).collect()
    assert len(got) == len(vals)
    for r in got:
        v = vals[(r.domaine, r.annee)]
        assert r.n == len(v)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(v, q, p)


def test_salary_quantiles_have_bounded_rank_error(spark, sf001):
    s = load_star(spark, sf001)
    vals = defaultdict(list)
    for r in (s.outcome_stats.filter((F.col("nb_repondants") >= 5) & F.col("salaire_median").isNotNull())
              .join(s.programmes, "id_form").join(s.fields(), "id_domaine")
              .select("domaine", "salaire_median").collect()):
        vals[r.domaine].append(float(r.salaire_median))
    got = X.approx_salary_quantiles(spark, sf001).collect()
    assert len(got) == len(vals)
    for r in got:
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals[r.domaine], q, p)


def test_top_tracks_are_the_most_frequent_with_bounded_error(spark, sf001):
    from campuslens.functions.text import strip

    t = strip(F.col("filiere_agregee"))
    truth = {r.f: r.c for r in spark.read.parquet(f"{sf001}/admission_lines.parquet")
             .select(t.alias("f")).filter("f IS NOT NULL AND f <> ''").groupBy("f")
             .agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(truth.values())
    got = {r.filiere_agregee: r.approx_count for r in X.approx_top_tracks(spark, sf001).collect()}
    assert {f for f, c in truth.items() if c > 0.01 * n} <= set(got)
    assert all(abs(c - truth[f]) <= 0.001 * n and truth[f] >= 0.009 * n for f, c in got.items())
