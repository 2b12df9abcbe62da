"""Survey resolution and the survey load against brute-force Python versions.

The brute-force versions take the staged lines (checked against SQL elsewhere)
and follow the stated rules row by row, the way a single-process loader would.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from campuslens.operators.resolve import absorb_new_names, containment_pairs, linked_components
from campuslens.plans import ingest as I
from campuslens.plans import load as L
from campuslens.plans import resolution as R


def _ordered_lines(spark, d):
    rows = R.ordered_survey_lines(spark, d).collect()
    return sorted(rows, key=lambda r: (r.ord.k, r.ord.path, r.ord.line_no))


def _match(names, institutions):
    out = {}
    for n in names:
        p = n[:25].lower()
        ids = [i.id_etab for i in institutions if p in i.nom.lower()]
        out[n] = min(ids) if ids else None
    return out


def _absorb(ordered_names):
    created, decision = [], {}
    for n in ordered_names:
        p = n[:25].lower()
        hit = next((c for c in created if p in c.lower()), None)
        if hit is None:
            created.append(n)
            decision[n] = (True, n)
        else:
            decision[n] = (False, hit)
    return decision


def _brute_institutions(spark, d):
    lines = _ordered_lines(spark, d)
    insts = spark.read.parquet(f"{d}/institutions.parquet").collect()
    names = list(dict.fromkeys(r.nom_etab for r in lines))
    matched = _match(names, insts)
    decisions = _absorb([n for n in names if matched[n] is None])
    inst_of = {n: str(matched[n]) if matched[n] is not None else decisions[n][1] for n in names}
    return lines, matched, decisions, inst_of


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_new_institutions_follow_sequential_absorption(spark, data_root, which):
    d = f"{data_root}/{which}"
    _, _, decisions, _ = _brute_institutions(spark, d)
    got = {r.survey_name: (r.created, r.resolved_name)
           for r in R.resolve_new_institutions(spark, d).collect()}
    assert got == decisions


def test_absorption_example_chain(spark):
    # Names made up for the test, in landing order.
    rows = [("Institut National Supérieur A", 1), ("Institut National Supérieur Nord", 2),
            ("Nord", 3), ("Institut National", 4), ("nord", 5)]
    names = spark.createDataFrame(rows, "survey_name string, ord int")
    got = {r.survey_name: (r.created, r.resolved_name) for r in absorb_new_names(names).collect()}
    assert got == _absorb([n for n, _ in rows])
    assert got["Institut National Supérieur Nord"] == (False, "Institut National Supérieur A")
    assert got["Nord"] == (True, "Nord")


def test_names_that_begin_alike_share_one_decision(spark):
    # Names made up for the test: two long common beginnings, one of them inside an earlier name.
    one, two = "Université de la Côte Nord", "École supérieure des métiers"
    names = [f"Antenne {one} 0", *(f"{one} {i}" for i in range(20)), *(f"{two} {i}" for i in range(20)),
             f"L'{two}", two.upper(), ""]
    rows = spark.createDataFrame([(n, i) for i, n in enumerate(names)] + [(None, 99)], "survey_name string, ord int")
    got = {r.survey_name: (r.created, r.resolved_name) for r in absorb_new_names(rows).collect()}
    assert got == _absorb(names)


def test_containment_pairs_equal_all_pairs_check(spark):
    # Strings made up for the test: short, empty, accented, repeated and wildcard-like.
    texts = ["université de lyon", "iut", "a", "", "lycée 100%", "école_centrale", "ab", "ba",
             "université", "ecole", "école"]
    pats = ["univ", "iut", "a", "", "100%", "_c", "b", "école", "zz", "ersité de"]
    p = spark.createDataFrame(list(enumerate(pats)), "pid int, pattern string")
    t = spark.createDataFrame(list(enumerate(texts)), "tid int, text string")
    got = {(r.pid, r.tid) for r in containment_pairs(p, t).collect()}
    want = {(i, j) for i, a in enumerate(pats) for j, b in enumerate(texts) if a in b}
    assert got == want


def _components(names):
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in names:
        for b in names:
            if a != b and b[:25].lower() in a.lower():
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[ra] = rb
    groups = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        label = min(members)
        for m in members:
            out[m] = (label, len(members))
    return out


def test_name_clusters_equal_union_find(spark, sf001):
    stored = [r.nom for r in spark.read.parquet(f"{sf001}/institutions.parquet").collect()]
    survey = [r.nom_etab for r in I.staged_surveys(spark, sf001).collect()]
    names = sorted(set(stored) | set(survey))
    got = {r.name: (r.cluster, r.cluster_size) for r in R.institution_name_clusters(spark, sf001).collect()}
    assert got == _components(names)


def test_linked_components_of_a_chain(spark):
    # Names made up for the test: a chain linked only through its middle name.
    names = spark.createDataFrame([("Alpha Beta",), ("Beta",), ("Beta Gamma",), ("Delta",)], "name string")
    got = {r.name: (r.cluster, r.cluster_size) for r in linked_components(names).collect()}
    assert got == {"Alpha Beta": ("Alpha Beta", 3), "Beta": ("Alpha Beta", 3),
                   "Beta Gamma": ("Alpha Beta", 3), "Delta": ("Delta", 1)}


def test_level_collisions_equal_brute_force(spark, sf001):
    lines, _, _, inst_of = _brute_institutions(spark, sf001)
    acc = {}
    for r in lines:
        k = (inst_of[r.nom_etab], r.discipline)
        first, m, lic = acc.get(k, (r.niveau, 0, 0))
        acc[k] = (first, m + (r.niveau == "Master"), lic + (r.niveau == "Licence Pro"))
    want = {k: v for k, v in acc.items() if v[1] > 0 and v[2] > 0}
    got = {(r.institution, r.discipline): (r.first_level, r.master_lines, r.licence_lines)
           for r in R.level_collision_report(spark, sf001).collect()}
    assert got == want and len(got) > 0


def _half_up(x, places):
    if x is None:
        return None
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _survey_ok(r):
    if r.annee is None or r.annee < 2010:
        return False
    rep, sal = _half_up(r.nb_repondants, 0), _half_up(r.salaire_median, 0)
    if rep is not None and (rep < 0 or not -2**31 <= rep < 2**31):
        return False
    if sal is not None and (sal <= 0 or not -2**31 <= sal < 2**31):
        return False
    for c in (r.taux_insertion, r.pct_cadre, r.pct_temps_plein):
        v = _half_up(c, 2)
        if v is not None and not 0 <= v <= 100:
            return False
    return True


def _dec(x):
    return None if x is None else Decimal(repr(_half_up(x, 2))).quantize(Decimal("0.01"))


def _int(x):
    return None if x is None else int(_half_up(x, 0))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_survey_load_equals_row_by_row_loading(spark, data_root, which):
    d = f"{data_root}/{which}"
    lines, _, _, inst_of = _brute_institutions(spark, d)
    camps = sorted((c.annee, c.id_campagne) for c in spark.read.parquet(f"{d}/campaigns.parquet").collect())

    def nearest(y):
        return min(camps, key=lambda c: (abs(y - c[0]), c[0]))[0]

    progs = spark.read.parquet(f"{d}/programmes.parquet").collect()
    camp_year = {c.id_campagne: c.annee for c in spark.read.parquet(f"{d}/campaigns.parquet").collect()}
    prog_key = {p.id_form: (str(p.id_etab), p.libelle) for p in progs}
    facts = {}
    for o in spark.read.parquet(f"{d}/outcome_stats.parquet").collect():
        k = prog_key.get(o.id_form)
        if k is None or o.id_campagne not in camp_year:
            continue
        facts[(k[0], k[1], camp_year[o.id_campagne])] = (o.taux_emploi_18m, o.pct_emploi_cadre, o.pct_cdi,
                                                         o.pct_temps_plein, o.salaire_median,
                                                         o.nb_repondants)
    for r in lines:
        if r.annee is None or r.annee < 2010 or not _survey_ok(r):
            continue
        k = (inst_of[r.nom_etab], r.discipline, nearest(r.annee))
        cdi = facts[k][2] if k in facts else None
        facts[k] = (_dec(r.taux_insertion), _dec(r.pct_cadre), cdi, _dec(r.pct_temps_plein),
                    _int(r.salaire_median), _int(r.nb_repondants))
    got = {(r.institution, r.libelle, r.annee): (r.taux_emploi_18m, r.pct_emploi_cadre, r.pct_cdi,
                                                 r.pct_temps_plein, r.salaire_median, r.nb_repondants)
           for r in L.load_surveys(spark, d).collect()}
    assert got == facts


def test_survey_programmes_keep_stored_level_and_take_first_level_when_new(spark, sf001):
    lines, _, _, inst_of = _brute_institutions(spark, sf001)
    got = {(r.institution, r.libelle): (r.niveau, r.is_new)
           for r in R.resolve_survey_programmes(spark, sf001).collect()}
    stored = {(str(p.id_etab), p.libelle): p.niveau
              for p in spark.read.parquet(f"{sf001}/programmes.parquet").collect()}
    for k, lv in stored.items():
        assert got[k] == (lv, False)
    firsts = {}
    for r in lines:
        if r.annee is not None and r.annee >= 2010:
            firsts.setdefault((inst_of[r.nom_etab], r.discipline), r.niveau)
    for k, lv in firsts.items():
        if k not in stored:
            assert got[k] == (lv, True)
    assert len(got) == len(set(stored) | set(firsts))
