"""Learned survey links: held-out share, namesakes, cut names, repeatability."""

from __future__ import annotations

import glob

from campuslens.plans.linking import learn_links, link_survey_institutions


def test_links_are_right_for_most_held_out_lines_and_beat_the_name_rule(spark, sf001, tmp_path):
    links = link_survey_institutions(spark, sf001, str(tmp_path / "a"))
    report = spark.read.parquet(*glob.glob(f"{tmp_path}/a/*/*/held_out")).first()
    assert report.lines > 50 and report.linked_rightly >= max(0.65, report.matched_rightly)
    stored = {r.id_etab for r in spark.read.parquet(f"{sf001}/institutions.parquet").collect()}
    rows = links.collect()
    assert {r.id_etab for r in rows} <= stored | {None}
    assert len({(r.survey_name, r.academie) for r in rows}) == len(rows)
    assert all(r.id_etab is None for r in rows if r.survey_name == "Inconnu")
    assert links.exceptAll(link_survey_institutions(spark, sf001, str(tmp_path / "b"))).count() == 0


def test_namesakes_are_told_apart_by_district_and_cut_names_are_completed(spark):
    # Names made up for the test.
    stored = [(1, "Lycée du Parc", "Nord"), (2, "Lycée du Parc", "Sud"), (3, "Institut des Mines", "Nord"),
              (4, "École de la Mer", "Sud"), (5, "École des Arts", "Sud")]
    institutions = spark.createDataFrame(stored, "id_etab long, nom string, academie string")
    lines = [(nom if fold else nom.upper(), place, i, fold, 5) for i, nom, place in stored for fold in (0, 1)]
    lines += [("Institut des Mi", "Nord", 3, 0, 4), ("École de la M", "Sud", 4, 0, 4)]
    coded = spark.createDataFrame(lines, "name string, academie string, true_id long, fold int, n long")
    asked = {("lycée du parc", "Nord"): 1, ("LYCÉE DU PARC", "Sud"): 2, ("Institut des", "Nord"): 3,
             ("École de la Mer - site de Port", "Sud"): 4, ("Zoo", "Nord"): None, ("Zoo", None): None}
    names = spark.createDataFrame(list(asked), "name string, academie string")
    got = {(r.name, r.academie): r.id_etab for r in learn_links(names, coded, institutions).collect()}
    assert got == asked
    untaught = learn_links(names, coded.limit(0), institutions).collect()
    assert len(untaught) == len(asked) and all(r.id_etab is None for r in untaught)
