"""A refresh serves the datasets of the dashboard and replaces those of the one before."""

from __future__ import annotations

from campuslens.plans import admissions, dashboard


def test_a_second_refresh_replaces_the_first(spark, sf0001, tmp_path):
    reports = [sorted(map(tuple, dashboard.refresh_dashboard_data(spark, sf0001, str(tmp_path)).collect()))
               for _ in range(2)]
    assert reports[0] == reports[1] and len(reports[0]) == 4 * 3 + 5
    counts = {(name, annee): n for name, annee, n in reports[1]}
    served = dashboard.served_dataset(spark, "selectivity_ranking", str(tmp_path))
    wanted = admissions.selectivity_ranking(spark, sf0001, annee=2022)
    got = served.filter("annee = 2022").select(wanted.columns)
    assert counts["selectivity_ranking", 2022] == got.count() > 0
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, wanted.collect()))
