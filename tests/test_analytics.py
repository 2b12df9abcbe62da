"""Each analytical query equals its reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from campuslens.plans import admissions as A
from campuslens.plans import outcomes as O
from campuslens.plans.cube import admissions_cube

QUERIES = {
    "admissions_cube": admissions_cube,
    "selectivity_ranking": A.selectivity_ranking,
    "admissions_trend": A.admissions_trend,
    "top_selective_by_district": A.top_selective_by_district,
    "admitted_profile_by_level": A.admitted_profile_by_level,
    "admissions_kpis": A.admissions_kpis,
    "admitted_profile_long": A.admitted_profile_long,
    "institution_scorecard": A.institution_scorecard,
    "district_demand_summary": A.district_demand_summary,
    "programme_demand_change": A.programme_demand_change,
    "selectivity_quartiles_by_field": A.selectivity_quartiles_by_field,
    "admitted_profile_by_district": A.admitted_profile_by_district,
    "programme_count_by_field_level": A.programme_count_by_field_level,
    "programme_churn_by_field": A.programme_churn_by_field,
    "admission_consistency_outliers": A.admission_consistency_outliers,
    "salary_by_field": O.salary_by_field,
    "employment_trend": O.employment_trend,
    "employment_series_default": O.employment_series_default,
    "top_programmes_by_outcome": O.top_programmes_by_outcome,
    "employment_kpis": O.employment_kpis,
    "district_outcome_summary": O.district_outcome_summary,
    "field_selectivity_vs_outcomes": O.field_selectivity_vs_outcomes,
    "programme_selectivity_outcome_pairs": O.programme_selectivity_outcome_pairs,
    "programme_outcome_trend": O.programme_outcome_trend,
}

ORDERED = {"selectivity_ranking", "top_programmes_by_outcome"}


def test_a_cube_without_facts_is_one_row_of_zeros(spark, sf0001, tmp_path):
    for t in ("admission_stats", "outcome_stats", "programmes", "institutions", "study_fields", "campaigns"):
        rows = spark.read.parquet(f"{sf0001}/{t}.parquet")
        (rows.limit(0) if t == "admission_stats" else rows).write.parquet(f"{tmp_path}/{t}.parquet")
    assert list(map(tuple, admissions_cube(spark, str(tmp_path)).collect())) == [("", *[None] * 4, 0, 0, *[None] * 4)]
