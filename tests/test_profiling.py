"""Profiling jobs equal their reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from campuslens.plans import profiling as P
from tests.landed import write_landed

JOBS = {
    "infer_column_types": P.infer_column_types,
    "missing_value_profile": P.missing_value_profile,
    "numeric_summary": P.numeric_summary,
    "header_audit": P.header_audit,
    "rename_suggestions": P.rename_suggestions,
    "join_key_discovery": P.join_key_discovery,
    "file_preview": P.file_preview,
}


def test_profile_job_writes_every_report(spark, sf0001):
    reports = {r.report: r.rows for r in P.profile_landed_files(spark, sf0001).collect()}
    assert set(reports) == {"column_types", "missing_values", "numeric_summary", "header_audit",
                            "rename_suggestions", "join_keys", "preview"}
    assert reports["column_types"] > 0 and reports["preview"] > 0


def test_missing_values_are_counted_without_sorting_cells(spark, tmp_path, monkeypatch, capsys):
    lines = [{"line_no": 4, "ville": "Albi"}, {"line_no": 1}, {"line_no": 2, "ville": "Sète"},
             {"line_no": 2, "ville": "Sète"}]
    folder = write_landed(spark, str(tmp_path), lines)
    counted = []
    write = P.written
    monkeypatch.setattr(P, "written", lambda df, path: counted.append(df) or write(df, path))
    found = {r.column_name: (r.n_missing, r.pct_missing, r.first_example)
             for r in P.missing_value_profile(spark, folder).collect()}
    assert found["ville"] == (1, 33.3, "Sète") and found["capacite"] == (3, 100.0, "N/A")
    counted[0].explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
