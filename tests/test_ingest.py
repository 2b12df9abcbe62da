"""Staging, guard, validation, counters and line audits equal their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from campuslens.plans import ingest as I
from campuslens.plans import resolution as R
from tests.landed import write_landed

JOBS = {
    "stage_admission_lines": I.stage_admission_lines,
    "stage_survey_lines": I.stage_survey_lines,
    "validate_admission_lines": I.validate_admission_lines,
    "admission_load_counters": I.admission_load_counters,
    "survey_load_counters": I.survey_load_counters,
    "source_guard": I.source_guard,
    "duplicate_delivery_report": I.duplicate_delivery_report,
    "late_landed_lines": I.late_landed_lines,
    "campaign_mismatch_lines": I.campaign_mismatch_lines,
    "institution_name_drift": I.institution_name_drift,
    "classify_tracks": I.classify_tracks,
    "classify_survey_disciplines": I.classify_survey_disciplines,
    "nearest_campaign": I.nearest_campaign,
    "survey_campaign_mapping_counts": I.survey_campaign_mapping_counts,
    "match_survey_institutions": R.match_survey_institutions,
}


def test_outcomes_are_written_side_by_side(spark, tmp_path, monkeypatch):
    """A task that may keep no more files open than there are outcomes sorts its lines first."""
    folder = write_landed(spark, str(tmp_path), [{"line_no": 1, "uai": "0750001A"}, {"line_no": 2, "uai": "none"}])
    name, allowed = "spark.sql.maxConcurrentOutputFileWriters", []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet",
                        lambda self, path: allowed.append(int(spark.conf.get(name))) or write(self, path))
    before = spark.conf.get(name)
    I.stage_admission_lines(spark, folder, str(tmp_path / "staging"))
    outcomes = [p for p in (tmp_path / "staging").iterdir() if p.name.startswith("outcome=")]
    assert allowed[0] > len(outcomes) == 2
    assert spark.conf.get(name) == before
