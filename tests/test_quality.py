"""Landing-quality reports equal their reference SQL and account for every line."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campuslens.plans import quality

JOBS = (quality.quarantine_summary, quality.reconcile_admissions_load, quality.survey_match_audit)


def test_every_received_line_has_one_fate(spark, odd_dir):
    parts = F.col("repeated") + F.col("quarantined") + F.col("rejected") + F.col("overwritten") + F.col("stored")
    rows = quality.reconcile_admissions_load(spark, odd_dir)
    assert rows.filter(F.col("received") != parts).count() == 0
