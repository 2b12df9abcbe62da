"""Learned jobs: hold-out accuracy of the field classifier, shape of the profile segments."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from campuslens.plans import learn as M


def test_field_classifier_beats_the_accuracy_bar_on_held_out_programmes(spark, sf001, tmp_path):
    out = M.learn_field_classifier(spark, sf001, out_dir=str(tmp_path / "a"))
    progs = spark.read.parquet(f"{sf001}/programmes.parquet")
    assert out.count() == progs.count()
    held = out.join(progs, "id_form").filter("id_domaine IS NOT NULL AND pmod(id_form, 10) < 2")
    acc = held.agg(F.avg((F.col("predicted_field") == F.col("id_domaine")).cast("double"))).first()[0]
    assert acc >= 0.85
    fields = {r.id_domaine for r in spark.read.parquet(f"{sf001}/study_fields.parquet").collect()}
    assert {r.predicted_field for r in out.select("predicted_field").distinct().collect()} <= fields
    report = spark.read.parquet(str(tmp_path / "a" / "holdout_accuracy")).first()
    assert abs(report.accuracy - acc) < 1e-12


def test_same_training_rows_give_the_same_predictions(spark, sf0001, tmp_path):
    one = M.learn_field_classifier(spark, sf0001, out_dir=str(tmp_path / "a"))
    two = M.learn_field_classifier(spark, sf0001, out_dir=str(tmp_path / "b"))
    assert one.exceptAll(two).count() == 0


def test_profile_segments_cover_every_fact_of_the_campaign(spark, sf001):
    seg = M.cluster_admitted_profiles(spark, sf001, k=4)
    facts = (spark.read.parquet(f"{sf001}/admission_stats.parquet")
             .join(spark.read.parquet(f"{sf001}/campaigns.parquet"), "id_campagne")
             .filter("annee = 2023"))
    assert seg.count() == facts.count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(4))
    assert seg.filter(F.col("distance").isNull() | (F.col("distance") < 0)).count() == 0


def test_every_programme_is_in_the_segment_with_the_nearest_centre(spark, sf001):
    names = list(M.PROFILE_FEATURES)
    seg = M.cluster_admitted_profiles(spark, sf001, k=4).toPandas()
    x = seg[names].astype(float)
    x = x.fillna(x.median(skipna=True))
    x = ((x - x.mean()) / x.std()).to_numpy()
    centres = np.array([x[seg["segment"] == k].mean(axis=0) for k in range(4)])
    distance = np.linalg.norm(x[:, None] - centres, axis=2)
    own = distance[np.arange(len(x)), seg["segment"]]
    assert (own <= distance.min(axis=1) + 0.05).all()
    assert np.allclose(own, seg["distance"], atol=0.05)
