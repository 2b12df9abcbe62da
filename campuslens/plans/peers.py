"""Programmes to compare a programme with: those of its field and level that admit alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.operators.nearest import nearest_in_group
from campuslens.plans.star import load_star

PROFILE = ["taux_acces", "pct_femmes", "pct_boursiers", "pct_mention_tb"]


def comparable_programmes(spark: SparkSession, data_dir: str, annee: int = 2023, k: int = 5) -> DataFrame:
    """The ``k`` most alike programmes of each programme of a campaign, nearest first.

    Alike are programmes of one field and level whose access rate and shares of women,
    grant holders and top honours differ least, by the sum of squared differences.
    Programmes without one of these figures or without a field are left out.
    """
    s = load_star(spark, data_dir)
    rows = (s.admission_stats.join(s.campaign_years(annee), "id_campagne")
            .join(s.programmes.select("id_form", "id_domaine", "niveau").hint("merge"), "id_form")
            .dropna(subset=["id_domaine", *PROFILE]))
    hundredths = rows.select("id_form", "id_domaine", "niveau", *[(F.col(c) * 100).cast("int").alias(c) for c in PROFILE])
    near = nearest_in_group(hundredths, ["id_domaine", "niveau"], PROFILE, "id_form", k)
    return near.select(F.col("id").alias("id_form"), "rang", F.col("peer").alias("peer_id_form"),
                       (F.col("distance2").cast("decimal(12,0)") / 10000).cast("decimal(12,4)").alias("distance"))
