"""The warehouse star: facts, programmes, institutions and two small dimensions.

``study_fields`` and ``campaigns`` are bounded by their constraints (twelve seeded
fields; one row per year 2018-2030), so broadcasting them is safe at any scale.
``programmes`` and ``institutions`` grow with the data, so their join strategy is
left to adaptive execution, which broadcasts them only when their measured size
is below the broadcast threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.sources import read_table


@dataclass(frozen=True)
class Star:
    admission_stats: DataFrame
    outcome_stats: DataFrame
    programmes: DataFrame
    institutions: DataFrame
    study_fields: DataFrame
    campaigns: DataFrame

    def fields(self) -> DataFrame:
        """Field id, label and sector, broadcast."""
        return F.broadcast(self.study_fields.select(
            "id_domaine", F.col("libelle").alias("domaine"), "secteur"))

    def campaign_years(self, annee: int | None = None) -> DataFrame:
        """Campaign id and year, optionally one year, broadcast."""
        c = self.campaigns.select("id_campagne", "annee")
        if annee is not None:
            c = c.filter(F.col("annee") == F.lit(annee))
        return F.broadcast(c)


def load_star(spark: SparkSession, data_dir: str) -> Star:
    names = ("admission_stats", "outcome_stats", "programmes", "institutions", "study_fields",
             "campaigns")
    return Star(*(read_table(spark, data_dir, n) for n in names))
