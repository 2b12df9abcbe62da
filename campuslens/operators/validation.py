"""Checks of staged lines against the warehouse constraints.

Values are rounded as the warehouse stores them (counts to whole numbers,
percentages to two places, half away from zero) before they are checked, so a
rate of 100.004 passes while 100.005 fails.  Each line gets the sorted list of
rules it breaks; a line breaking none is accepted.  NULL breaks nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.functions.numeric import in_int_range

ADMISSION_COUNTS = ("capacite", "nb_voeux", "nb_admis")
ADMISSION_PERCENTAGES = ("taux_acces", "pct_femmes", "pct_boursiers", "pct_mention_tb")
SURVEY_PERCENTAGES = ("taux_insertion", "pct_cadre", "pct_temps_plein")
MIN_SURVEY_YEAR = 2010


def rounded_count(c: str) -> Column:
    return F.round(F.col(c), 0)


def rounded_pct(c: str) -> Column:
    return F.round(F.col(c), 2)


def _out_of_range(x: Column, lo: float, hi: float) -> Column:
    return (x < lo) | (x > hi)


def _rule_list(named: dict[str, Column]) -> Column:
    """Sorted names of the rules whose condition is true (NULL conditions break nothing)."""
    return F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in sorted(named.items())
    ]))


def admission_rules(staged: DataFrame) -> Column:
    """Sorted rule names broken by a staged admissions line."""
    r = {c: rounded_count(c) for c in ADMISSION_COUNTS}
    named = {
        "capacite_positive": r["capacite"] <= 0,
        "nb_voeux_nonnegative": r["nb_voeux"] < 0,
        "nb_admis_nonnegative": r["nb_admis"] < 0,
        "int_range": ~in_int_range(r["capacite"]) | ~in_int_range(r["nb_voeux"])
        | ~in_int_range(r["nb_admis"]),
    }
    for c in ADMISSION_PERCENTAGES:
        named[f"{c}_range"] = _out_of_range(rounded_pct(c), 0.0, 100.0)
    return _rule_list(named)


def validate_admissions(staged: DataFrame) -> DataFrame:
    """Staged admissions rows with ``rules`` and ``accepted``."""
    return (staged.withColumn("rules", admission_rules(staged))
            .withColumn("accepted", F.size("rules") == 0))


def survey_rules() -> Column:
    """Sorted rule names broken by a staged survey line."""
    rep = rounded_count("nb_repondants")
    sal = rounded_count("salaire_median")
    named = {
        "annee_missing_or_early": F.col("annee").isNull() | (F.col("annee") < MIN_SURVEY_YEAR),
        "nb_repondants_nonnegative": rep < 0,
        "salaire_median_positive": sal <= 0,
        "int_range": ~in_int_range(rep) | ~in_int_range(sal),
    }
    for c in SURVEY_PERCENTAGES:
        named[f"{c}_range"] = _out_of_range(rounded_pct(c), 0.0, 100.0)
    return _rule_list(named)


def validate_surveys(staged: DataFrame) -> DataFrame:
    """Staged survey rows with ``rules`` and ``accepted``."""
    return (staged.withColumn("rules", survey_rules())
            .withColumn("accepted", F.size("rules") == 0))


def stored_counts(c: str) -> Column:
    """A validated count as the warehouse stores it."""
    return rounded_count(c).cast("int")


def stored_pct(c: str) -> Column:
    """A validated percentage as the warehouse stores it."""
    return rounded_pct(c).cast("decimal(5,2)")
