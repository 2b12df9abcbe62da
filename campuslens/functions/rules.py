"""Ordered keyword rules that type institutions and classify tracks and disciplines.

Each rule list is tried in order on lower-cased text (NULL read as empty); the
first rule with a keyword that occurs as a literal substring wins.  Accents
count, so 'médecine' does not contain 'medecine'.  A rule list becomes one
``CASE WHEN`` expression, evaluated natively per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Degree level from the aggregated admissions track: (keywords, level), first match wins.
LEVEL_RULES = (
    (("master",), "Master"),
    (("licence pro",), "Licence Pro"),
    (("licence",), "Licence"),
    (("but",), "BUT"),
    (("bts",), "BTS"),
    (("cpge",), "CPGE"),
)
LEVEL_DEFAULT = "Autre"

# Field of study (study_fields code) from the aggregated admissions track.
TRACK_FIELD_RULES = (
    (("info", "miage"), "INFO"),
    (("droit",), "DROIT"),
    (("gestion", "management"), "ECO-GEST"),
    (("sante", "santé", "medecine"), "SANTE"),
    (("lettr", "langue"), "LETTR"),
    (("psycho", "socio"), "SHS"),
    (("math",), "MATH"),
    (("physique", "chimie"), "PHYS-CHIM"),
    (("biolog",), "BIO"),
    (("ingenieur", "ingénieur", "industriel"), "SCI-ING"),
)
TRACK_FIELD_DEFAULT = "AUTRE"

# Field of study from a survey discipline followed by one space.
DISCIPLINE_FIELD_RULES = (
    (("info", "miage"), "INFO"),
    (("droit",), "DROIT"),
    (("deg", "gestion", "eco"), "ECO-GEST"),
    (("sante", "santé"), "SANTE"),
    (("lettr", "langue"), "LETTR"),
    (("shs", "psycho", "socio"), "SHS"),
    (("math",), "MATH"),
    (("phy", "chim"), "PHYS-CHIM"),
    (("bio",), "BIO"),
)
DISCIPLINE_FIELD_DEFAULT = "AUTRE"

INSTITUTION_TYPES = (
    "Université", "IUT", "BTS", "CPGE", "École ingénieur", "École commerce", "Institut", "Autre",
)


def _lowered(c: Column) -> Column:
    return F.lower(F.coalesce(c, F.lit("")))


def first_match(text: Column, rules: Sequence[tuple[Sequence[str], str]], default: str) -> Column:
    """The label of the first rule with a keyword contained in ``text``."""
    expr = None
    for keywords, label in rules:
        cond = None
        for k in keywords:
            hit = text.contains(k)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def track_level(track: Column) -> Column:
    """Degree level of an aggregated admissions track."""
    return first_match(_lowered(track), LEVEL_RULES, LEVEL_DEFAULT)


def track_field(track: Column) -> Column:
    """Field code of an aggregated admissions track."""
    return first_match(_lowered(track), TRACK_FIELD_RULES, TRACK_FIELD_DEFAULT)


def discipline_field(discipline: Column) -> Column:
    """Field code of a survey discipline (the lower-cased text plus one space)."""
    return first_match(F.concat(_lowered(discipline), F.lit(" ")), DISCIPLINE_FIELD_RULES,
                       DISCIPLINE_FIELD_DEFAULT)


def institution_type(name: Column, track: Column) -> Column:
    """Institution type from its name and the aggregated track of its first line."""
    n = _lowered(name)
    f = _lowered(track)
    return (
        F.when(n.contains("iut") | n.contains("i.u.t") | f.contains("but"), "IUT")
        .when(f.contains("bts"), "BTS")
        .when(f.contains("cpge") | n.contains("prepa"), "CPGE")
        .when(n.contains("univ"), "Université")
        .otherwise("Autre")
    )
