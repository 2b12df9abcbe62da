"""Warehouse maintenance: dimension extraction, fact upserts, volumes, audits and deletes.

The warehouse is six Parquet tables.  Loads never modify a table in place:
each load reads the stored tables, computes the new state and writes it to a
new folder.  Insert-if-absent keeps the stored row (``left_anti`` on the natural
key); an upsert replaces the stored measures of a key with the batch's winner.

New rows get ids hashed from their natural key, so a rerun over the same input
produces the same ids and the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.functions.rules import institution_type, track_field, track_level
from campuslens.operators.validation import stored_counts, stored_pct

LABEL_DEFAULT = "Non renseigne"
NAME_CHARS = 255
PLACE_CHARS = 100

ADMISSION_FACT_COUNTS = ("capacite", "nb_voeux", "nb_admis")
ADMISSION_FACT_PCTS = ("taux_acces", "pct_mention_tb", "pct_boursiers", "pct_femmes")
OUTCOME_FACT_MEASURES = ("taux_emploi_18m", "pct_emploi_cadre", "pct_cdi", "pct_temps_plein",
                         "salaire_median", "nb_repondants")


def institution_id(uai: Column) -> Column:
    return F.xxhash64(F.lit("institution"), uai)


def programme_id(id_etab: Column, libelle: Column) -> Column:
    return F.xxhash64(F.lit("programme"), id_etab, libelle)


def fact_id(kind: str, id_form: Column, id_campagne: Column) -> Column:
    return F.xxhash64(F.lit(kind), id_form, id_campagne)


def programme_label(c: Column) -> Column:
    """The programme label of a line: the detailed track, 'Non renseigne' if missing, cut to 255."""
    return F.substring(F.coalesce(c, F.lit(LABEL_DEFAULT)), 1, NAME_CHARS)


def new_institutions(lines: DataFrame, institutions: DataFrame) -> DataFrame:
    """One institution per code that is not stored, described by its first line, ``first_line``.

    ``lines`` are staged admissions rows with a source order ``ord``.
    """
    first = lines.groupBy("uai").agg(F.min_by(F.struct(
        "nom_etab", "ville", "dept_lib", "region", "academie", "filiere_agregee", "ord"), "ord").alias("f"))

    def cut(c: str) -> Column:
        return F.substring(F.col(f"f.{c}"), 1, PLACE_CHARS)

    return first.join(institutions.select("uai"), "uai", "left_anti").select(
        institution_id(F.col("uai")).alias("id_etab"),
        "uai",
        F.substring(F.coalesce(F.col("f.nom_etab"), F.lit("")), 1, NAME_CHARS).alias("nom"),
        cut("ville").alias("ville"),
        cut("dept_lib").alias("departement"),
        cut("region").alias("region"),
        cut("academie").alias("academie"),
        institution_type(F.col("f.nom_etab"), F.col("f.filiere_agregee")).alias("type_etab"),
        F.col("f.ord").alias("first_line"))


def extract_institutions(lines: DataFrame, institutions: DataFrame) -> DataFrame:
    """Stored institutions plus the new ones of ``lines``, told apart by ``is_new``."""
    new = new_institutions(lines, institutions).drop("first_line").withColumn("is_new", F.lit(True))
    return institutions.withColumn("is_new", F.lit(False)).unionByName(new)


def extract_programmes(lines: DataFrame, institutions: DataFrame, programmes: DataFrame,
                       study_fields: DataFrame) -> DataFrame:
    """Stored programmes plus one per unseen (institution, label), typed by its first line.

    Returns the programmes table columns plus ``uai``, ``field_code`` and ``is_new``.
    """
    codes = F.broadcast(study_fields.select("id_domaine", F.col("code").alias("field_code")))
    etab = institutions.select("id_etab", "uai")
    stored = (programmes.join(etab, "id_etab", "left").join(codes, "id_domaine", "left")
              .withColumn("is_new", F.lit(False)))
    first = (lines.withColumn("libelle", programme_label(F.col("filiere_detaillee")))
             .groupBy("uai", "libelle").agg(F.min_by("filiere_agregee", "ord").alias("f")))
    new = (first.join(etab, "uai")
           .join(stored.select("id_etab", "libelle"), ["id_etab", "libelle"], "left_anti")
           .select("uai", "id_etab", "libelle",
                   track_level(F.col("f")).alias("niveau"),
                   track_field(F.col("f")).alias("field_code"))
           .join(F.broadcast(study_fields.select(F.col("code").alias("field_code"), "id_domaine")),
                 "field_code", "left")
           .select(programme_id(F.col("id_etab"), F.col("libelle")).alias("id_form"), "id_etab",
                   "id_domaine", "libelle", "niveau", "uai", "field_code",
                   F.lit(True).alias("is_new")))
    return stored.unionByName(new, allowMissingColumns=True)


def admission_winners(accepted: DataFrame) -> DataFrame:
    """The last accepted line per (uai, label, campaign) with its measures as stored.

    ``accepted`` are validated staged rows with ``ord`` and ``id_campagne``.
    """
    measures = F.struct(*[stored_counts(c).alias(c) for c in ADMISSION_FACT_COUNTS],
                        *[stored_pct(c).alias(c) for c in ADMISSION_FACT_PCTS])
    return (accepted.withColumn("libelle", programme_label(F.col("filiere_detaillee")))
            .withColumn("m", measures)
            .groupBy("uai", "libelle", "id_campagne").agg(F.max_by("m", "ord").alias("m"))
            .select("uai", "libelle", "id_campagne", "m.*"))


def upsert_facts(stored: DataFrame, winners: DataFrame, key: list[str], id_col: str, kind: str,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Stored facts with the measures of ``key`` replaced by the winners, plus new winners.

    ``winners`` carries ``key`` and the measures; measures listed in ``keep`` keep
    their stored value (NULL for a new fact).
    """
    measures = [c for c in stored.columns if c not in (id_col, *key)]
    new = winners.select(*key, F.struct(*[m for m in measures if m not in keep]).alias("new"))
    now = {m: F.col(m) if m in keep else F.when(F.col("new").isNull(), F.col(m)).otherwise(F.col(f"new.{m}"))
           for m in measures}
    return stored.join(new, key, "full_outer").select(
        F.coalesce(F.col(id_col), fact_id(kind, *[F.col(k) for k in key])).alias(id_col), *key,
        *[value.alias(m) for m, value in now.items()])


def table_volumes(spark, tables: dict[str, DataFrame | None]) -> DataFrame:
    """(table_name, row_count) for each table; NULL for a table that could not be read."""
    parts = []
    for name, df in tables.items():
        if df is None:
            parts.append(spark.createDataFrame([(name,)], "table_name string")
                         .select("table_name", F.lit(None).cast("bigint").alias("row_count")))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
