"""Warehouse loads: reset, admissions, surveys, the full run, volumes, audits and deletes.

A load reads the tables it changes, writes their new state below a fresh run folder and
returns the resulting ``Warehouse``, in which all other tables, and the facts of campaigns
without new lines, keep their files.  A load that is given a ``warehouse_dir`` builds on the
state registered there and registers its own when it is complete.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.operators import staging as st
from campuslens.operators import warehouse as wh
from campuslens.operators.resolve import nearest_campaigns
from campuslens.operators.validation import stored_counts, stored_pct, validate_admissions, validate_surveys
from campuslens.plans.ingest import admission_source_order, guarded_files
from campuslens.plans.resolution import (
    created_institutions,
    decide_new_names,
    survey_programmes,
    match_names,
    survey_source_order,
)
from campuslens.session import new_run_dir, shared_root, written
from campuslens.sources import WAREHOUSE_TABLES, read_lines, read_table
from campuslens.sources.warehouse_state import Warehouse

log = logging.getLogger(__name__)

DEFAULT_YEARS = (2021, 2022, 2023)
MIN_SURVEY_YEAR = 2010


def _write(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def _facts_after(spark: SparkSession, warehouse: Warehouse, name: str, winners: DataFrame, out_dir: str,
                 **how) -> dict[int, str]:
    """Upsert ``winners`` into the facts ``name``; the folder of each campaign afterwards.

    Only campaigns with winners are read and written, once the facts are kept by campaign.
    """
    winners = written(winners, f"{out_dir}/{name}_winners")
    touched = [r.id_campagne for r in winners.select("id_campagne").distinct().collect()]
    parts = warehouse.parts.get(name)
    stored = warehouse.read(spark, name, None if parts is None else touched)
    if parts is None:
        touched = [r.id_campagne for r in stored.select("id_campagne").union(
            winners.select("id_campagne")).distinct().collect()]
    if touched:
        facts = wh.upsert_facts(stored, winners, ["id_form", "id_campagne"], **how)
        facts.withColumn("campaign", F.col("id_campagne")).write.mode("errorifexists").partitionBy(
            "campaign").parquet(f"{out_dir}/{name}")
    return (parts or {}) | {c: f"{out_dir}/{name}/campaign={c}" for c in touched}


def _noted(spark: SparkSession, warehouse: Warehouse, new: DataFrame, major: str, out_dir: str) -> str:
    """Add to the notes of when institutions came in those of this load; the path of all notes.

    ``new`` has (id_etab, first_line), the source order of the line that brought it in;
    ``major`` is the first field of that order.
    """
    line = F.col("first_line")
    notes = new.select("id_etab", F.struct(
        F.lit(warehouse.loads + 1).alias("load_no"), line[major].cast("int").alias("major"),
        line["path"].alias("path"), line["file_id"].alias("file_id"), line["line_no"].alias("line_no")).alias("created"))
    if warehouse.created:
        notes = spark.read.parquet(warehouse.created).unionByName(notes)
    return _write(notes, f"{out_dir}/created")


def _in_order(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The institutions, with the line that brought each in where loads have noted it."""
    institutions = warehouse.read(spark, "institutions")
    if warehouse.created is None:
        return institutions
    return institutions.join(spark.read.parquet(warehouse.created), "id_etab", "left")


def reset_tables(spark: SparkSession, data_dir: str, out_dir: str) -> Warehouse:
    """Six empty typed tables, with study_fields and campaigns seeded from ``data_dir``."""
    paths = {}
    for name in WAREHOUSE_TABLES:
        given = read_table(spark, data_dir, name)
        rows = given if name in ("study_fields", "campaigns") else given.limit(0)
        paths[name] = _write(rows, f"{out_dir}/{name}")
    return Warehouse(paths, parts={"admission_stats": {}, "outcome_stats": {}})


def default_warehouse_dir(spark: SparkSession) -> str:
    """The shared warehouse folder of a session, for resets and rebuilds that are given none."""
    return f"{shared_root(spark)}/campuslens/warehouse"


def reset_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Create the six warehouse tables empty, seed fields and campaigns; report their volumes.

    The new tables replace those of earlier loads and resets in ``warehouse_dir``, or in the
    session's shared warehouse folder.  Only complete tables do; the files of earlier ones
    are left for whoever still reads them.
    """
    folder = warehouse_dir or default_warehouse_dir(spark)
    w = reset_tables(spark, data_dir, new_run_dir(spark, "reset_warehouse", folder)).register(spark, folder)
    return wh.table_volumes(spark, {t: w.read(spark, t) for t in WAREHOUSE_TABLES})


def table_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each warehouse table; NULL for a table that cannot be read."""
    tables = {}
    for name in WAREHOUSE_TABLES:
        try:
            df = read_table(spark, data_dir, name)
            df.schema  # resolving the schema fails for a missing or unreadable table
            tables[name] = df
        except Exception as exc:  # an unreadable table is reported, the others still are
            log.error("cannot read warehouse table %s: %s", name, exc)
            tables[name] = None
    return wh.table_volumes(spark, tables)


# ---------------------------------------------------------------- admissions


@dataclass
class AdmissionsLoad:
    warehouse: Warehouse
    counters: DataFrame
    rejected: DataFrame


def load_checked_lines(spark: SparkSession, checked: DataFrame, warehouse: Warehouse,
                       out_dir: str) -> Warehouse:
    """Insert absent institutions and programmes, upsert facts; write the new tables.

    ``checked`` are validated staged lines with ``ord`` and ``id_campagne``.  Only the first
    line of each programme and its last accepted one per campaign have any effect.
    """
    stored = warehouse.read(spark, "institutions")
    new = written(wh.new_institutions(checked, stored), f"{out_dir}/new_institutions")
    created = _noted(spark, warehouse, new, "y", out_dir)
    inst_path = _write(stored.unionByName(new.drop("first_line")), f"{out_dir}/institutions")
    institutions = spark.read.parquet(inst_path)
    programmes = wh.extract_programmes(checked, institutions, warehouse.read(spark, "programmes"),
                                       warehouse.read(spark, "study_fields"))
    prog_path = _write(programmes.select("id_form", "id_etab", "id_domaine", "libelle", "niveau"),
                       f"{out_dir}/programmes")
    programmes = spark.read.parquet(prog_path)

    keys = programmes.join(institutions.select("id_etab", "uai"), "id_etab").select(
        "uai", "libelle", "id_form")
    winners = (wh.admission_winners(checked.filter(F.col("accepted")))
               .join(keys, ["uai", "libelle"]).drop("uai", "libelle"))
    facts = _facts_after(spark, warehouse, "admission_stats", winners, out_dir, id_col="id_ps", kind="admission")
    return warehouse.after_load(
        paths=warehouse.paths | {"institutions": inst_path, "programmes": prog_path}, reports={},
        parts=warehouse.parts | {"admission_stats": facts}, created=created)


def run_admissions_load(spark: SparkSession, data_dir: str, years, warehouse: Warehouse,
                        out_dir: str) -> AdmissionsLoad:
    """Load the admissions lines of ``years`` into ``warehouse``; write the new state.

    Dimensions are extracted from every staged line (rejected ones included), in
    source order, before facts are validated, so a rejected line still adds its
    institution and programme.  The last accepted line of each programme and
    campaign sets every measure of its fact.  Repeated deliveries are identical,
    so they change neither the first nor the last line of a key; they are only
    removed where lines are counted or listed.  Loading several years in one call
    gives the tables of loading them one after the other in year order.
    """
    files = read_table(spark, data_dir, "landed_files")
    headers = read_table(spark, data_dir, "file_headers")
    campaigns = warehouse.read(spark, "campaigns").select(
        "id_campagne", F.col("annee").alias("campaign_year"))
    classified = (st.classify_admission_lines(read_lines(spark, data_dir, "admission_lines"),
                                              files, headers, dedupe=False)
                  .filter(F.col("campaign_year").isin(*years))
                  .join(F.broadcast(campaigns), "campaign_year"))
    quarantine_path = _write(st.quarantined_admissions(classified).distinct(),
                             f"{out_dir}/quarantine")
    staged = (classified.filter(F.size("failed") == 0)
              .join(st.file_side(files.select("file_id", "path"), files), "file_id")
              .withColumn("ord", admission_source_order()))
    checked = validate_admissions(staged)
    checked_path = _write(checked.select(*st.STAGED_ADMISSION_COLUMNS, "path", "ord", "id_campagne",
                                         "rules", "accepted"), f"{out_dir}/checked_lines")
    checked = spark.read.parquet(checked_path)

    new = load_checked_lines(spark, checked, warehouse, out_dir)

    once = checked.select("file_id", "path", "campaign_year", "line_no", "accepted").distinct()
    counters = (once.groupBy("file_id", "path", "campaign_year")
                .agg(F.count_if(F.col("accepted")).alias("ok"),
                     F.count_if(~F.col("accepted")).alias("ko")))
    counters_path = _write(counters, f"{out_dir}/counters")
    rejected_path = _write(checked.filter(~F.col("accepted")).select("file_id", "line_no", "rules")
                           .distinct(), f"{out_dir}/rejected")
    for row in spark.read.parquet(counters_path).toLocalIterator():
        log.info("admissions %s (%s): ok %s, ko %s", row.path, row.campaign_year, row.ok, row.ko)
    new.reports.update(quarantine=quarantine_path, counters=counters_path, rejected=rejected_path)
    return AdmissionsLoad(new, spark.read.parquet(counters_path), spark.read.parquet(rejected_path))


def admission_facts_view(spark: SparkSession, warehouse: Warehouse, annee: int | None = None) -> DataFrame:
    """Facts of one campaign, or of all, keyed by institution code and programme label."""
    c = warehouse.read(spark, "campaigns").select("id_campagne", "annee")
    if annee is not None:
        c = c.filter(F.col("annee") == annee)
    return (warehouse.read(spark, "admission_stats").join(F.broadcast(c), "id_campagne")
            .join(warehouse.read(spark, "programmes").select("id_form", "id_etab", "libelle"), "id_form")
            .join(warehouse.read(spark, "institutions").select("id_etab", "uai"), "id_etab")
            .select("uai", "libelle", F.col("annee").cast("smallint"),
                    *wh.ADMISSION_FACT_COUNTS, *wh.ADMISSION_FACT_PCTS))


def load_admissions(spark: SparkSession, data_dir: str, annee: int = 2023,
                    warehouse_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Load one campaign's admission lines; return that campaign's facts after the load.

    With a ``warehouse_dir`` the load builds on the warehouse there and replaces it;
    otherwise it starts from the tables in ``data_dir`` and leaves them as they are.
    """
    out_dir = new_run_dir(spark, "load_admissions", out_dir or warehouse_dir)
    stored = Warehouse.current(spark, warehouse_dir or data_dir)
    result = run_admissions_load(spark, data_dir, [annee], stored, out_dir).warehouse
    if warehouse_dir:
        result.register(spark, warehouse_dir)
    return admission_facts_view(spark, result, annee)


# ---------------------------------------------------------------- surveys


@dataclass
class SurveyLanding:
    """Landed survey files, their header fields and their lines."""

    files: DataFrame
    headers: DataFrame
    lines: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> "SurveyLanding":
        return cls(read_table(spark, data_dir, "landed_files"), read_table(spark, data_dir, "file_headers"),
                   read_lines(spark, data_dir, "survey_lines"))


def run_survey_load(spark: SparkSession, landing: SurveyLanding, warehouse: Warehouse,
                    out_dir: str) -> Warehouse:
    """Load master then licence survey lines from 2010 into ``warehouse``; write the new state."""
    files, headers = landing.files, landing.headers
    staged = (st.stage_survey_rows(landing.lines, files, headers)
              .join(st.file_side(files.select("file_id", "kind", "path"), files), "file_id")
              .withColumn("ord", survey_source_order()))
    staged_path = _write(staged, f"{out_dir}/staged_lines")
    staged = spark.read.parquet(staged_path)

    matches = match_names(staged, _in_order(spark, warehouse))
    decisions = written(decide_new_names(staged, matches), f"{out_dir}/new_names")
    # Lines before 2010 bring in nothing, but their names may absorb later ones.
    firsts = staged.filter(F.col("annee") >= MIN_SURVEY_YEAR).join(
        decisions.select(F.col("survey_name").alias("nom_etab"), "resolved_name"), "nom_etab").groupBy(
        F.col("resolved_name").alias("nom")).agg(F.min("ord").alias("first_line"))
    created = written(created_institutions(decisions).join(firsts, "nom"), f"{out_dir}/created_institutions")
    notes = _noted(spark, warehouse, created, "k", out_dir)
    institutions = warehouse.read(spark, "institutions")
    inst_path = _write(institutions.unionByName(created.select(*institutions.columns).join(
        institutions.select("uai"), "uai", "left_anti")), f"{out_dir}/institutions")
    names = (matches.join(decisions.select("survey_name", "resolved_name"), "survey_name", "left")
             .join(created.select(F.col("nom").alias("resolved_name"),
                                  F.col("id_etab").alias("created_id")), "resolved_name", "left")
             .select(F.col("survey_name").alias("nom_etab"),
                     F.coalesce("id_etab", "created_id").alias("id_etab"),
                     F.coalesce(F.col("id_etab").cast("string"), F.col("resolved_name"))
                     .alias("institution")))
    lines = staged.filter(F.col("annee") >= MIN_SURVEY_YEAR).join(names, "nom_etab")
    checked = validate_surveys(lines)

    fields = warehouse.read(spark, "study_fields")
    stored_programmes = warehouse.read(spark, "programmes")
    progs = survey_programmes(checked, stored_programmes, fields)
    inst_ids = names.select("institution", "id_etab").distinct()
    new_progs = (progs.filter(F.col("is_new")).join(inst_ids, "institution")
                 .join(F.broadcast(fields.select(F.col("code").alias("field_code"), "id_domaine")),
                       "field_code", "left")
                 .select(wh.programme_id(F.col("id_etab"), F.col("libelle")).alias("id_form"),
                         "id_etab", "id_domaine", "libelle", "niveau"))
    prog_path = _write(stored_programmes.unionByName(new_progs), f"{out_dir}/programmes")
    programmes = spark.read.parquet(prog_path)

    campaign_of = nearest_campaigns(checked.select("annee").distinct(), warehouse.read(spark, "campaigns"))
    measures = F.struct(
        stored_pct("taux_insertion").alias("taux_emploi_18m"),
        stored_pct("pct_cadre").alias("pct_emploi_cadre"),
        stored_pct("pct_temps_plein").alias("pct_temps_plein"),
        stored_counts("salaire_median").alias("salaire_median"),
        stored_counts("nb_repondants").alias("nb_repondants"))
    keyed = (checked.filter(F.col("accepted")).join(campaign_of.select("annee", "id_campagne"), "annee")
             .filter(F.col("id_campagne").isNotNull())
             .withColumnRenamed("discipline", "libelle")
             .join(programmes.select("id_form", "id_etab", "libelle"), ["id_etab", "libelle"]))
    winners = (keyed.withColumn("m", measures).groupBy("id_form", "id_campagne")
               .agg(F.max_by("m", "ord").alias("m")).select("id_form", "id_campagne", "m.*"))
    facts = _facts_after(spark, warehouse, "outcome_stats", winners, out_dir, id_col="id_ins", kind="outcome",
                         keep=("pct_cdi",))

    counters = (validate_surveys(staged).groupBy("file_id", "path")
                .agg(F.count_if(F.col("accepted")).alias("ok"),
                     F.count_if(~F.col("accepted")).alias("ko")))
    counters_path = _write(counters, f"{out_dir}/counters")
    for row in spark.read.parquet(counters_path).toLocalIterator():
        log.info("survey %s: ok %s, ko %s", row.path, row.ok, row.ko)
    return warehouse.after_load(
        paths=warehouse.paths | {"institutions": inst_path, "programmes": prog_path},
        reports={"counters": counters_path, "created_institutions": f"{out_dir}/created_institutions"},
        parts=warehouse.parts | {"outcome_stats": facts}, created=notes)


def outcome_facts_view(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Outcome facts keyed by institution id (as text), programme label and campaign year."""
    return (warehouse.read(spark, "outcome_stats")
            .join(F.broadcast(warehouse.read(spark, "campaigns").select("id_campagne", "annee")),
                  "id_campagne")
            .join(warehouse.read(spark, "programmes").select("id_form", "id_etab", "libelle"), "id_form")
            .select(F.col("id_etab").cast("string").alias("institution"), "libelle",
                    F.col("annee").cast("smallint"), *wh.OUTCOME_FACT_MEASURES))


def load_surveys(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Load the graduate surveys; return every outcome fact after the load.

    ``warehouse_dir`` is used as by ``load_admissions``.
    """
    return load_survey_landing(spark, SurveyLanding.at(spark, data_dir), data_dir, warehouse_dir,
                               new_run_dir(spark, "load_surveys", out_dir or warehouse_dir))


def load_survey_landing(spark: SparkSession, landing: SurveyLanding, data_dir: str, warehouse_dir: str | None,
                        run_dir: str) -> DataFrame:
    """Load the surveys of ``landing`` as ``load_surveys`` does, writing below ``run_dir``."""
    result = run_survey_load(spark, landing, Warehouse.current(spark, warehouse_dir or data_dir), run_dir)
    if warehouse_dir:
        result.register(spark, warehouse_dir)
    return survey_view(spark, result)


def survey_view(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Outcome facts; an institution created by this load is named by its survey name."""
    view = outcome_facts_view(spark, warehouse)
    created = spark.read.parquet(warehouse.reports["created_institutions"]).select(
        F.col("id_etab").cast("string").alias("institution"), F.col("nom").alias("created_name"))
    return (view.join(created, "institution", "left")
            .withColumn("institution", F.coalesce("created_name", "institution"))
            .drop("created_name"))


# ---------------------------------------------------------------- full run


def run_full_load(spark: SparkSession, data_dir: str, reset: bool = False, years=DEFAULT_YEARS,
                  out_dir: str | None = None) -> Warehouse:
    """Reset or keep the warehouse, load admissions of ``years``, then surveys; the new state."""
    out_dir = new_run_dir(spark, "load_warehouse_full", out_dir)
    warehouse = reset_tables(spark, data_dir, f"{out_dir}/reset") if reset else Warehouse.current(spark, data_dir)
    warehouse = run_admissions_load(spark, data_dir, list(years), warehouse,
                                    f"{out_dir}/admissions").warehouse
    return run_survey_load(spark, SurveyLanding.at(spark, data_dir), warehouse, f"{out_dir}/surveys")


def load_warehouse_full(spark: SparkSession, data_dir: str, reset: bool = False,
                        years=DEFAULT_YEARS, out_dir: str | None = None) -> DataFrame:
    """Run the whole load and report the volumes of the resulting warehouse tables."""
    warehouse = run_full_load(spark, data_dir, reset, years, out_dir)
    return wh.table_volumes(spark, {t: warehouse.read(spark, t) for t in WAREHOUSE_TABLES})


GROWING_TABLES = ("institutions", "programmes", "admission_stats", "outcome_stats")


def rebuild_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Reset the warehouse, load each campaign in turn and then the surveys; how the tables grow.

    Each load builds on the tables that the one before it registered in ``warehouse_dir``, or
    in the session's shared warehouse folder.  Files that the loads cannot read are logged and
    skipped; their counters of accepted and rejected lines per file are logged and written.
    """
    folder = warehouse_dir or default_warehouse_dir(spark)
    run = new_run_dir(spark, "rebuild_warehouse", folder)
    for row in guarded_files(spark, data_dir).filter(~F.col("accepted")).toLocalIterator():
        log.warning("skipping landed file %s (%s): %s", row.file_id, row.path, row.reason)
    warehouse = reset_tables(spark, data_dir, f"{run}/load=0").register(spark, folder)
    # Constraints allow one campaign a year between 2018 and 2030.
    years = sorted({r.annee for r in warehouse.read(spark, "campaigns").select("annee").dropna().collect()})
    counts = []
    for load_no, year in enumerate([None, *years, "surveys"]):
        if year == "surveys":
            warehouse = run_survey_load(spark, SurveyLanding.at(spark, data_dir), warehouse, f"{run}/load={load_no}")
        elif year is not None:
            warehouse = run_admissions_load(spark, data_dir, [year], warehouse, f"{run}/load={load_no}").warehouse
        warehouse.register(spark, folder)
        counts.append(wh.table_volumes(spark, {t: warehouse.read(spark, t) for t in GROWING_TABLES}).select(
            F.lit(load_no).alias("load_no"), "table_name", "row_count"))
    return written(reduce(DataFrame.unionByName, counts), f"{run}/growth")


# ---------------------------------------------------------------- dimensions alone


def _all_staged_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "landed_files")
    headers = read_table(spark, data_dir, "file_headers")
    return (st.stage_admission_rows(read_lines(spark, data_dir, "admission_lines"), files, headers,
                                    dedupe=False)
            .join(st.file_side(files.select("file_id", "path"), files), "file_id")
            .withColumn("ord", admission_source_order()))


def extract_institutions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored institutions plus one per unseen code of the admissions lines; writes the table."""
    out = wh.extract_institutions(_all_staged_in_order(spark, data_dir),
                                  read_table(spark, data_dir, "institutions"))
    out_dir = new_run_dir(spark, "extract_institutions", out_dir)
    path = _write(out, f"{out_dir}/institutions")
    return spark.read.parquet(path).select("uai", "nom", "ville", "departement", "region",
                                           "academie", "type_etab", "is_new")


def extract_programmes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored programmes plus one per unseen (institution, label) of the lines; writes the table."""
    lines = _all_staged_in_order(spark, data_dir)
    institutions = wh.extract_institutions(lines, read_table(spark, data_dir, "institutions"))
    out = wh.extract_programmes(lines, institutions, read_table(spark, data_dir, "programmes"),
                                read_table(spark, data_dir, "study_fields"))
    out_dir = new_run_dir(spark, "extract_programmes", out_dir)
    path = _write(out, f"{out_dir}/programmes")
    return spark.read.parquet(path).select("uai", "libelle", "niveau", "field_code", "is_new")


# ---------------------------------------------------------------- audits and deletes


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every declared warehouse constraint, zero counts included."""
    from campuslens.operators.integrity import audit

    return audit({t: read_table(spark, data_dir, t) for t in WAREHOUSE_TABLES})


def cascade_delete_institutions(spark: SparkSession, data_dir: str, uais=(),
                                out_dir: str | None = None) -> DataFrame:
    """Delete institutions by code with their programmes and facts; write the four tables.

    The codes are matched exactly.  They are given as a list and joined as a
    broadcast table, so the number of codes is bounded by what the caller passes.
    """
    inst = read_table(spark, data_dir, "institutions")
    progs = read_table(spark, data_dir, "programmes")
    codes = spark.createDataFrame([(u,) for u in uais], "uai string").distinct()
    gone_etab = inst.join(F.broadcast(codes), "uai", "left_semi").select("id_etab").distinct()
    gone_form = progs.join(gone_etab, "id_etab", "left_semi").select("id_form").distinct()
    kept = {
        "institutions": inst.join(F.broadcast(codes), "uai", "left_anti"),
        "programmes": progs.join(gone_etab, "id_etab", "left_anti"),
        "admission_stats": read_table(spark, data_dir, "admission_stats").join(gone_form, "id_form",
                                                                                "left_anti"),
        "outcome_stats": read_table(spark, data_dir, "outcome_stats").join(gone_form, "id_form",
                                                                            "left_anti"),
    }
    out_dir = new_run_dir(spark, "cascade_delete_institutions", out_dir)
    parts = []
    for name, df in kept.items():
        path = _write(df, f"{out_dir}/{name}")
        both = (read_table(spark, data_dir, name).select(F.lit(False).alias("kept"))
                .unionByName(spark.read.parquet(path).select(F.lit(True).alias("kept"))))
        parts.append(both.agg(
            (F.count_if(~F.col("kept")) - F.count_if(F.col("kept"))).alias("deleted"),
            F.count_if(F.col("kept")).alias("remaining"))
            .select(F.lit(name).alias("table_name"), "deleted", "remaining"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
