"""Table locations and the column layout of landed lines.

Tables live as one Parquet dataset per name below a data folder given by the
caller.  Reads are lazy, so filters and column selections of the jobs reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

# The bound text columns of an admissions line, in file position order
# (positions 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 11, 13, 15, 17, 18, 46, 76, 80, 86, 112).
ADMISSION_TEXT_COLUMNS = (
    "annee", "statut", "uai", "nom_etab", "dept_code", "dept_lib", "region", "academie",
    "ville", "selectivite", "filiere_agregee", "niveau", "filiere_detaillee", "capacite",
    "nb_voeux", "nb_admis", "pct_femmes", "pct_boursiers", "pct_mention_tb", "taux_acces",
)

# The bound text columns of a graduate-survey line, in file position order
# (positions 0, 2, 3, 6, 7, 8, 10, 11, 13, 16, 19, 20, 21, 22).
SURVEY_TEXT_COLUMNS = (
    "annee", "uai", "nom_etab", "academie", "code_domaine", "domaine", "discipline",
    "situation", "nb_repondants", "taux_insertion", "pct_cadre", "pct_stables",
    "pct_temps_plein", "salaire_median",
)

WAREHOUSE_TABLES = (
    "institutions", "study_fields", "campaigns", "programmes", "admission_stats", "outcome_stats",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# What a load registers; see ``warehouse_state``.
STATES = ("registered_ns long, loads int, paths map<string,string>, parts map<string,map<long,string>>, "
          "created string")


def registered_state(spark: SparkSession, folder: str) -> Row | None:
    """The warehouse state registered last in ``folder``, or None if loads registered none there."""
    try:
        states = spark.read.schema(STATES).parquet(f"{folder.rstrip('/')}/warehouse_states")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return states.orderBy("registered_ns", ascending=False).first()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` stored below ``data_dir``.

    Where loads keep a warehouse in that folder, its tables are those of the last load.
    """
    state = registered_state(spark, data_dir) if name in WAREHOUSE_TABLES else None
    if state is None:
        return spark.read.parquet(table_path(data_dir, name))
    return spark.read.parquet(*((state.parts.get(name) or {}).values() or [state.paths[name]]))


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed-lines table, spread over the cluster when its files split poorly.

    A landing of many files gives many scan splits and is read as is.  A table
    stored as a few large row groups gives fewer splits than the cluster has
    cores, and every step before the first shuffle would run in those few tasks;
    it is then hash-partitioned on the line key (file_id, line_no).  That
    partitioning also serves the removal of repeated deliveries, which groups on
    a superset of the key, so no further exchange is planned for it.
    """
    df = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores, "file_id", "line_no")
    return df
