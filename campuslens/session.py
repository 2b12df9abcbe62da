"""Where jobs write their intermediate and output tables.

Every job that writes does so below the shared folder named by the session's
``spark.checkpoint.dir`` (set by the cluster).  A local session, whose executors
share the driver's disk, may leave it unset and gets a private folder.  Each run
writes to a fresh sub-folder, so a rerun never reads and overwrites the same path.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Raises ``RuntimeError`` when the session runs on a cluster and names none:
    a local folder there would be a different one on every machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all "
                               "executors share: this job writes intermediate tables there")
        root = tempfile.mkdtemp(prefix="campuslens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """``settings`` hold for what starts inside; afterwards the session has those of before."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def new_run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A folder no earlier run has used, below ``root`` or else the shared root.

    A rerun into the same ``root`` thus never meets or removes what an earlier run,
    finished or stopped halfway, has left there.
    """
    return f"{root.rstrip('/') if root else f'{shared_root(spark)}/campuslens'}/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a table at the new folder ``path`` and read back, which cuts its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
