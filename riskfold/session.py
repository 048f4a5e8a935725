"""Session construction and lineage management."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and shuffle
# partition counts from runtime sizes and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Rows that one task sorts or groups at a time.
ROWS_PER_TASK = 200_000


def build_session(app_name: str = "riskfold", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor reaches, as ``spark.checkpoint.dir`` names it.

    Only a single-process session (``local[...]``) may run without the setting;
    it then gets a temporary folder of its own.  A cluster without one is an
    error, because a machine-local folder would lose files with its executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskfold-"))
        root = sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def spread(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Deal ``df``, of about ``rows`` rows, out by ``keys``, so that a task's share stays the same as tables grow.

    Well-compressed rows need many times their shuffled size once they are sorted, so their number decides.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))
    return df.repartition(tasks, *keys)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and go on from the written table.

    Later steps read only the columns they need, nothing is computed twice, and
    a lost executor costs no more than a new read.  Each call writes a new
    folder; the folder's owner clears it like any checkpoint folder.
    """
    path = f"{shared_folder(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
