"""The Parquet table store for cleaned tables, quarantine and stream outputs.

Tables live under a workspace folder.  On a cluster that folder must be
shared storage, so by default it is taken from the session's
``spark.checkpoint.dir`` (the folder the cluster already names for reliable
checkpoints); callers may pass another shared root explicitly.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def workspace(spark: SparkSession, root: str | None = None) -> str:
    """Root folder of the table store: ``root`` if given, else ``<spark.checkpoint.dir>/pitfolio``."""
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("no table store root: pass one or set spark.checkpoint.dir to a shared folder")
    return base.rstrip("/") + "/pitfolio"


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Location of one named table in the store."""
    return f"{workspace(spark, root)}/{name}"


#: One row per published version, in the order of ``number``.
VERSIONS = "number long, version string"


def _last_version(spark: SparkSession, path: str) -> Row | None:
    try:
        return spark.read.schema(VERSIONS).parquet(f"{path}/versions").orderBy(F.desc("number"), F.desc("version")).first()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_store(spark: SparkSession, path: str, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> None:
    """Write a new version of ``tables`` and make it the current one.

    Every version has a folder of its own, and its name is added to the log of versions once all its tables are
    complete.  A run that breaks off leaves the earlier version current, readers never see tables of
    different runs, and those who still read an earlier version are not disturbed.  Earlier versions are not removed.
    """
    version = uuid.uuid4().hex
    for name, df in tables.items():
        df.write.partitionBy(*(partition_by or {}).get(name, [])).parquet(f"{path}/{version}/{name}")
    last = _last_version(spark, path)
    entry = spark.createDataFrame([(last.number + 1 if last else 0, version)], VERSIONS)
    entry.coalesce(1).write.mode("append").parquet(f"{path}/versions")


def read_store(spark: SparkSession, path: str, *names: str) -> list[DataFrame]:
    """The named tables of the current version (partition columns are restored from the folder names)."""
    last = _last_version(spark, path)
    if last is None:
        raise FileNotFoundError(f"no complete version of {', '.join(names)} in {path}")
    return [spark.read.parquet(f"{path}/{last.version}/{name}") for name in names]
