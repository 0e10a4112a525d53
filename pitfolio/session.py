"""A local Spark session configured for this library (tests, benchmarks, notebooks).

On a cluster, use the cluster's session instead; nothing in the library
depends on these settings except that ``spark.checkpoint.dir`` must name a
shared folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8,
    shuffle_partitions: int | None = None,
    app: str = "pitfolio",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A ``local[cores]`` session with AQE, UTC time, Arrow and no web UI.

    ``conf`` adds or overrides settings (for example an event log folder).
    A checkpoint folder is created only when the session has none.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitfolio-ckpt-"))
    return spark
