"""Spark session settings and the shared work folder.

Every job in this library runs on a plain ``SparkSession``. Two settings matter
for correctness rather than speed:

* ``spark.sql.session.timeZone`` is UTC, so calendar days of load times are
  the same on every executor.
* Jobs that cut lineage or publish intermediate tables write under the folder
  named by ``spark.checkpoint.dir``. On a cluster that setting must point at
  shared storage; a local fallback is created only for ``local[...]`` masters.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings a curation session needs; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "mercurate",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the curation defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one if unset.

    A folder is only invented for local masters; a cluster session without
    ``spark.checkpoint.dir`` is a configuration error, because a
    machine-local folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="mercurate-ckpt-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, GCS, ...) so lineage cuts survive executor loss"
        )
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/mercurate/{name}-{uuid.uuid4().hex[:12]}"
