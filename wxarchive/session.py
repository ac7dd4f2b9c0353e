"""Session settings the archive's jobs are tuned for, and where jobs write their results."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter for every job: adaptive execution re-plans joins and coalesces
# small shuffle partitions at run time and splits skewed join partitions; dates and
# times are read in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "wxarchive", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` is only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate and exported tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir``), which a cluster
    points at shared storage. Jobs never fall back to a machine-local folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call SparkContext.setCheckpointDir) "
            "to a folder every executor can reach, or pass an explicit output path."
        )
    return folder.rstrip("/")


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/wxarchive/{name}-{uuid.uuid4().hex[:12]}"
