"""Spark session and storage locations shared by the jobs."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "fleetscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    On a cluster leave ``master`` unset and pass sizing such as
    ``spark.sql.shuffle.partitions`` through ``conf`` or spark-submit.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment (a shared file system
    every executor can reach). Only a local-mode session without the
    setting gets a fresh private folder, so that tests can run.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running fleetscope jobs")
    root = tempfile.mkdtemp(prefix="fleetscope-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def output_location(spark: SparkSession, job: str, source: str) -> str:
    """Folder for a job's stored tables, stable for one input location.

    Reruns over the same input land in the same place (so merges are
    idempotent); different inputs never share a folder.
    """
    if ":" not in source.split("/")[0]:  # a plain local path, not a URI
        source = os.path.abspath(source)
    token = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/fleetscope/{job}/{token}"
