"""Spark session settings and the shared work folder.

Every job assumes a UTC session: the tables store UTC instants and every date the jobs derive is a UTC date
unless a job names a zone itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. AQE re-plans joins and coalesces shuffle partitions at run time; skew-join
# splitting handles hot keys that the explicit skew operators do not cover.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera", **conf: str) -> SparkSession:
    """Create or fetch a session with the settings above; keyword arguments override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write intermediate tables, stream checkpoints and published outputs below it. On a cluster it must
    be set to a location every executor can reach; only a ``local`` master gets a temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder before running jobs")
        # A single-machine session (tests, a laptop) has no shared storage: its own temporary folder is it.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-checkpoint-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tessera/{name}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local paths can be listed with ``os``."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it with its lineage cut, so a lost
    executor recomputes from the checkpoint rather than from the sources."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
