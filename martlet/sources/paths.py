"""Where jobs put files of their own: a fresh folder under the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), shared by all executors.

    A local-mode session without one gets a fresh temporary folder, set as its
    checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="martlet-checkpoints-"))
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of job ``name``."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
