"""Session-level settings shared by all jobs: the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Staged model replies, published tables of the packaged jobs and streaming
    checkpoints live below it, so every executor sees the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for staging"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the work root for one run's files."""
    return f"{work_root(spark)}/offerchef/{label}/{uuid.uuid4().hex}"
