"""Where jobs keep what they write between stages.

Intermediate tables, models and stream state go under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder, so that any executor can
read them and a lost executor costs only recomputation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared root for one run of a job."""
    return f"{shared_root(spark)}/frauddesk-{label}-{uuid.uuid4().hex[:12]}"


def join_path(*parts: str) -> str:
    """Join path parts with ``/``, also for URIs such as ``s3a://`` or ``hdfs://``."""
    return "/".join(p.rstrip("/") for p in parts)
