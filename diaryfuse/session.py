"""Where jobs keep intermediate and output tables.

Jobs that cut lineage or write outputs use the shared folder the cluster
names in ``spark.checkpoint.dir``. It must be reachable from every executor
(HDFS, S3, ...). Only a session that runs in a single process may leave it unset;
it then gets a temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if a cluster names none."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
        if not found and re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            found = tempfile.mkdtemp(prefix="checkpoints-")
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder the executors can reach"
        )
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
