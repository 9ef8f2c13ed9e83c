"""Where jobs keep their layers, staging data and checkpoints: the cluster's shared folder.

The shared folder is the one the session names in ``spark.checkpoint.dir``. Only a local-mode
session without one gets a folder of its own (as in tests); on a cluster a missing setting is an
error, because a machine-local folder is not visible to the other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a local one only for a local session."""
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="filingflow-checkpoints-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
