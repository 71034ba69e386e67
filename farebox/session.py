"""Where jobs keep state that must outlive a task: checkpoints, stream progress, models.

On a cluster that is the shared folder named by ``spark.checkpoint.dir``
(set when the session is created).  Jobs read it from the session and never
fall back to a machine-local folder there.  Only a ``local[...]`` session,
which has no other machine to share with, gets a fresh temporary folder
when the setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a private one only in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a remote session has no SparkContext; only the setting counts
    if sc is None:
        if configured:
            return configured
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    current = sc.getCheckpointDir() or configured
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if sc.master != "local" and not sc.master.startswith("local["):  # local-cluster has executors of its own
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="farebox-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, kind: str, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    return os.path.join(base, kind, name, uuid.uuid4().hex)
