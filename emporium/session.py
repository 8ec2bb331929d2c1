"""Where jobs keep their outputs.

Jobs that store layers, reports or stream state need a folder that every
executor can reach. They take it from the session's ``spark.checkpoint.dir``
(the cluster's shared folder); only a local session without that setting gets
a fresh folder under the system temporary directory. Each run writes into its
own new sub-folder, so a run never touches another run's files.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``).

    A local session without the setting gets one new temporary folder for the
    life of its application; a cluster session without it is an error.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if root:
        return root
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    if sc.applicationId not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="emporium-")
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
        _LOCAL_ROOTS[sc.applicationId] = root
    return _LOCAL_ROOTS[sc.applicationId]


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty-named folder for one run under the shared root."""
    return os.path.join(shared_root(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")
