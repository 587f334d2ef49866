"""Work folders for written tables, checkpoints and stream state.

Jobs that write tables put them under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver see the
same files.  A folder on one machine would be lost with that machine, so the
setting is required, except on a local master where a temporary folder is
chosen and recorded in the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (set locally if unset)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="shelfwise-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return os.path.join(shared_root(spark), "shelfwise", f"{name}-{uuid.uuid4().hex[:12]}")
