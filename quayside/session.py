"""Session-level helpers: the shared work folder and unique names.

Jobs that need scratch space (staging tables, stream checkpoints, export
folders whose location the caller did not choose) place it under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach. The setting is read from the session; a private temporary folder
is only created when it is unset and the session runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for scratch data of this session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that "
                "every executor can reach before running quayside jobs"
            )
        root = tempfile.mkdtemp(prefix="quayside-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder path under the work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A table name that no earlier run used."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
