"""Where jobs keep checkpoints and the tables they write.

Everything goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the running session. When the session
names none, a folder inside the session's warehouse directory (the shared
storage its tables live on) is registered as the checkpoint folder instead. A
cluster whose warehouse is a local folder has no shared place to write to, so
that is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_FOLDER = "_kicau_work"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, registered with the session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            if not sc.master.startswith("local") and (warehouse.startswith("file:") or "://" not in warehouse):
                raise ValueError(f"set spark.checkpoint.dir to a shared folder; the warehouse is local: {warehouse}")
            configured = f"{warehouse.rstrip('/')}/{WORK_FOLDER}"
        sc.setCheckpointDir(configured)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared work root for one job run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
