"""Where jobs that store tables put them.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, each run in a fresh sub-folder, so reruns never
overwrite a table another run is reading and nothing lands on a
machine-local disk. A session that names no checkpoint folder falls back to
its warehouse folder, the shared place its managed tables live.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class NoSharedFolderError(RuntimeError):
    """The session names no shared folder for stored tables."""


def shared_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, else a folder in its warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a SparkContext (Spark Connect)
            root = None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if warehouse:
            root = f"{warehouse.rstrip('/')}/_commitlens_work"
    if not root:
        raise NoSharedFolderError("set spark.checkpoint.dir to a folder all executors share")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/commitlens/{job}-{uuid.uuid4().hex}"
