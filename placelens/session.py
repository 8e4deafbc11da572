"""Session helpers: where jobs keep the tables they write.

Jobs write intermediate and result tables to shared storage instead of
keeping long lineages in memory, so that a lost executor only costs the
tasks of the current stage.  The shared folder is the one the cluster names
in ``spark.checkpoint.dir``; a session without it falls back to a folder
under ``spark.sql.warehouse.dir`` (also shared storage on a cluster).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_SUBDIR = "placelens"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset
    does this choose a folder under the warehouse directory, and it then
    registers that folder as the context's checkpoint directory so that
    ``DataFrame.checkpoint()`` works too.
    """
    context = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_placelens_checkpoints"
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{_SUBDIR}/{job}-{uuid.uuid4().hex[:12]}"
