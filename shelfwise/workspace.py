"""Where jobs keep their zones and tables.

Every job writes under one shared root taken from the session's
``spark.checkpoint.dir`` (or the checkpoint directory set on the context), so
that files outlive the task that wrote them and survive executor loss.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def workspace_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{workspace_root(spark)}/shelfwise/{job}-{uuid.uuid4().hex[:12]}"


def new_name(prefix: str) -> str:
    """A catalog-safe unique name (database or view) for one run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
