"""Ship this library to the executors when it is not installed there.

Python UDFs (pandas UDFs, ``mapInPandas``, stateful stream functions) run in
executor Python workers, which must be able to import ``shelfwise``. Installing
the package on every node is best; otherwise :func:`ship` zips it on the
Spark driver and adds it with ``SparkContext.addPyFile``, which copies it to
every executor.
"""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_KEY = "shelfwise.shipped"


def ship(spark: SparkSession, folder: str | None = None) -> str | None:
    """Add a zip of the ``shelfwise`` package to the session once; returns its path."""
    sc = spark.sparkContext
    if sc.getLocalProperty(_SHIPPED_KEY) or getattr(sc, "_shelfwise_shipped", None):
        return getattr(sc, "_shelfwise_shipped", None)
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = folder or os.path.join(os.path.dirname(package_dir), ".shipped")
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"shelfwise-{os.getpid()}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for root, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    sc._shelfwise_shipped = target
    return target
