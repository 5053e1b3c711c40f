"""Work folders that all executors share."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """A folder every executor can reach: ``spark.checkpoint.dir`` when set,
    else the SQL warehouse folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        except Exception:  # sessions without a local SparkContext (Spark Connect)
            base = None
    return base or spark.conf.get("spark.sql.warehouse.dir")


def work_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable folder for ``job`` on the given inputs, under :func:`shared_dir`.

    The same job on the same inputs always gets the same folder, so a rerun
    replaces its earlier output instead of piling up copies.
    """
    digest = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "salesmart", f"{job}-{digest}")
