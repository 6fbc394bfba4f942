"""The shared folder for intermediate tables and checkpoints.

A cluster names it in ``spark.checkpoint.dir``; jobs read it from the session.
A session on one machine may have none; Spark's warehouse folder is used then.
On a cluster that folder may be local to a machine, so a missing setting is an error.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the context a checkpoint folder if the session configured none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/bibliostat-checkpoints")
