"""Where runs put intermediate tables and outputs.

Intermediate tables (to cut lineage so a lost executor doesn't force a
recomputation from the raw input) and run outputs go to the shared folder the
cluster names in ``spark.checkpoint.dir``. When a session has none, Spark's
warehouse folder is used. Each run gets its own fresh subfolder, so runs never
overwrite each other and nothing outside the run's folder is ever replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..checkpoints import shared_root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run under the shared root."""
    return f"{shared_root(spark)}/bibliostat-runs/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading it.

    Used where one result feeds several outputs: it is computed once, and the
    readers depend on the files, not on the lineage that produced them.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
