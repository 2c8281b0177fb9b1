"""Session helpers: the shared work folder and persisted intermediate results."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name reliable shared storage; it is an error if it is
    unset.  Only a local session then gets a fresh local folder, recorded in the setting.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="cargoscope-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named sub-folder of the work root for one run of one job."""
    root = work_root(spark)
    path = os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")
    return path


def persist_reliably(df: DataFrame) -> DataFrame:
    """Cut lineage by writing the rows to the shared work folder once.

    Used before iterative work (model fits, repeated passes) so that a lost executor
    re-reads the rows instead of recomputing the whole upstream plan.  Indicator columns
    take next to no room in the columnar files.
    """
    return published(df, "rows")


def published(df: DataFrame, name: str) -> DataFrame:
    """Write a result table to a new folder of the work root and return what was written."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
