"""Where jobs put the files they write.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can
reach.  Jobs that write intermediate or result files put them in a fresh
sub-folder there, so nothing lands on a machine-local disk.  The setting is
read from the session; when it is missing and Spark runs in local mode (as in
tests) a temporary folder is made and registered instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating one only in local mode."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs that write need a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="larder-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the shared root for one run of a job."""
    path = f"{shared_root(spark)}/larder-runs/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def materialised(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back.

    For intermediate tables that several later steps read: they are computed
    once, and losing an executor doesn't lose them.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, for per-run databases and tables."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of a catalogue table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"
