"""Intermediate tables that several later steps read.

A table written to the shared folder is computed once and survives the loss of
an executor, unlike a cached DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.session import new_run_dir, shared_root


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back."""
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint a small DataFrame of an iterative step in the shared folder."""
    spark: SparkSession = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint(eager=True)
