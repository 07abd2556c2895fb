"""Shared storage for intermediate results."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder, which driver and executors share.

    It is that of ``spark.checkpoint.dir``.  Where this is unset, a local
    session takes a new temporary folder and a cluster a folder in the
    shared warehouse.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = context.getConf().get("spark.checkpoint.dir")
        local = context.master.startswith("local") and "cluster" not in context.master
        context.setCheckpointDir(named or (tempfile.mkdtemp(prefix="checkpoints-") if local else spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints"))
    return context.getCheckpointDir()


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared folder, so that lost executors lose nothing."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
