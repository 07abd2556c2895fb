"""Tables that micro-batches of a stream write, safe to replay.

A batch that is run again after a failure has the same id and the same rows.
Every write here replaces whole partitions, so the second run leaves what the
first one would have left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def gather(rows: DataFrame, *columns: str) -> DataFrame:
    """Deal rows out by partition columns: few files a partition, large partitions over several tasks."""
    return rows.hint("rebalance", *(F.col(c) for c in columns))


def replace_partitions(rows: DataFrame, path: str, *columns: str, dealt: bool = False) -> None:
    """Write ``rows``, replacing only the partitions (by ``columns``) that they fall in.

    With ``dealt``, each task writes the rows that it has: for wide rows in few partitions.
    """
    (rows if dealt else gather(rows, *columns)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def write_batch(rows: DataFrame, path: str, batch_id: int, *columns: str, dealt: bool = False) -> None:
    """Write the rows of one micro-batch as its own partitions, below those of ``columns``."""
    replace_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, *columns, "batch_id", dealt=dealt)


def read_batches(spark: SparkSession, path: str, schema: str, upto: int | None = None) -> DataFrame:
    """Rows of all micro-batches, or of those up to an id; ``schema`` is that of the rows without batch_id."""
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    return (rows if upto is None else rows.where(F.col("batch_id") <= upto)).drop("batch_id")
