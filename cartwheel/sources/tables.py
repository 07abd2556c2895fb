"""Landed tables, one Parquet dataset per name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of both change feeds (business and dimension tables).
CHANGE_FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("source", T.StructType([
        T.StructField("db", T.StringType()),
        T.StructField("table", T.StringType()),
    ])),
    T.StructField("before", T.MapType(T.StringType(), T.StringType())),
    T.StructField("after", T.MapType(T.StringType(), T.StringType())),
])

# Declared schema of the click-log topic as landed.
LOG_TOPIC_SCHEMA = T.StructType([
    T.StructField("topic_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over at least the cluster's default parallelism.

    A feed landed as few large row groups scans as few tasks, which would
    run all parsing in those tasks; a round-robin repartition spreads it.
    Scans that already have enough splits are returned unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


# Feeds that grow with the data set; they are read spread over the cluster.
GROWING_FEEDS = ("log_topic", "db_topic", "weather_responses")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the landed table ``name`` from ``base_dir`` (growing feeds spread over the cluster)."""
    df = spark.read.parquet(table_path(base_dir, name))
    return spread(df) if name in GROWING_FEEDS else df
