"""Land the business and dimension change feeds as one replayable feed table.

Both feeds are read as file streams with the declared change-feed schema
and written by one streaming query to a Parquet table partitioned by
source table and UTC date.  The file sink and the checkpoint make every
envelope land exactly once across stops, restarts and replayed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.calendar import utc_date_text
from cartwheel.sources.tables import CHANGE_FEED_SCHEMA

LANDED_COLUMNS = ("feed", "seq", "op", "ts_ms", "db", "tbl", "before", "after", "dt")


def stream_path(path: str) -> str:
    """A stream source path: folders as they are; a single file as a glob that matches only it.

    File streams list a folder or a glob; a glob keeps a landed single-file
    table readable as a stream.
    """
    head, _, name = path.rstrip("/").rpartition("/")
    if not name.endswith(".parquet") or not name:
        return path
    return f"{head}/[{name[0]}]{name[1:]}"


def feed_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A change feed (Parquet files at ``path``) as a stream with the declared schema."""
    reader = spark.readStream.schema(CHANGE_FEED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(path))


def landed(feed: DataFrame, origin: str) -> DataFrame:
    """Envelopes in landed form: origin tag, source split into db and tbl, and the UTC date."""
    return feed.select(
        F.lit(origin).alias("feed"), "seq", "op", "ts_ms",
        F.col("source.db").alias("db"), F.col("source.table").alias("tbl"),
        "before", "after", utc_date_text("ts_ms").alias("dt"))


def land_change_feeds(spark: SparkSession, db_path: str, dim_path: str, out_path: str,
                      checkpoint: str, available_now: bool = True, max_files: int = 1000, parts: int = 4) -> StreamingQuery:
    """Start the landing query; with ``available_now`` it stops once the inputs are consumed.

    A batch takes up to ``max_files`` files of each feed and writes up to
    ``parts`` files for each table and date, by as many tasks.
    """
    stream = landed(feed_stream(spark, db_path, max_files), "db").unionByName(landed(feed_stream(spark, dim_path, max_files), "dim"))
    stream = stream.repartition("tbl", "dt", F.pmod("seq", F.lit(parts)))
    writer = (stream.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint)
              .partitionBy("tbl", "dt")
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start(out_path)


def read_landed(spark: SparkSession, out_path: str) -> DataFrame:
    """The landed feed table with its columns in order."""
    df = spark.read.parquet(out_path)
    return df.withColumn("dt", F.col("dt").cast("string")).withColumn("tbl", F.col("tbl").cast("string")) \
        .select(*LANDED_COLUMNS)
