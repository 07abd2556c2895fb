"""The click log as running streams: topic folders and the traffic summary.

Both streams keep each device's first record in a table of their own, so a
restart goes on with the flags it had.  All state lies beside the output
under one root folder and is written per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import clicklog, summaries
from cartwheel.sources.tables import LOG_TOPIC_SCHEMA, spread
from cartwheel.streaming.batches import read_batches, replace_partitions, write_batch
from cartwheel.streaming.ingest import stream_path

TOPIC_ROWS = "topic_offset bigint, element_index int, mid string, is_new string, page_id string, ts bigint, value string, topic string"
FIRST_BY_ARRIVAL = "mid string, first struct<topic_offset: bigint, day: bigint, is_new_raw: string>"
FIRST_BY_TIME = "mid string, first struct<ts: bigint, topic_offset: bigint, day: bigint, is_new_raw: string>"
TRAFFIC_PARTS = (
    "mid string, wstart bigint, vc string, ch string, ar string, is_new_raw string, pv bigint, sv bigint, dur bigint, "
    "first_page struct<ts: bigint, topic_offset: bigint>, "
    "seen struct<ts: bigint, topic_offset: bigint, day: bigint, is_new_raw: string>, day bigint")
TRAFFIC_ROWS = ("stt string, edt string, vc string, ch string, ar string, is_new string, "
                "uv_ct bigint, sv_ct bigint, pv_ct bigint, dur_sum bigint, cur_date string")


def _run(spark: SparkSession, log_path: str, root: str, max_files: int | None,
         handle: Callable[[DataFrame, int], None]) -> None:
    """Feed all records that the checkpoint under ``root`` has not seen to ``handle``, in micro-batches."""
    reader = spark.readStream.schema(LOG_TOPIC_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    (reader.parquet(stream_path(log_path)).writeStream.foreachBatch(handle)
     .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start().awaitTermination())


def _merge_firsts(found: DataFrame, path: str, schema: str, batch_id: int) -> DataFrame:
    """Keep the devices of this batch whose first record is new or earlier than known; return all first records."""
    spark = found.sparkSession
    if batch_id > 0:
        known = read_batches(spark, path, schema, batch_id - 1).groupBy("mid").agg(F.min("first").alias("known"))
        found = found.join(known, "mid", "left").where("known IS NULL OR first < known").select("mid", "first")
    write_batch(found, path, batch_id)
    return read_batches(spark, path, schema, batch_id).groupBy("mid").agg(F.min("first").alias("first"))


def split_log(spark: SparkSession, log_path: str, root: str, max_files: int | None = None) -> DataFrame:
    """Split the click log into one folder per topic (dirty records included) and return all topic rows.

    Written rows are final, so a device's anchor date comes from its first
    record by arrival.  Call again with the same ``root`` to go on.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        records = clicklog.typed_records(spread(batch))
        firsts = _merge_firsts(clicklog.first_records(records, "topic_offset"), f"{root}/devices", FIRST_BY_ARRIVAL, batch_id)
        write_batch(clicklog.split_topics(clicklog.with_repaired_flag(records, firsts)), f"{root}/topics", batch_id, "topic", dealt=True)

    _run(spark, log_path, root, max_files, handle)
    return read_batches(spark, f"{root}/topics", TOPIC_ROWS).select(
        "topic", "topic_offset", "element_index", "mid", "is_new", "page_id", "ts", "value")


def summarise_traffic(spark: SparkSession, log_path: str, root: str, max_files: int | None = None,
                      width_ms: int = 10_000) -> DataFrame:
    """Keep the traffic summary, partitioned by cur_date, up to date and return it.

    Each micro-batch adds its sums per device and window to the stored ones
    and rewrites the dates that it touches: those of its own records, and all
    dates of a known device for which an earlier first record arrived.  So no
    record is too late.  Call again with the same ``root`` to go on.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(summaries.traffic_parts(batch, width_ms), f"{root}/parts", batch_id, "day")
        parts = read_batches(spark, f"{root}/parts", TRAFFIC_PARTS, batch_id)
        own = spark.read.schema(f"{TRAFFIC_PARTS}, batch_id bigint").parquet(f"{root}/parts").where(F.col("batch_id") == batch_id)
        firsts = _merge_firsts(own.groupBy("mid").agg(F.min("seen").alias("first")), f"{root}/devices", FIRST_BY_TIME, batch_id)
        changed = spark.read.schema(f"{FIRST_BY_TIME}, batch_id bigint").parquet(f"{root}/devices").where(F.col("batch_id") == batch_id)
        days = own.select("day").union(parts.join(changed, "mid", "left_semi").select("day")).distinct()
        merged = parts.join(days, "day", "left_semi").groupBy(*summaries.PART_KEYS).agg(
            *(F.sum(c).alias(c) for c in ("pv", "sv", "dur")), F.min("first_page").alias("first_page"))
        rows = summaries.traffic_rows(merged.join(firsts, "mid"), width_ms)
        replace_partitions(rows, f"{root}/traffic", "cur_date")

    _run(spark, log_path, root, max_files, handle)
    return spark.read.schema(TRAFFIC_ROWS).parquet(f"{root}/traffic").select(
        "stt", "edt", "cur_date", *summaries.TRAFFIC_DIMS, "uv_ct", "sv_ct", "pv_ct", "dur_sum")


def differences(written: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows that only one of two tables has, marked ``side`` 'written' or 'expected'; repeats count."""
    expected = expected.select(*written.columns)
    return (written.exceptAll(expected).withColumn("side", F.lit("written"))
            .unionByName(expected.exceptAll(written).withColumn("side", F.lit("expected"))))
