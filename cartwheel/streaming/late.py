"""Streams that keep the rows aside which come too late for their windows.

A windowed aggregation drops such rows without a trace.  These streams carry
each summary's greatest event time from batch to batch, so a row is late or in
time by the rows that arrived before it, however the feed falls into batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import facts, lateness
from cartwheel.operators.cdc import LIVE
from cartwheel.operators.lateness import Windowed
from cartwheel.sources.tables import LOG_TOPIC_SCHEMA
from cartwheel.streaming.batches import read_batches, write_batch
from cartwheel.streaming.ingest import feed_stream, stream_path

LATE = "arrival bigint, event_ms bigint, record string, late array<struct<summary: string, lateness_ms: bigint>>"
SEEN = "summary string, event_ms bigint"


def _set_aside(stream: DataFrame, root: str, rows_of: Callable[[DataFrame], DataFrame], arrival: str, event_ms: str, record: str,
               summaries: Mapping[str, Windowed], texts_of: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Run ``stream`` to its end and return all late rows under ``root``.

    ``rows_of`` makes a batch's rows, which arrive in order of ``arrival``.
    ``texts_of`` may be a cheaper way to their columns ``arrival`` and ``record``.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = {}
        if batch_id > 0:
            seen = {r.summary: r.top for r in read_batches(spark, f"{root}/seen", SEEN, batch_id - 1).groupBy("summary").agg(F.max("event_ms").alias("top")).collect()}
        found = rows_of(batch).withColumn("digest", F.xxhash64(record))
        rows = lateness.flagged_rows(found, event_ms, summaries, arrival, "digest").persist()
        marked = lateness.late_rows(rows, arrival, summaries, lateness.block_size(batch, arrival), seen)
        late = F.filter(F.array(*(F.struct(F.lit(name).alias("summary"), F.col(f"late_{n}").alias("lateness_ms")) for n, name in enumerate(summaries))),
                        lambda one: one.lateness_ms.isNotNull())
        # Records are not sorted with the rest: only those that are late get their text back.  Equal records of one arrival share a mark.
        marks = marked.select(F.col(arrival).alias("arrival"), "digest", "event_ms", late.alias("late")).where(F.size("late") > 0).dropDuplicates(["arrival", "digest"])
        texts = (texts_of or rows_of)(batch).withColumn("digest", F.xxhash64(record)).select(F.col(arrival).alias("arrival"), "digest", F.col(record).alias("record"))
        write_batch(texts.join(marks.hint("shuffle_hash"), ["arrival", "digest"]).select("arrival", "event_ms", "record", "late"), f"{root}/late", batch_id, dealt=True)
        tops = rows.agg(*(F.struct(F.lit(name).alias("summary"), F.max(f"time_{n}").alias("event_ms")).alias(f"_{n}") for n, name in enumerate(summaries)))
        write_batch(tops.select(F.inline(F.array(*tops.columns))), f"{root}/seen", batch_id)
        rows.unpersist()

    stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    return read_batches(spark, f"{root}/late", LATE).select("arrival", "event_ms", "record", F.inline("late")).select("summary", "arrival", "event_ms", "lateness_ms", "record")


def late_clicks(spark: SparkSession, log_path: str, root: str, max_files: int | None = None) -> DataFrame:
    """Click records that came too late for a summary, once for each such summary, with the record as sent. Call again to go on."""
    reader = spark.readStream.schema(LOG_TOPIC_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _set_aside(reader.parquet(stream_path(log_path)), root, lateness.page_fields, "topic_offset", "ts", "value", lateness.click_summaries(), lambda log: log)


def late_cart_adds(spark: SparkSession, db_path: str, root: str, ops: Sequence[str] = LIVE, max_files: int | None = None) -> DataFrame:
    """Cart adds that came too late for their summary, as JSON. Call again to go on."""
    def adds(feed: DataFrame) -> DataFrame:
        return facts.cart_add_fact(feed, ops).withColumn("record", F.to_json(F.struct("*")))

    return _set_aside(feed_stream(spark, db_path, max_files), root, adds, "seq", "ts_ms", "record", lateness.cart_summaries())
