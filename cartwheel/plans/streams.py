"""Streaming jobs run to completion over the landed inputs, with their results read back."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import facts, lateness, versions
from cartwheel.operators.cdc import LIVE
from cartwheel.plans import traffic
from cartwheel.session import checkpoint_root, reuse
from cartwheel.sources.tables import read_table, table_path
from cartwheel.streaming import clicks, ingest, late


def cdc_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land db_topic and dim_topic as one feed table partitioned by tbl and dt, then read it back.

    ``out_dir`` holds the table and its stream checkpoint; by default a fresh
    folder under the session's checkpoint root.
    """
    root = out_dir or f"{checkpoint_root(spark)}/cdc_ingest/{uuid.uuid4().hex}"
    query = ingest.land_change_feeds(spark, table_path(base_dir, "db_topic"), table_path(base_dir, "dim_topic"),
                                     f"{root}/feed", f"{root}/_checkpoint")
    query.awaitTermination()
    return ingest.read_landed(spark, f"{root}/feed")


def base_log_split_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The click log split into topic folders by a stream; the same ``out_dir`` goes on where it stopped."""
    root = out_dir or f"{checkpoint_root(spark)}/base_log_split/{uuid.uuid4().hex}"
    return clicks.split_log(spark, table_path(base_dir, "log_topic"), root)


def traffic_window_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The traffic summary kept by a stream; rows that the batch job has otherwise go to ``differences``."""
    root = out_dir or f"{checkpoint_root(spark)}/traffic_window/{uuid.uuid4().hex}"
    written = clicks.summarise_traffic(spark, table_path(base_dir, "log_topic"), root)
    report = clicks.differences(written, traffic.traffic_window(spark, base_dir))
    report.write.parquet(f"{root}/differences/{uuid.uuid4().hex}")
    return written


def late_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each windowed summary's stream would drop as late under its watermark delay.

    Click-log summaries take arrival order from the topic offset, trade
    summaries from the change-feed seq.  Delays: 0 s for the summaries with
    monotonous watermarks, 3 s for keywords, 10 s for the 2-minute profiles.
    """
    log, feed = read_table(spark, base_dir, "log_topic"), read_table(spark, base_dir, "db_topic")
    lines = versions.retract_and_replace(versions.line_versions(feed)).withColumn("place", F.col("seq") * 2 + F.col("step"))
    seqs = lateness.block_size(feed, "seq")
    parts = [
        (lateness.page_fields(log), "topic_offset", "ts", lateness.click_summaries(), lateness.block_size(log, "topic_offset")),
        (facts.cart_add_fact(feed, LIVE), "seq", "ts_ms", lateness.cart_summaries(), seqs),
        (lines, "place", "ts_ms", lateness.line_summaries(), 2 * seqs),
    ]
    reports = []
    for rows, arrival, event_ms, summaries, block in parts:
        flagged = reuse(lateness.flagged_rows(rows, event_ms, summaries, arrival))
        reports.append(lateness.late_summary(lateness.late_rows(flagged, arrival, summaries, block), summaries))
    return reduce(DataFrame.unionByName, reports)


def late_click_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Click records that came too late for a windowed summary, kept aside by a stream; the same ``out_dir`` goes on where it stopped."""
    root = out_dir or f"{checkpoint_root(spark)}/late_clicks/{uuid.uuid4().hex}"
    return late.late_clicks(spark, table_path(base_dir, "log_topic"), root)
