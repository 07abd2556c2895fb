"""Streaming landing of the change feeds: exactly once across a restart."""

import os

from cartwheel.plans import streams
from cartwheel.sources.tables import read_table
from cartwheel.streaming import ingest


def test_landing_is_exactly_once_across_restart(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "landed")
    first = streams.cdc_ingest(spark, sf0001, out_dir=out)
    n1 = first.count()
    again = streams.cdc_ingest(spark, sf0001, out_dir=out)
    expected = read_table(spark, sf0001, "db_topic").count() + read_table(spark, sf0001, "dim_topic").count()
    assert n1 == expected and again.count() == expected
    assert again.select("feed", "seq").distinct().count() == expected


def test_stream_path_for_single_files():
    assert ingest.stream_path("/a/b/db_topic.parquet") == "/a/b/[d]b_topic.parquet"
    assert ingest.stream_path("/a/b/feed") == "/a/b/feed"
