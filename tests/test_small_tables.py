"""Jobs over small landed tables with results worked out by hand (all rows are made up)."""

import json
import os

import pytest

from cartwheel.operators import routing, streamjoin
from cartwheel.plans import traffic
from tests.feeds import envelope, feed
from tests.test_traffic_cases import D1, log_df, rec


def search(offset, ts, text):
    return rec(offset, ts, page={"page_id": "good_list", "last_page_id": "search", "item_type": "keyword", "item": text})


@pytest.fixture
def tables(spark, scratch_dir):
    """A base folder with a page far ahead of two searches, a comment and two versions of its order."""
    log_df(spark, [rec(1, D1 + 60_000, page={"page_id": "home"}), search(2, D1, "abc 手机 abc"), search(3, D1 + 58_000, "abc")]
           ).write.parquet(os.path.join(scratch_dir, "log_topic.parquet"))
    spark.createDataFrame([("手机",)], "word string").write.parquet(os.path.join(scratch_dir, "segment_dict.parquet"))
    spark.createDataFrame([("a.txt", "abc,def")], "path string, content string").write.parquet(
        os.path.join(scratch_dir, "word_files.parquet"))
    feed(spark, [envelope(1, "order_info", "c", {"id": "o1", "order_status": "1001"}, ts_ms=1000),
                 envelope(2, "order_info", "c", {"id": "o1", "order_status": "1002"}, ts_ms=2000),
                 envelope(3, "comment_info", "c", {"id": "c1", "order_id": "o1"}, ts_ms=2500)]
         ).write.parquet(os.path.join(scratch_dir, "db_topic.parquet"))
    return scratch_dir


def test_keywords_count_per_window(spark, tables):
    rows = traffic.keyword_window(spark, tables).collect()
    assert sorted((r.stt[-8:], r.keyword, r.keyword_count) for r in rows) == [
        ("00:00:00", "abc", 2), ("00:00:00", "手机", 1), ("00:00:50", "abc", 1)]


def test_order_lines_join_within_the_bound_only(spark):
    bound = streamjoin.RETENTION_MS
    rows = [envelope(1, "order_info", "c", {"id": "o1", "user_id": "u"}, ts_ms=0),
            envelope(2, "order_detail", "c", {"id": "1", "order_id": "o1"}, ts_ms=bound),
            envelope(3, "order_detail", "c", {"id": "2", "order_id": "o1"}, ts_ms=bound + 1)]
    assert [r.id for r in streamjoin.bounded_order_lines(feed(spark, rows)).collect()] == ["1"]


def test_routed_events_are_json_in_one_folder_per_sink(spark, scratch_dir):
    rows = spark.createDataFrame([("a", 1, 5, {"id": "1", "gone": None}), ("b", 2, 6, {"id": "2"})],
                                 "sink_table string, seq long, ts long, data map<string,string>")
    out = os.path.join(scratch_dir, "sinks")
    routing.write_routed(rows, out)
    assert json.loads(spark.read.parquet(f"{out}/sink_table=a").first().json) == {"id": "1", "ts": 5}
    assert json.loads(spark.read.parquet(f"{out}/sink_table=b").first().json) == {"id": "2", "ts": 6}
