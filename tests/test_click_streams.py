"""Running click-log streams: any division into batches and any restart gives the batch result."""

import os
from cartwheel.streaming import clicks
from tests.test_traffic_cases import D1, DAY, log_df, rec


def append_log(log, folder, column="topic_offset", pieces=1):
    """Add the rows of ``log`` to a landed folder as ``pieces`` files in order of ``column``."""
    rows = log.toPandas().sort_values(column)
    size = -(-len(rows) // pieces)
    for i in range(0, len(rows), size):
        piece = log.sparkSession.createDataFrame(rows[i:i + size], log.schema)
        piece.coalesce(1).write.mode("append").parquet(folder)


def test_an_earlier_first_record_corrects_written_rows(spark, scratch_dir):
    landed, root = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "out")
    append_log(log_df(spark, [rec(1, D1 + DAY, page={"page_id": "p"})]), landed)
    assert [r.is_new for r in clicks.summarise_traffic(spark, landed, root).collect()] == ["1"]
    append_log(log_df(spark, [rec(2, D1, start={"entry": "icon"})]), landed)
    assert [(r.cur_date, r.is_new, r.uv_ct) for r in clicks.summarise_traffic(spark, landed, root).collect()] == [("2026-03-02", "0", 1)]


def test_split_stream_goes_on_after_a_restart(spark, scratch_dir):
    landed, root = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "out")
    append_log(log_df(spark, [rec(1, D1 + DAY, page={"page_id": "p"}), (2, 0, None, "{bad")]), landed)
    clicks.split_log(spark, landed, root)
    # Earlier by its clock, later by arrival: the anchor date stays.
    append_log(log_df(spark, [rec(3, D1, page={"page_id": "p"}), rec(4, D1 + DAY + 1, page={"page_id": "p"})]), landed)
    rows = clicks.split_log(spark, landed, root).collect()
    assert sorted((r.topic_offset, r.topic, r.is_new) for r in rows) == [
        (1, "dwd_traffic_page", "1"), (2, "dirty_data", None), (3, "dwd_traffic_page", "0"), (4, "dwd_traffic_page", "1")]
    assert len(os.listdir(os.path.join(root, "topics", "topic=dwd_traffic_page"))) == 2
