import os

from cartwheel.operators.streamjoin import RETENTION_MS, bounded_order_lines
from cartwheel.streaming.linejoin import join_lines, joined_lines
from tests.feeds import envelope, feed
from tests.test_fact_streams import LINE, land, same

START = 1_772_323_200_000


def changes(count):
    """Made-up orders, one every ten minutes: some lines come near the end of the bound, some beyond it, some are changed or deleted."""
    rows = []
    for i in range(count):
        at, line = START + i * 600_000, {"id": f"l{i}", "order_id": f"o{i}", **LINE}
        apart = (0, RETENTION_MS, RETENTION_MS + 1)[i % 3]
        rows += [(at, "order_info", "c", {"id": f"o{i}", "user_id": "u", "province_id": "1"}, None), (at + apart, "order_detail", "c", line, None),
                 (at + apart + 5, "order_detail_activity", "c", {"id": "1", "order_detail_id": f"l{i}", "activity_id": "a"}, None)]
        if i % 4 == 0:
            rows.append((at + apart + 9, "order_detail", "u", line | {"sku_num": "5"}, line))
        if i % 5 == 0:
            rows.append((at + apart + 20, "order_detail", "d", None, line))
    return [envelope(seq, table, op, after, before, ts) for seq, (ts, table, op, after, before) in enumerate(sorted(rows, key=lambda r: r[0]))]


def test_stream_join_equals_batch_and_forgets(spark, scratch_dir):
    rows, landed, root = changes(120), os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    for low in range(0, len(rows), 120):
        land(spark, rows[low:low + 120], landed)
    query = join_lines(spark, landed, root, delay_ms=1000, max_files=1, buckets=2)
    query.awaitTermination()
    expected = bounded_order_lines(feed(spark, rows))
    assert expected.count() > 0 and same(joined_lines(spark, root, buckets=2).current(), expected)
    held = [p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators]
    assert max(held) < len(rows) and held[-1] < 40  # only what lies within the bound of the last changes
    # A restart goes on from the checkpoint: the order of this line is still held.
    last = START + 119 * 600_000 + RETENTION_MS - 100
    more = [envelope(9000, "order_detail", "c", {"id": "new", "order_id": "o119", **LINE}, ts_ms=last)]
    land(spark, more, landed)
    join_lines(spark, landed, root, delay_ms=1000, buckets=2).awaitTermination()
    assert same(joined_lines(spark, root, buckets=2).current(), bounded_order_lines(feed(spark, rows + more)))
