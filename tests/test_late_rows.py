"""Late rows against a plain walk over arrivals, as a report and as streams that keep them aside."""

import os

import pytest
from cartwheel.plans import streams, traffic
from cartwheel.streaming import late
from tests.feeds import envelope, feed
from tests.test_click_streams import append_log


def late_by_walk(rows, width_ms, delay_ms):
    """Arrivals (number, event time, moves the watermark, counts) that come too late, with their lateness."""
    top, found = None, {}
    for arrival, ts, moves, counts in sorted(rows):
        if counts and top is not None and ts - ts % width_ms + width_ms <= top - delay_ms:
            found[arrival] = top - delay_ms - ts
        if moves:
            top = ts if top is None else max(top, ts)
    return found


def test_late_cart_adds(spark, scratch_dir):
    cart = lambda seq, ts: envelope(seq, "cart_info", "c", {"id": str(seq), "user_id": "u", "sku_id": "1", "sku_num": "1"}, ts_ms=ts)
    landed = os.path.join(scratch_dir, "db")
    feed(spark, [cart(1, 1000), cart(2, 4000), cart(3, 1500), cart(4, 2500)]).write.parquet(landed)
    kept = late.late_cart_adds(spark, landed, os.path.join(scratch_dir, "out")).collect()
    assert sorted((r.arrival, r.lateness_ms) for r in kept) == [(3, 2500), (4, 1500)]


def test_a_late_record_is_stored_once_for_all_summaries(spark, sf0001, scratch_dir):
    log = traffic.log_topic(spark, sf0001)
    kept = {}
    for name, rows in (("once", log), ("twice", log.union(log))):
        landed, root = os.path.join(scratch_dir, name), os.path.join(scratch_dir, f"{name}-out")
        append_log(rows, landed)
        kept[name] = late.late_clicks(spark, landed, root)
        assert spark.read.parquet(f"{root}/late").count() == kept[name].select("arrival").distinct().count() * (1 + (name == "twice")) < kept[name].count()
    assert kept["twice"].exceptAll(kept["once"]).exceptAll(kept["once"]).count() == 0
    assert kept["twice"].count() == 2 * kept["once"].count()
