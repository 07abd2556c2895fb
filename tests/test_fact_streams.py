"""Fact tables that a stream keeps: any division into batches, replays and restarts give the batch result."""

import os
import random

import pytest

from cartwheel.operators.cdc import LIVE
from cartwheel.operators.facts import cart_add_fact
from cartwheel.sources.tables import CHANGE_FEED_SCHEMA
from cartwheel.streaming import facts
from tests.feeds import envelope, feed

LINE = {"sku_id": "s", "sku_name": "n", "create_time": "1772323200000", "sku_num": "2", "order_price": "3.5"}


def random_changes(rng, count):
    """Made-up changes of a few orders: lines move between orders, rows are deleted and come back."""
    rows, now = [], {}
    for seq in range(1, count + 1):
        table = rng.choice(["order_info", "order_detail", "order_detail", "order_detail_activity", "order_detail_coupon", "payment_info",
                            "order_refund_info", "refund_payment"])
        key, order = str(rng.randrange(6)), str(rng.randrange(4))
        row = {"id": order if table == "order_info" else key, "order_id": order, "order_detail_id": str(rng.randrange(6)), "user_id": str(seq)}
        row |= {"payment_status": rng.choice(["1602", "1601"]), "refund_status": "0705" if table == "order_refund_info" else "1602", "order_status": rng.choice(["1003", "1006", "1006", "1006"]),
                "activity_id": str(seq), "coupon_id": str(seq), "split_total_amount": str(seq), "total_amount": "1.5", **LINE}
        before = now.pop((table, row["id"]), None)
        op = rng.choice("uuuud") if before else rng.choice("rc")
        if op != "d":
            now[table, row["id"]] = row
        rows.append(envelope(seq, table, op, None if op == "d" else row, before))
    whole = {"id": "9", "order_id": "9", "order_status": "1006", "total_amount": "2", **LINE}  # an order that has a row in every fact
    return rows + [envelope(count + 1, "order_info", "c", whole), envelope(count + 2, "order_refund_info", "c", whole | {"refund_status": "0705"}),
                   envelope(count + 3, "refund_payment", "c", whole | {"refund_status": "1602"}), envelope(count + 4, "order_detail", "c", whole)]


def land(spark, rows, folder):
    feed(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def same(left, right):
    right = right.select(*left.columns)
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


@pytest.mark.parametrize("fact", [facts.ORDER_DETAIL, facts.REFUND_PAYMENT], ids=lambda f: f.topic)
def test_any_division_gives_the_batch_result(spark, scratch_dir, fact):
    rows = random_changes(random.Random(fact.topic), 200)
    late = rows[60:100]  # arrive last, though later versions of their rows are there by then
    rest = rows[:60] + rows[100:]
    landed, root = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    for low in range(0, len(rest), 80):
        land(spark, rest[low:low + 80], landed)
    table = facts.keep_fact(spark, landed, root, fact, LIVE, max_files=1, buckets=3, compact_every=2)
    assert same(table, fact.build(feed(spark, rest), LIVE))
    land(spark, late, landed)
    table = facts.keep_fact(spark, landed, root, fact, LIVE, max_files=1, buckets=3, compact_every=2)
    expected = fact.build(feed(spark, rows), LIVE)
    assert expected.count() > 0 and same(table, expected)


def test_replay_changes_nothing_and_deletes_leave_the_table(spark, scratch_dir):
    table = facts.FactTable(spark, facts.ORDER_DETAIL, scratch_dir, LIVE, buckets=2)
    line = lambda key, order: {"id": key, "order_id": order, **LINE}
    first = [envelope(1, "order_info", "c", {"id": "1"}), envelope(2, "order_info", "c", {"id": "2"}),
             *(envelope(3 + i, "order_detail", "c", line(str(i), str(1 + i % 2))) for i in range(4))]
    table.apply(feed(spark, first), 0)
    assert table.rows.current().count() == 4
    second = feed(spark, [envelope(8, "order_detail", "d", None, line("0", "1")), envelope(9, "order_info", "d", None, {"id": "2"})])
    for _ in range(2):
        table.apply(second, 1)
        assert [r.id for r in table.rows.current().collect()] == ["2"]
        assert sorted(r.id for r in table.rows.written(1).where("deleted").collect()) == ["0", "1", "3"]
    # Re-delivered envelopes write no change at all.
    table.apply(feed(spark, [(20 + r[0], *r[1:]) for r in first[2:3]]).where("false").unionByName(feed(spark, [first[0]])), 2)
    assert table.rows.written(2).count() == 0
    assert [r.id for r in table.rows.current(0).orderBy("id").collect()] == ["0", "1", "2", "3"]


def test_cart_adds_keep_the_last_of_each_cart_row(spark, scratch_dir):
    landed, root = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    cart = lambda n: {"id": "7", "user_id": "u", "sku_id": "s", "sku_num": n}
    rows = [envelope(1, "cart_info", "c", cart("1")), envelope(2, "cart_info", "u", cart("4"), cart("1")), envelope(3, "cart_info", "u", cart("2"), cart("4")),
            envelope(4, "cart_info", "d", None, cart("2")), envelope(5, "cart_info", "c", {"user_id": "no id"})]
    land(spark, rows[1:], landed)
    land(spark, rows[:1], landed)
    adds = facts.keep_cart_adds(spark, landed, root, LIVE, max_files=1)
    assert same(adds, cart_add_fact(feed(spark, rows), LIVE))
    kept = facts.cart_table(spark, root).current().collect()
    assert [(r.id, r.seq, r.sku_num) for r in kept] == [("7", 2, 3)]


def test_empty_feed(spark, scratch_dir):
    spark.createDataFrame([], CHANGE_FEED_SCHEMA).write.parquet(os.path.join(scratch_dir, "feed"))
    assert facts.keep_fact(spark, os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out"), facts.ORDER_DETAIL).count() == 0
