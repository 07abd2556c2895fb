"""Worked cases of the trade facts and summaries on small made-up change feeds."""

from decimal import Decimal

from cartwheel.operators import facts
from tests.feeds import envelope as e
from tests.feeds import feed


def test_order_line_with_activity_and_no_coupon(spark):
    rows = [e(1, "order_info", "r", {"id": "o1", "user_id": "u1", "province_id": "3", "order_status": "1002"}),
            e(2, "order_detail", "r", {"id": "d1", "order_id": "o1", "sku_id": "s", "sku_num": "2",
                                       "order_price": "9.99", "split_total_amount": "19.98",
                                       "create_time": "1772323200000"}),
            e(3, "order_detail", "r", {"id": "d2", "order_id": "missing", "sku_num": "1", "order_price": "1"}),
            e(4, "order_detail_activity", "r", {"id": "a1", "order_detail_id": "d1", "activity_id": "A",
                                                "activity_rule_id": "R"})]
    out = facts.order_detail_fact(feed(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.id == "d1" and r.split_original_amount == Decimal("19.98") and r.coupon_id is None
    assert (r.activity_id, r.user_id, r.province_id, r.date_id) == ("A", "u1", "3", "2026-03-01")


def test_cancel_fact_takes_only_cancelled_status(spark):
    rows = []
    for i, status in enumerate(["1001", "1002", "1003"]):
        rows.append(e(10 + i, "order_info", "r", {"id": f"o{i}", "order_status": status, "operate_time": "5"}))
        rows.append(e(20 + i, "order_detail", "r", {"id": f"d{i}", "order_id": f"o{i}"}))
    out = facts.order_cancel_fact(feed(spark, rows)).collect()
    assert [r.id for r in out] == ["d2"] and out[0].cancel_time == 5
    both = facts.order_cancel_fact(feed(spark, rows), statuses=("1003", "1001")).collect()
    assert sorted(r.id for r in both) == ["d0", "d2"]


def test_cart_add_quantities(spark):
    rows = [e(1, "cart_info", "r", {"id": "c", "sku_num": "2"}),
            e(2, "cart_info", "u", {"id": "c", "sku_num": "5"}, {"id": "c", "sku_num": "2"}),
            e(3, "cart_info", "u", {"id": "c", "sku_num": "1"}, {"id": "c", "sku_num": "5"})]
    out = facts.cart_add_fact(feed(spark, rows), ("r", "c", "u")).orderBy("seq").collect()
    assert [r.sku_num for r in out] == [2, 3]
    assert [r.seq for r in facts.cart_add_fact(feed(spark, rows)).collect()] == [1]


def test_live_rows_follow_seq_and_deletes(spark):
    rows = [e(1, "order_info", "c", {"id": "o", "user_id": "u"}),
            e(2, "order_detail", "c", {"id": "d", "order_id": "o", "sku_num": "1"}, ts_ms=500),
            e(3, "order_detail", "u", {"id": "d", "order_id": "o", "sku_num": "4"}, ts_ms=100),
            e(4, "order_detail", "c", {"id": "x", "order_id": "o"}),
            e(5, "order_detail", "d", None, {"id": "x", "order_id": "o"})]
    out = facts.order_detail_fact(feed(spark, rows), ("r", "c", "u")).collect()
    assert [(r.id, r.sku_num, r.ts_ms) for r in out] == [("d", 4, 100)]


def test_unknown_appraisal_drops_comment(spark):
    rows = [e(1, "comment_info", "r", {"id": "k1", "appraise": "1201"}),
            e(2, "comment_info", "r", {"id": "k2", "appraise": "1205"})]
    dic = spark.createDataFrame([("1201", "good")], "dic_code string, dic_name string")
    out = facts.comment_fact(feed(spark, rows), dic).collect()
    assert [(r.id, r.appraise_name) for r in out] == [("k1", "good")]
