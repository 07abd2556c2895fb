"""Trade and interaction detail facts from the business change feed.

Join order keeps shuffles low: line-level tables (line, activity,
coupon) are aggregated by the line id and joined on it, so they share one
hash partitioning; only then is the result joined to orders on order_id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.calendar import utc_date_text
from cartwheel.functions.values import as_int, as_long, as_money, money_product
from cartwheel.operators.cdc import SNAPSHOT, current_rows, latest_by, table_envelopes

LINE_COLUMNS = ("id", "order_id", "user_id", "sku_id", "sku_name", "province_id",
                "activity_id", "activity_rule_id", "coupon_id")
SPLIT_COLUMNS = ("sku_num", "split_original_amount", "split_activity_amount", "split_coupon_amount")


def _a(name: str):
    return F.col("after")[name]


def orders(feed: DataFrame, ops: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Current order_info rows: order_id, user_id, province_id, order_status, operate_time, order_seq, order_ts_ms."""
    rows = current_rows(feed, "order_info", ops)
    return rows.select(F.col("id").alias("order_id"), _a("user_id").alias("user_id"),
                       _a("province_id").alias("province_id"), _a("order_status").alias("order_status"),
                       as_long(_a("operate_time")).alias("operate_time"),
                       F.col("seq").alias("order_seq"), F.col("ts_ms").alias("order_ts_ms"))


def line_rows(feed: DataFrame, ops: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Current order_detail rows with typed quantity, price, amounts and times."""
    rows = current_rows(feed, "order_detail", ops)
    return rows.select(
        "id", _a("order_id").alias("order_id"), _a("sku_id").alias("sku_id"), _a("sku_name").alias("sku_name"),
        as_long(_a("create_time")).alias("create_time"), as_int(_a("sku_num")).alias("sku_num"),
        as_money(_a("order_price")).alias("order_price"),
        as_money(_a("split_total_amount")).alias("split_total_amount"),
        as_money(_a("split_activity_amount")).alias("split_activity_amount"),
        as_money(_a("split_coupon_amount")).alias("split_coupon_amount"),
        "ts_ms", "seq")


def line_activities(feed: DataFrame, ops: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Per order_detail_id, the current activity row with the greatest seq."""
    rows = current_rows(feed, "order_detail_activity", ops).select(
        _a("order_detail_id").alias("id"), _a("activity_id").alias("activity_id"),
        _a("activity_rule_id").alias("activity_rule_id"), "seq")
    return latest_by(rows.where(F.col("id").isNotNull()), "id").drop("seq")


def line_coupons(feed: DataFrame, ops: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Per order_detail_id, the current coupon row with the greatest seq."""
    rows = current_rows(feed, "order_detail_coupon", ops).select(
        _a("order_detail_id").alias("id"), _a("coupon_id").alias("coupon_id"), "seq")
    return latest_by(rows.where(F.col("id").isNotNull()), "id").drop("seq")


def enrich_lines(lines: DataFrame, activities: DataFrame, coupons: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Lines left-joined to activity and coupon on the line id, then inner-joined to orders."""
    joined = (lines.join(activities, "id", "left")
              .join(coupons, "id", "left")
              .join(order_rows, "order_id", "inner"))
    return (joined
            .withColumn("split_original_amount", money_product("sku_num", "order_price"))
            .withColumn("date_id", utc_date_text("create_time")))


def order_line_facts(feed: DataFrame, ops: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Order lines with their order, activity, coupon and split amounts (all helper columns kept)."""
    return enrich_lines(line_rows(feed, ops), line_activities(feed, ops), line_coupons(feed, ops),
                        orders(feed, ops))


def order_detail_fact(feed: DataFrame, ops: Sequence[str] = SNAPSHOT, lines: DataFrame | None = None) -> DataFrame:
    """One row per current order line whose order exists.

    Here and below, ``lines`` are the rows of ``order_line_facts`` if they are at hand.
    """
    f = order_line_facts(feed, ops) if lines is None else lines
    return f.select(*LINE_COLUMNS, "date_id", "create_time", *SPLIT_COLUMNS, "split_total_amount", "ts_ms")


def order_cancel_fact(feed: DataFrame, ops: Sequence[str] = SNAPSHOT,
                      statuses: Sequence[str] = ("1003",), lines: DataFrame | None = None) -> DataFrame:
    """Order lines of orders in a cancelled status, with the cancel time and the order's ts_ms."""
    f = (order_line_facts(feed, ops) if lines is None else lines).where(F.col("order_status").isin(*statuses))
    return f.select(*LINE_COLUMNS, "date_id", F.col("operate_time").alias("cancel_time"), *SPLIT_COLUMNS,
                    "split_total_amount", F.col("order_ts_ms").alias("ts_ms"))


def payment_success_fact(feed: DataFrame, ops: Sequence[str] = SNAPSHOT, lines: DataFrame | None = None) -> DataFrame:
    """Order lines of orders with a successful payment (per order, the payment with the greatest seq)."""
    pays = current_rows(feed, "payment_info", ops).where(_a("payment_status") == "1602").select(
        _a("order_id").alias("order_id"), _a("payment_type").alias("payment_type_code"),
        as_long(_a("callback_time")).alias("callback_time"), F.col("ts_ms").alias("pay_ts_ms"), "seq")
    pays = latest_by(pays.where(F.col("order_id").isNotNull()), "order_id").drop("seq")
    f = (order_line_facts(feed, ops) if lines is None else lines).drop("callback_time").join(pays, "order_id", "inner")
    return f.select(F.col("id").alias("order_detail_id"), *LINE_COLUMNS[1:], "payment_type_code", "callback_time",
                    *SPLIT_COLUMNS, F.col("split_total_amount").alias("split_payment_amount"),
                    F.col("pay_ts_ms").alias("ts_ms"))


def order_refund_fact(feed: DataFrame, ops: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Refund requests of refunded orders, with the order's province."""
    refunds = current_rows(feed, "order_refund_info", ops)
    refunded = orders(feed, ops).where(F.col("order_status") == "1006").select("order_id", "province_id")
    r = refunds.select(
        "id", _a("user_id").alias("user_id"), _a("order_id").alias("order_id"), _a("sku_id").alias("sku_id"),
        as_long(_a("create_time")).alias("create_time"), _a("refund_type").alias("refund_type_code"),
        _a("refund_reason_type").alias("refund_reason_type_code"), _a("refund_reason_txt").alias("refund_reason_txt"),
        as_int(_a("refund_num")).alias("refund_num"), as_money(_a("refund_amount")).alias("refund_amount"),
        "ts_ms")
    j = r.join(refunded, "order_id", "inner")
    return j.select("id", "user_id", "order_id", "sku_id", "province_id",
                    utc_date_text("create_time").alias("date_id"), "create_time", "refund_type_code",
                    "refund_reason_type_code", "refund_reason_txt", "refund_num", "refund_amount", "ts_ms")


def refund_payment_fact(feed: DataFrame, ops: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Successful refund payments matched to completed refund requests of refunded orders.

    Refund requests are reduced to one per (order_id, sku_id), the one with
    the greatest seq, before the join, so a payment never fans out.
    """
    pays = current_rows(feed, "refund_payment", ops).where(_a("refund_status") == "1602").select(
        "id", _a("order_id").alias("order_id"), _a("sku_id").alias("sku_id"),
        _a("payment_type").alias("payment_type_code"), as_long(_a("callback_time")).alias("callback_time"),
        as_money(_a("total_amount")).alias("refund_amount"), "ts_ms")
    reqs = current_rows(feed, "order_refund_info", ops).where(_a("refund_status") == "0705").select(
        _a("order_id").alias("order_id"), _a("sku_id").alias("sku_id"), _a("user_id").alias("user_id"),
        as_int(_a("refund_num")).alias("refund_num"), "seq")
    reqs = latest_by(reqs, ["order_id", "sku_id"]).drop("seq")
    refunded = orders(feed, ops).where(F.col("order_status") == "1006").select("order_id", "province_id")
    j = pays.join(reqs, ["order_id", "sku_id"], "inner").join(refunded, "order_id", "inner")
    return j.select("id", "user_id", "order_id", "sku_id", "province_id", "payment_type_code",
                    utc_date_text("callback_time").alias("date_id"), "callback_time", "refund_num",
                    "refund_amount", "ts_ms")


def comment_fact(feed: DataFrame, dictionary: DataFrame, ops: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Comments with the appraisal code's name; unknown codes drop the comment.

    ``dictionary`` holds dic_code and dic_name of the current code dictionary.
    """
    comments = current_rows(feed, "comment_info", ops).select(
        "id", _a("user_id").alias("user_id"), _a("sku_id").alias("sku_id"), _a("appraise").alias("appraise"),
        _a("comment_txt").alias("comment_txt"), "ts_ms")
    dic = dictionary.select(F.col("dic_code").alias("appraise"), F.col("dic_name").alias("appraise_name"))
    j = comments.join(dic, "appraise", "inner")
    return j.select("id", "user_id", "sku_id", "appraise", "appraise_name", "comment_txt", "ts_ms")


def cart_add_fact(feed: DataFrame, ops: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Cart adds: new carts (r, c) and positive quantity increases (u), one row per envelope."""
    env = table_envelopes(feed, "cart_info").where(F.col("op").isin(*ops))
    after_n = as_int(F.col("after")["sku_num"])
    before_n = as_int(F.col("before")["sku_num"])
    delta = after_n.cast("bigint") - before_n
    num = (F.when(F.col("op").isin("r", "c"), after_n)
           .when((F.col("op") == "u") & (delta > 0), delta))
    keep = F.col("op").isin("r", "c") | ((F.col("op") == "u") & F.coalesce(delta > 0, F.lit(False)))
    return env.where(keep).select(
        "seq", _a("id").alias("id"), _a("user_id").alias("user_id"), _a("sku_id").alias("sku_id"),
        num.try_cast("int").alias("sku_num"), "ts_ms")
