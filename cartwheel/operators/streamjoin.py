"""Order-line join with an event-time bound between the joined change envelopes.

The batch form states the result a stream gives when join state is kept
for ``bound_ms`` of event time on both sides: a line envelope matches the
order, activity and coupon envelopes whose ts_ms lie within the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.calendar import utc_date_text
from cartwheel.functions.values import as_int, as_long, as_money, money_product
from cartwheel.operators.cdc import image_key, table_envelopes
from cartwheel.operators.facts import LINE_COLUMNS, SPLIT_COLUMNS

RETENTION_MS = 1_805_000


def _live(feed: DataFrame, table: str) -> DataFrame:
    return table_envelopes(feed, table).where(F.col("op").isin("r", "c", "u"))


def _within(a_ts, b_ts, bound_ms: int):
    return (b_ts >= a_ts - F.lit(int(bound_ms))) & (b_ts <= a_ts + F.lit(int(bound_ms)))


def bounded_order_lines(feed: DataFrame, bound_ms: int = RETENTION_MS) -> DataFrame:
    """One row per line id from its latest envelope that has an order envelope within the bound."""
    a = F.col("after")
    lines = _live(feed, "order_detail").select(
        a["id"].alias("id"), F.col("seq").alias("line_seq"), F.col("ts_ms").alias("ts_ms"),
        a["order_id"].alias("order_id"), a["sku_id"].alias("sku_id"), a["sku_name"].alias("sku_name"),
        as_long(a["create_time"]).alias("create_time"), as_int(a["sku_num"]).alias("sku_num"),
        as_money(a["order_price"]).alias("order_price"),
        as_money(a["split_total_amount"]).alias("split_total_amount"),
        as_money(a["split_activity_amount"]).alias("split_activity_amount"),
        as_money(a["split_coupon_amount"]).alias("split_coupon_amount"))
    orders = _live(feed, "order_info").select(
        a["id"].alias("o_id"), F.col("seq").alias("o_seq"), F.col("ts_ms").alias("o_ts"),
        a["user_id"].alias("user_id"), a["province_id"].alias("province_id"))
    matched = lines.join(orders, (lines["order_id"] == orders["o_id"])
                         & _within(lines["ts_ms"], orders["o_ts"], bound_ms), "inner")
    line_cols = [c for c in lines.columns if c != "id"]
    best = matched.groupBy("id").agg(
        F.max_by(F.struct(*line_cols, "o_seq", "user_id", "province_id"),
                 F.struct("line_seq", "o_seq")).alias("b"))
    chosen = best.select("id", *[F.col(f"b.{c}").alias(c) for c in line_cols + ["user_id", "province_id"]])
    deleted = (table_envelopes(feed, "order_detail")
               .select(image_key("id").alias("id"), "seq", "op")
               .groupBy("id").agg(F.max_by("op", "seq").alias("last_op"))
               .where(F.col("last_op") == "d").select("id"))
    chosen = chosen.join(deleted, "id", "left_anti")
    acts = _live(feed, "order_detail_activity").select(
        a["order_detail_id"].alias("id"), F.col("seq").alias("a_seq"), F.col("ts_ms").alias("a_ts"),
        a["activity_id"].alias("activity_id"), a["activity_rule_id"].alias("activity_rule_id"))
    coups = _live(feed, "order_detail_coupon").select(
        a["order_detail_id"].alias("id"), F.col("seq").alias("c_seq"), F.col("ts_ms").alias("c_ts"),
        a["coupon_id"].alias("coupon_id"))
    with_act = (chosen.join(acts, (chosen["id"] == acts["id"]) & _within(chosen["ts_ms"], acts["a_ts"], bound_ms))
                .groupBy(chosen["id"]).agg(F.max_by(F.struct("activity_id", "activity_rule_id"), "a_seq").alias("x"))
                .select("id", "x.activity_id", "x.activity_rule_id"))
    with_cou = (chosen.join(coups, (chosen["id"] == coups["id"]) & _within(chosen["ts_ms"], coups["c_ts"], bound_ms))
                .groupBy(chosen["id"]).agg(F.max_by("coupon_id", "c_seq").alias("coupon_id")))
    out = (chosen.join(with_act, "id", "left").join(with_cou, "id", "left")
           .withColumn("split_original_amount", money_product("sku_num", "order_price"))
           .withColumn("date_id", utc_date_text("create_time")))
    return out.select(*LINE_COLUMNS, "date_id", "create_time", *SPLIT_COLUMNS, "split_total_amount", "ts_ms")
