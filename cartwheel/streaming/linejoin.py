"""Order lines joined to their orders, activities and coupons in a stream that forgets old changes.

Changes of both sides wait for each other as long as their event times may
lie within a bound; the watermark then drops them from the join's state.
Each pair that meets is stored by line.  The fact of a line comes from its
newest change that has met an order, and from the newest changes that this
one has met.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.calendar import utc_date_text
from cartwheel.functions.values import as_int, as_long, as_money, money_product
from cartwheel.operators.cdc import image_key
from cartwheel.operators.facts import LINE_COLUMNS, SPLIT_COLUMNS
from cartwheel.operators.streamjoin import RETENTION_MS
from cartwheel.streaming.ingest import feed_stream
from cartwheel.streaming.keyed import KeyedTable

DELAY_MS = 600_000
# Tables that a line meets: the column there that names it, and the line's column for that.
PARTNERS = {"order_info": ("id", "order_id"), "order_detail_activity": ("order_detail_id", "id"), "order_detail_coupon": ("order_detail_id", "id")}
MATCHES = "id string, partner string, line_seq bigint, seq bigint, ts_ms bigint, line map<string,string>, other map<string,string>, op string"


def met_lines(spark: SparkSession, db_path: str, bound_ms: int, delay_ms: int, max_files: int | None) -> DataFrame:
    """The stream of pairs (columns as in MATCHES), and of each line's own changes with partner ``order_detail``."""
    feed = feed_stream(spark, db_path, max_files).withColumn("tbl", F.col("source.table"))
    live = feed.where("op in ('r', 'c', 'u')").withColumn("at", F.timestamp_millis("ts_ms"))
    delay, bound = f"{delay_ms} milliseconds", f"interval {bound_ms / 1000:.3f} seconds"
    # One join for all partners: a line waits under one key for each of them.
    keys = F.array(*(F.struct(F.lit(name).alias("partner"), F.col("after")[ours].alias("key")) for name, (_, ours) in PARTNERS.items()))
    lines = live.where("tbl = 'order_detail'").select(
        F.col("at").alias("line_at"), F.col("seq").alias("line_seq"), "ts_ms", F.col("after").alias("line"), F.explode(keys).alias("for")).select("*", "for.*")
    named = F.coalesce(*(F.when(F.col("tbl") == name, F.col("after")[theirs]) for name, (theirs, _) in PARTNERS.items()))
    others = live.where(F.col("tbl").isin(*PARTNERS)).select(
        F.col("at").alias("other_at"), F.col("tbl").alias("other_partner"), named.alias("other_key"), "seq", F.col("after").alias("other"))
    pairs = lines.withWatermark("line_at", delay).join(others.withWatermark("other_at", delay), F.expr(
        f"partner = other_partner and key = other_key and other_at between line_at - {bound} and line_at + {bound}"))
    met = pairs.select(F.col("line")["id"].alias("id"), "partner", "line_seq", "seq", "ts_ms", "line", "other", F.lit(None).cast("string").alias("op"))
    none = F.lit(None).cast("map<string,string>")
    own = feed.where("tbl = 'order_detail'").select(
        image_key("id").alias("id"), F.lit("order_detail").alias("partner"), F.lit(0).cast("bigint").alias("line_seq"), "seq", "ts_ms",
        none.alias("line"), none.alias("other"), "op")
    return met.unionByName(own)


def line_facts(matches: DataFrame) -> DataFrame:
    """Facts of the lines whose stored pairs ``matches`` has; a deleted line has none."""
    partner = F.col("partner")
    best = matches.groupBy("id").agg(
        F.max_by(F.when(partner == "order_info", F.struct("line_seq", "ts_ms", "line", "other")), F.when(partner == "order_info", F.col("line_seq"))).alias("b"),
        F.max_by(F.when(partner == "order_detail", F.col("op")), F.when(partner == "order_detail", F.col("seq"))).alias("last_op"),
    ).where("b is not null and coalesce(last_op, '') != 'd'").select("id", "b.*").withColumnRenamed("other", "placed")
    for name in ("activity", "coupon"):
        met = matches.where(partner == f"order_detail_{name}").select("id", "line_seq", F.col("other").alias(name))
        best = best.join(met, ["id", "line_seq"], "left")
    line, placed = F.col("line"), F.col("placed")
    rows = best.select(
        "id", line["order_id"].alias("order_id"), placed["user_id"].alias("user_id"), line["sku_id"].alias("sku_id"), line["sku_name"].alias("sku_name"),
        placed["province_id"].alias("province_id"), F.col("activity")["activity_id"].alias("activity_id"),
        F.col("activity")["activity_rule_id"].alias("activity_rule_id"), F.col("coupon")["coupon_id"].alias("coupon_id"),
        as_long(line["create_time"]).alias("create_time"), as_int(line["sku_num"]).alias("sku_num"), as_money(line["order_price"]).alias("order_price"),
        *(as_money(line[c]).alias(c) for c in ("split_activity_amount", "split_coupon_amount", "split_total_amount")), "ts_ms")
    return rows.withColumns({"split_original_amount": money_product("sku_num", "order_price"), "date_id": utc_date_text("create_time")}).select(
        *LINE_COLUMNS, "date_id", "create_time", *SPLIT_COLUMNS, "split_total_amount", "ts_ms")


def joined_lines(spark: SparkSession, root: str, **options) -> KeyedTable:
    """The fact table that the stream under ``root`` keeps."""
    schema = line_facts(spark.createDataFrame([], MATCHES)).schema
    return KeyedTable(spark, f"{root}/dwd_trade_order_detail", schema, ["id"], "id", **options)


def join_lines(spark: SparkSession, db_path: str, root: str, bound_ms: int = RETENTION_MS, delay_ms: int = DELAY_MS,
               max_files: int | None = None, **options) -> StreamingQuery:
    """Start the join over all changes that the checkpoint under ``root`` has not seen; it stops after them.

    Changes that come more than ``delay_ms`` after newer ones may be too late
    for the join.
    """
    matches = KeyedTable(spark, f"{root}/matches", MATCHES, ["id", "partner", "line_seq"], "id", newest="seq", **options)
    table = joined_lines(spark, root, **options)

    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = batch.where("id is not null").groupBy(*matches.keys).agg(
            F.max_by(F.struct(*(c for c in matches.columns if c not in matches.keys)), "seq").alias("_row"))
        matches.upsert(newest.select(*matches.keys, "_row.*"), batch_id)
        touched = matches.touched(batch_id)
        table.replace(line_facts(matches.current(batch_id, touched)), touched, batch_id)

    return (met_lines(spark, db_path, bound_ms, delay_ms, max_files).writeStream.foreachBatch(handle)
            .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
