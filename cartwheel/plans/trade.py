"""Trade and interaction jobs over the business change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import bloom, dims, facts, streamjoin, summaries, versions
from cartwheel.operators.cdc import SNAPSHOT
from cartwheel.plans.dimensions import SKU_SNOWFLAKE_ENRICH_SQL
from cartwheel.sources.tables import read_table


def db_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "db_topic")


def dim_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dim_topic")


def order_detail_fact(spark: SparkSession, base_dir: str, ops: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Order-line facts from snapshot rows, with order, activity, coupon and split amounts."""
    return facts.order_detail_fact(db_feed(spark, base_dir), ops)


def order_detail_fact_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-line facts over live changes: the latest version of every source row counts."""
    return facts.order_detail_fact(db_feed(spark, base_dir), ("r", "c", "u"))


def order_cancel_fact(spark: SparkSession, base_dir: str, ops: Sequence[str] = SNAPSHOT,
                      statuses: Sequence[str] = ("1003",)) -> DataFrame:
    """Order lines of cancelled orders, with the cancel time."""
    return facts.order_cancel_fact(db_feed(spark, base_dir), ops, statuses)


def payment_success_fact(spark: SparkSession, base_dir: str, ops: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Order lines of orders with a successful payment."""
    return facts.payment_success_fact(db_feed(spark, base_dir), ops)


def order_refund_fact(spark: SparkSession, base_dir: str, ops: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Refund requests of refunded orders, with province, type, reason and amount."""
    return facts.order_refund_fact(db_feed(spark, base_dir), ops)


def refund_payment_fact(spark: SparkSession, base_dir: str, ops: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Successful refund payments of completed refund requests of refunded orders."""
    return facts.refund_payment_fact(db_feed(spark, base_dir), ops)


def code_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current base_dic entries (dic_code, dic_name) from the dimension feed."""
    state = dims.dim_upsert(dim_feed(spark, base_dir), tables=["base_dic"])
    return dims.dim_table(state, "base_dic", ["dic_name"]).withColumnRenamed("id", "dic_code")


def comment_fact(spark: SparkSession, base_dir: str, ops: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Comments with their appraisal name; comments with unknown codes are dropped."""
    return facts.comment_fact(db_feed(spark, base_dir), code_dictionary(spark, base_dir), ops)


def cart_add_fact(spark: SparkSession, base_dir: str, ops: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Cart-add facts: new carts and positive quantity increases."""
    return facts.cart_add_fact(db_feed(spark, base_dir), ops)


def _snap(table: str, key: str = "id") -> str:
    """SQL: per after[key], the op 'r' envelope of ``table`` with the greatest seq."""
    return f"""(SELECT * FROM (
      SELECT *, after['{key}'] AS k,
             row_number() OVER (PARTITION BY after['{key}'] ORDER BY seq DESC) AS rn
      FROM db_topic WHERE struct_extract(source, 'table') = '{table}' AND op = 'r'
        AND after['{key}'] IS NOT NULL) WHERE rn = 1)"""


def _ms_date(expr: str) -> str:
    return f"strftime(make_timestamp(({expr}) * 1000), '%Y-%m-%d')"


MONEY_SQL = "DECIMAL(16,2)"

ORDER_LINES_SQL = f"""
WITH od AS {_snap('order_detail')}, oi AS {_snap('order_info')},
act AS (
  SELECT after['order_detail_id'] AS id, arg_max(after['activity_id'], seq) AS activity_id,
         arg_max(after['activity_rule_id'], seq) AS activity_rule_id
  FROM {_snap('order_detail_activity')} WHERE after['order_detail_id'] IS NOT NULL GROUP BY 1),
cou AS (
  SELECT after['order_detail_id'] AS id, arg_max(after['coupon_id'], seq) AS coupon_id
  FROM {_snap('order_detail_coupon')} WHERE after['order_detail_id'] IS NOT NULL GROUP BY 1),
lines AS (
  SELECT od.k AS id, od.after['order_id'] AS order_id, oi.after['user_id'] AS user_id,
         od.after['sku_id'] AS sku_id, od.after['sku_name'] AS sku_name, oi.after['province_id'] AS province_id,
         act.activity_id, act.activity_rule_id, cou.coupon_id,
         {_ms_date("TRY_CAST(od.after['create_time'] AS BIGINT)")} AS date_id,
         TRY_CAST(od.after['create_time'] AS BIGINT) AS create_time,
         TRY_CAST(od.after['sku_num'] AS INTEGER) AS sku_num,
         TRY_CAST(TRY_CAST(od.after['sku_num'] AS INTEGER)
                  * TRY_CAST(od.after['order_price'] AS {MONEY_SQL}) AS {MONEY_SQL}) AS split_original_amount,
         TRY_CAST(od.after['split_activity_amount'] AS {MONEY_SQL}) AS split_activity_amount,
         TRY_CAST(od.after['split_coupon_amount'] AS {MONEY_SQL}) AS split_coupon_amount,
         TRY_CAST(od.after['split_total_amount'] AS {MONEY_SQL}) AS split_total_amount,
         od.ts_ms, oi.after['order_status'] AS order_status,
         TRY_CAST(oi.after['operate_time'] AS BIGINT) AS operate_time, oi.ts_ms AS order_ts_ms
  FROM od JOIN oi ON od.after['order_id'] = oi.k
  LEFT JOIN act ON act.id = od.k LEFT JOIN cou ON cou.id = od.k)
"""

ORDER_DETAIL_FACT_SQL = ORDER_LINES_SQL + """
SELECT id, order_id, user_id, sku_id, sku_name, province_id, activity_id, activity_rule_id, coupon_id,
       date_id, create_time, sku_num, split_original_amount, split_activity_amount, split_coupon_amount,
       split_total_amount, ts_ms FROM lines
"""

ORDER_CANCEL_FACT_SQL = ORDER_LINES_SQL + """
SELECT id, order_id, user_id, sku_id, sku_name, province_id, activity_id, activity_rule_id, coupon_id,
       date_id, operate_time AS cancel_time, sku_num, split_original_amount, split_activity_amount,
       split_coupon_amount, split_total_amount, order_ts_ms AS ts_ms
FROM lines WHERE order_status = '1003'
"""

PAYMENT_SUCCESS_FACT_SQL = ORDER_LINES_SQL + f"""
, pays AS (
  SELECT after['order_id'] AS order_id, arg_max(after['payment_type'], seq) AS payment_type_code,
         arg_max(TRY_CAST(after['callback_time'] AS BIGINT), seq) AS callback_time, arg_max(ts_ms, seq) AS ts_ms
  FROM {_snap('payment_info')} WHERE after['payment_status'] = '1602' AND after['order_id'] IS NOT NULL
  GROUP BY 1)
SELECT l.id AS order_detail_id, l.order_id, l.user_id, l.sku_id, l.sku_name, l.province_id, l.activity_id,
       l.activity_rule_id, l.coupon_id, p.payment_type_code, p.callback_time, l.sku_num,
       l.split_original_amount, l.split_activity_amount, l.split_coupon_amount,
       l.split_total_amount AS split_payment_amount, p.ts_ms
FROM lines l JOIN pays p ON l.order_id = p.order_id
"""

ORDER_REFUND_FACT_SQL = f"""
WITH r AS {_snap('order_refund_info')}, oi AS {_snap('order_info')}
SELECT r.k AS id, r.after['user_id'] AS user_id, r.after['order_id'] AS order_id, r.after['sku_id'] AS sku_id,
       oi.after['province_id'] AS province_id,
       {_ms_date("TRY_CAST(r.after['create_time'] AS BIGINT)")} AS date_id,
       TRY_CAST(r.after['create_time'] AS BIGINT) AS create_time,
       r.after['refund_type'] AS refund_type_code, r.after['refund_reason_type'] AS refund_reason_type_code,
       r.after['refund_reason_txt'] AS refund_reason_txt, TRY_CAST(r.after['refund_num'] AS INTEGER) AS refund_num,
       TRY_CAST(r.after['refund_amount'] AS {MONEY_SQL}) AS refund_amount, r.ts_ms
FROM r JOIN oi ON r.after['order_id'] = oi.k AND oi.after['order_status'] = '1006'
"""

REFUND_PAYMENT_FACT_SQL = f"""
WITH p AS {_snap('refund_payment')}, oi AS {_snap('order_info')},
req AS (
  SELECT after['order_id'] AS order_id, after['sku_id'] AS sku_id,
         arg_max(after['user_id'], seq) AS user_id, arg_max(TRY_CAST(after['refund_num'] AS INTEGER), seq) AS refund_num
  FROM {_snap('order_refund_info')} WHERE after['refund_status'] = '0705' GROUP BY 1, 2)
SELECT p.k AS id, req.user_id, p.after['order_id'] AS order_id, p.after['sku_id'] AS sku_id,
       oi.after['province_id'] AS province_id, p.after['payment_type'] AS payment_type_code,
       {_ms_date("TRY_CAST(p.after['callback_time'] AS BIGINT)")} AS date_id,
       TRY_CAST(p.after['callback_time'] AS BIGINT) AS callback_time, req.refund_num,
       TRY_CAST(p.after['total_amount'] AS {MONEY_SQL}) AS refund_amount, p.ts_ms
FROM p JOIN req ON p.after['order_id'] = req.order_id AND p.after['sku_id'] = req.sku_id
JOIN oi ON p.after['order_id'] = oi.k AND oi.after['order_status'] = '1006'
WHERE p.after['refund_status'] = '1602'
"""

# Upsert replay of one dimension table as SQL: the last non-empty write of
# each cell after the row's last delete, for rows whose last envelope is not a delete.
def _dim_state_sql(table: str, key: str = "id") -> str:
    return f"""(
  WITH ch AS (
    SELECT CASE WHEN op = 'd' THEN before['{key}'] ELSE after['{key}'] END AS row_key, seq, op, after
    FROM dim_topic WHERE struct_extract(source, 'table') = '{table}'),
  heads AS (
    SELECT row_key, max(seq) AS last_seq, arg_max(op, seq) AS last_op,
           max(CASE WHEN op = 'd' THEN seq END) AS del_seq
    FROM ch WHERE row_key IS NOT NULL GROUP BY 1),
  cells AS (
    SELECT row_key, k AS col, arg_max(v, seq) AS val, max(seq) AS cell_seq FROM (
      SELECT row_key, seq, unnest(map_keys(after)) AS k, unnest(map_values(after)) AS v
      FROM ch WHERE op <> 'd' AND row_key IS NOT NULL)
    WHERE v IS NOT NULL AND v <> '' GROUP BY 1, 2)
  SELECT h.row_key, h.last_seq, c.col, c.val
  FROM heads h LEFT JOIN cells c ON h.row_key = c.row_key AND c.cell_seq > coalesce(h.del_seq, -1)
  WHERE h.last_op <> 'd')"""


COMMENT_FACT_SQL = f"""
WITH c AS {_snap('comment_info')},
dic AS (SELECT row_key AS dic_code, val AS dic_name FROM {_dim_state_sql('base_dic', 'dic_code')} WHERE col = 'dic_name')
SELECT c.k AS id, c.after['user_id'] AS user_id, c.after['sku_id'] AS sku_id, c.after['appraise'] AS appraise,
       dic.dic_name AS appraise_name, c.after['comment_txt'] AS comment_txt, c.ts_ms
FROM c JOIN dic ON c.after['appraise'] = dic.dic_code
"""

CART_ADD_FACT_SQL = """
SELECT seq, after['id'] AS id, after['user_id'] AS user_id, after['sku_id'] AS sku_id,
       TRY_CAST(after['sku_num'] AS INTEGER) AS sku_num, ts_ms
FROM db_topic WHERE struct_extract(source, 'table') = 'cart_info' AND op = 'r'
"""


def cart_add_uu_window(spark: SparkSession, base_dir: str, width_ms: int = 2_000) -> DataFrame:
    """Users making their first cart add of the day per 2 s window."""
    return summaries.cart_add_uu_window(cart_add_fact(spark, base_dir), width_ms)


def province_names(spark: SparkSession, base_dir: str) -> DataFrame:
    state = dims.dim_upsert(dim_feed(spark, base_dir), ["base_province"])
    return dims.dim_table(state, "base_province", ["name"]).select(
        F.col("id").alias("province_id"), F.col("name").alias("province_name"))


def province_order_window(spark: SparkSession, base_dir: str, width_ms: int = 4_000) -> DataFrame:
    """Order amount and distinct orders per province per 4 s window, with retractions of old versions."""
    rows = versions.retract_and_replace(versions.line_versions(db_feed(spark, base_dir)))
    return summaries.province_order_window(rows, province_names(spark, base_dir), width_ms)


def sku_order_window(spark: SparkSession, base_dir: str, width_ms: int = 10_000) -> DataFrame:
    """Amounts per SKU per 10 s window at each line's latest version, with product and category names."""
    lines = versions.latest_versions(versions.line_versions(db_feed(spark, base_dir)))
    agg = summaries.sku_order_window(lines, width_ms)
    return with_product_names(spark, base_dir, agg)


def with_product_names(spark: SparkSession, base_dir: str, rows: DataFrame) -> DataFrame:
    """SKU sums with the current names of the product, its brand and its categories."""
    names = dims.sku_snowflake(dims.dim_upsert(dim_feed(spark, base_dir), list(SKU_TABLES)))
    return rows.join(names, "sku_id", "left").select(
        "stt", "edt", "cur_date", "sku_id", "sku_name", "spu_id", "spu_name", "trademark_id", "trademark_name", "category3_id", "category3_name",
        "category2_id", "category2_name", "category1_id", "category1_name", "original_amount", "activity_reduce_amount", "coupon_reduce_amount",
        "order_amount")


def composite_key_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first order change event per (order id, capture time); re-deliveries dropped exactly."""
    return versions.first_per_key(versions.order_change_keys(db_feed(spark, base_dir)))


def bloom_key_dedup(spark: SparkSession, base_dir: str, n: int = 1_000_000, fpp: float = 0.01) -> DataFrame:
    """First-occurrence filter on (order id, capture time) through Bloom filters of capacity n and rate fpp."""
    keys = versions.order_change_keys(db_feed(spark, base_dir)).select("seq", "order_id", "ts_ms", "op")
    return bloom.bloom_first_occurrence(keys, "order_id", "ts_ms", "seq", n=n, fpp=fpp)


def order_detail_stream_join(spark: SparkSession, base_dir: str,
                             bound_ms: int = streamjoin.RETENTION_MS) -> DataFrame:
    """Order-line facts where joined envelopes lie within the 1805 s join-state retention of each other."""
    return streamjoin.bounded_order_lines(db_feed(spark, base_dir), bound_ms)


SKU_TABLES = ("sku_info", "spu_info", "base_trademark", "base_category1", "base_category2", "base_category3")


COMPOSITE_KEY_DEDUP_SQL = """
SELECT arg_min(seq, seq) AS seq, order_id, ts_ms, arg_min(op, seq) AS op FROM (
  SELECT seq, op, ts_ms,
         TRY_CAST(CASE WHEN op = 'd' THEN before['id'] ELSE after['id'] END AS BIGINT) AS order_id
  FROM db_topic WHERE struct_extract(source, 'table') = 'order_info')
WHERE order_id IS NOT NULL GROUP BY order_id, ts_ms
"""

CART_ADD_UU_WINDOW_SQL = CART_ADD_FACT_SQL.join(["WITH adds AS (", """),
firsts AS (
  SELECT user_id, CAST(floor(ts_ms / 86400000) AS BIGINT) AS day, min(ts_ms) AS ts_ms FROM adds GROUP BY 1, 2)
SELECT strftime(make_timestamp(w * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((w + 2000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(make_timestamp(w * 1000), '%Y-%m-%d') AS cur_date, CAST(count(*) AS BIGINT) AS cart_add_uu_ct
FROM (SELECT ts_ms - (((ts_ms % 2000) + 2000) % 2000) AS w FROM firsts) GROUP BY w
"""])

LINE_VERSIONS_SQL = f"""
WITH lv AS (
  SELECT after['id'] AS id, seq, ts_ms, after['order_id'] AS order_id, after['sku_id'] AS sku_id,
         TRY_CAST(after['sku_num'] AS INTEGER) AS sku_num, TRY_CAST(after['order_price'] AS {MONEY_SQL}) AS order_price,
         TRY_CAST(after['split_total_amount'] AS {MONEY_SQL}) AS split_total_amount,
         TRY_CAST(after['split_activity_amount'] AS {MONEY_SQL}) AS split_activity_amount,
         TRY_CAST(after['split_coupon_amount'] AS {MONEY_SQL}) AS split_coupon_amount
  FROM db_topic WHERE struct_extract(source, 'table') = 'order_detail' AND op IN ('r', 'c', 'u')),
ord AS (
  SELECT after['id'] AS order_id, arg_max(after['province_id'], seq) AS province_id
  FROM db_topic WHERE struct_extract(source, 'table') = 'order_info' AND op <> 'd' GROUP BY 1),
versions AS (SELECT lv.*, ord.province_id FROM lv JOIN ord ON lv.order_id = ord.order_id)
"""

PROVINCE_ORDER_WINDOW_SQL = LINE_VERSIONS_SQL + """
, v AS (
  SELECT *, coalesce(split_total_amount, 0) AS amount,
         lag(coalesce(split_total_amount, 0)) OVER (PARTITION BY id ORDER BY seq) AS prev_amount,
         lag(ts_ms) OVER (PARTITION BY id ORDER BY seq) AS prev_ts
  FROM versions),
rows AS (
  SELECT order_id, province_id, amount, ts_ms FROM v
  UNION ALL
  SELECT order_id, province_id, -prev_amount, prev_ts FROM v WHERE prev_ts IS NOT NULL),
prov AS (SELECT row_key AS province_id, val AS province_name FROM """ + _dim_state_sql("base_province") + """ WHERE col = 'name'),
agg AS (
  SELECT ts_ms - (((ts_ms % 4000) + 4000) % 4000) AS w, province_id,
         CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, CAST(sum(amount) AS DECIMAL(26,2)) AS order_amount
  FROM rows GROUP BY 1, 2)
SELECT strftime(make_timestamp(w * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((w + 4000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(make_timestamp(w * 1000), '%Y-%m-%d') AS cur_date, agg.province_id,
       coalesce(prov.province_name, '') AS province_name, order_count, order_amount
FROM agg LEFT JOIN prov ON agg.province_id = prov.province_id
"""

SKU_ORDER_WINDOW_SQL = LINE_VERSIONS_SQL + """
, best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, seq DESC) AS rn FROM versions)
  WHERE rn = 1),
agg AS (
  SELECT ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS w, sku_id,
         CAST(sum(coalesce(TRY_CAST(sku_num * order_price AS DECIMAL(16,2)), 0)) AS DECIMAL(26,2)) AS original_amount,
         CAST(sum(coalesce(split_activity_amount, 0)) AS DECIMAL(26,2)) AS activity_reduce_amount,
         CAST(sum(coalesce(split_coupon_amount, 0)) AS DECIMAL(26,2)) AS coupon_reduce_amount,
         CAST(sum(coalesce(split_total_amount, 0)) AS DECIMAL(26,2)) AS order_amount
  FROM best GROUP BY 1, 2),
snow AS (""" + SKU_SNOWFLAKE_ENRICH_SQL + """)
SELECT strftime(make_timestamp(w * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((w + 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(make_timestamp(w * 1000), '%Y-%m-%d') AS cur_date, agg.sku_id,
       snow.sku_name, snow.spu_id, snow.spu_name, snow.trademark_id, snow.trademark_name, snow.category3_id,
       snow.category3_name, snow.category2_id, snow.category2_name, snow.category1_id, snow.category1_name,
       original_amount, activity_reduce_amount, coupon_reduce_amount, order_amount
FROM agg LEFT JOIN snow ON agg.sku_id = snow.sku_id
"""


def _live_rows(table: str, key: str = "id") -> str:
    """SQL: current rows of ``table`` over all ops (latest seq per key; a delete removes the row)."""
    return f"""(SELECT * FROM (
      SELECT *, CASE WHEN op = 'd' THEN before['{key}'] ELSE after['{key}'] END AS k,
             row_number() OVER (PARTITION BY CASE WHEN op = 'd' THEN before['{key}'] ELSE after['{key}'] END
                                ORDER BY seq DESC) AS rn
      FROM db_topic WHERE struct_extract(source, 'table') = '{table}' AND op IN ('r', 'c', 'u', 'd'))
    WHERE rn = 1 AND op <> 'd' AND k IS NOT NULL)"""


ORDER_DETAIL_FACT_LIVE_SQL = ORDER_DETAIL_FACT_SQL
for _t in ("order_detail", "order_info", "order_detail_activity", "order_detail_coupon"):
    ORDER_DETAIL_FACT_LIVE_SQL = ORDER_DETAIL_FACT_LIVE_SQL.replace(_snap(_t), _live_rows(_t))
