"""Click-log jobs: topic split, error objects, traffic, landing, login and keyword summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import clicklog, summaries, tokenize
from cartwheel.sources.tables import read_table


def log_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_topic")


def base_log_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic row of the split click log: dirty, err, start, display, action, page."""
    return clicklog.base_log_split(log_topic(spark, base_dir))


def log_error_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The err object of each valid click-log record that has one."""
    return clicklog.error_objects(log_topic(spark, base_dir))


def page_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return clicklog.page_records(log_topic(spark, base_dir))


def traffic_window(spark: SparkSession, base_dir: str, width_ms: int = 10_000) -> DataFrame:
    """Visitors, sessions, page views and dwell time per 10 s window and (vc, ch, ar, is_new)."""
    return summaries.traffic_window(log_topic(spark, base_dir), width_ms)


def home_detail_uv_window(spark: SparkSession, base_dir: str, width_ms: int = 10_000) -> DataFrame:
    """Daily-unique home and item-detail visitors per 10 s window."""
    return summaries.home_detail_uv_window(page_rows(spark, base_dir), width_ms)


def user_login_window(spark: SparkSession, base_dir: str, width_ms: int = 10_000) -> DataFrame:
    """First logins of the day and users back after eight days or more, per 10 s window."""
    return summaries.user_login_window(page_rows(spark, base_dir), width_ms)


def search_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search records: pages reached from 'search' with a keyword item given as text."""
    return clicklog.search_records(log_topic(spark, base_dir))


def segment_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return tokenize.dictionary_words(read_table(spark, base_dir, "segment_dict"))


def keyword_tokens(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ("ts",)) -> DataFrame:
    return tokenize.tokenize(search_rows(spark, base_dir), segment_words(spark, base_dir), keep=keep)


def keyword_tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword tokens of every search text, with their position and the record's ts."""
    return keyword_tokens(spark, base_dir)


def keyword_window(spark: SparkSession, base_dir: str, width_ms: int = 10_000,
                   time_column: str = "ts") -> DataFrame:
    """Keyword occurrences per 10 s window; ``time_column`` 'record_ts' uses broker time."""
    if time_column == "record_ts":
        tokens = keyword_tokens(spark, base_dir, keep=("ts", "record_ts"))
        tokens = tokens.withColumn("record_ms", F.unix_millis("record_ts"))
        return summaries.keyword_window(tokens, width_ms, ts_col="record_ms")
    return summaries.keyword_window(keyword_tokens(spark, base_dir), width_ms)


# Shared SQL: valid click-log records with the repaired is_new (DuckDB dialect).
LOG_RECORDS_SQL = """
WITH parsed AS (
  SELECT topic_offset, record_ts, value
  FROM log_topic
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT')
    AND json_type(value, '$.common.mid') = 'VARCHAR'
), recs AS (
  SELECT topic_offset, record_ts, value,
         CAST(json_extract(value, '$.ts') AS BIGINT) AS ts,
         json_extract_string(value, '$.common.mid') AS mid,
         json_extract_string(value, '$.common.is_new') AS is_new_raw,
         coalesce(json_type(value, '$.start') <> 'NULL', false) AS has_start,
         CAST(floor(CAST(json_extract(value, '$.ts') AS BIGINT) / 86400000) AS BIGINT) AS day
  FROM parsed
), anchors AS (
  SELECT mid, arg_min(CASE WHEN is_new_raw = '1' THEN day ELSE day - 1 END, (ts, topic_offset)) AS anchor_day
  FROM recs GROUP BY mid
), records AS (
  SELECT r.*, CASE WHEN r.is_new_raw = '1' AND r.day <> a.anchor_day THEN '0' ELSE r.is_new_raw END AS is_new
  FROM recs r JOIN anchors a USING (mid)
), pages AS (
  SELECT topic_offset, ts, day, mid, is_new,
         json_extract_string(value, '$.common.uid') AS uid,
         coalesce(json_type(value, '$.common.uid') = 'VARCHAR', false) AS uid_is_text,
         json_extract_string(value, '$.common.vc') AS vc,
         json_extract_string(value, '$.common.ch') AS ch,
         json_extract_string(value, '$.common.ar') AS ar,
         json_extract_string(value, '$.page.page_id') AS page_id,
         json_extract_string(value, '$.page.last_page_id') AS last_page_id,
         CASE WHEN json_type(value, '$.page.during_time') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(value, '$.page.during_time') AS BIGINT) END AS during_time
  FROM records WHERE NOT has_start
)
"""

WINDOW_TEXT_SQL = """
  strftime(make_timestamp(wstart * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
  strftime(make_timestamp((wstart + {w}) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
  strftime(make_timestamp(wstart * 1000), '%Y-%m-%d') AS cur_date"""

TRAFFIC_WINDOW_SQL = LOG_RECORDS_SQL + """
, flagged AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY mid, day ORDER BY ts, topic_offset) = 1 THEN 1 ELSE 0 END AS uv,
         ts - (((ts % 10000) + 10000) % 10000) AS wstart
  FROM pages
)
SELECT""" + WINDOW_TEXT_SQL.format(w=10000) + """,
  vc, ch, ar, is_new,
  CAST(sum(uv) AS BIGINT) AS uv_ct,
  CAST(sum(CASE WHEN coalesce(last_page_id, '') = '' THEN 1 ELSE 0 END) AS BIGINT) AS sv_ct,
  CAST(count(*) AS BIGINT) AS pv_ct,
  CAST(sum(coalesce(during_time, 0)) AS BIGINT) AS dur_sum
FROM flagged GROUP BY wstart, vc, ch, ar, is_new
"""

HOME_DETAIL_UV_WINDOW_SQL = LOG_RECORDS_SQL + """
, kept AS (
  SELECT *, ts - (((ts % 10000) + 10000) % 10000) AS wstart FROM (
    SELECT *, row_number() OVER (PARTITION BY mid, page_id, day ORDER BY ts, topic_offset) AS rn
    FROM pages WHERE page_id IN ('home', 'good_detail')) WHERE rn = 1
)
SELECT""" + WINDOW_TEXT_SQL.format(w=10000) + """,
  CAST(count(*) FILTER (WHERE page_id = 'home') AS BIGINT) AS home_uv_ct,
  CAST(count(*) FILTER (WHERE page_id = 'good_detail') AS BIGINT) AS good_detail_uv_ct
FROM kept GROUP BY wstart
"""

USER_LOGIN_WINDOW_SQL = LOG_RECORDS_SQL + """
, logins AS (
  SELECT * FROM pages
  WHERE uid_is_text AND uid <> '' AND coalesce(last_page_id, '') IN ('login', '')
), firsts AS (
  SELECT uid, day, min(ts) AS ts FROM logins GROUP BY uid, day
), flags AS (
  SELECT *, lag(day) OVER (PARTITION BY uid ORDER BY day) AS prev_day,
         ts - (((ts % 10000) + 10000) % 10000) AS wstart
  FROM firsts
)
SELECT""" + WINDOW_TEXT_SQL.format(w=10000) + """,
  CAST(sum(CASE WHEN prev_day IS NOT NULL AND day - prev_day >= 8 THEN 1 ELSE 0 END) AS BIGINT) AS back_ct,
  CAST(count(*) AS BIGINT) AS uu_ct
FROM flags GROUP BY wstart
"""

LOG_ERROR_OBJECTS_SQL = """
SELECT topic_offset, CAST(json_extract(value, '$.ts') AS BIGINT) AS ts,
       json_extract_string(value, '$.err.error_code') AS error_code,
       json_extract_string(value, '$.err.msg') AS msg
FROM log_topic
WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT')
  AND json_type(value, '$.common.mid') = 'VARCHAR'
  AND json_type(value, '$.err') = 'OBJECT'
"""
