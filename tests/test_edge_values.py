"""Rows with null keys, extreme numbers and changed parents."""

import datetime as dt
import json

from pyspark.sql import functions as F

from cartwheel.functions.calendar import utc_date_text
from cartwheel.functions.labels import age_years, birthday_from_epoch_day
from cartwheel.operators.dims import upsert_state
from cartwheel.operators.facts import cart_add_fact
from cartwheel.operators.routing import event_json, table_chain
from cartwheel.sources.tables import CHANGE_FEED_SCHEMA


def test_state_of_a_null_table_keeps_its_cells(spark):
    changes = spark.createDataFrame([(None, "1", 1, "c", {"a": "x"})], "tbl string, row_key string, seq long, op string, after map<string,string>")
    assert upsert_state(changes, ("tbl", "row_key"), payload="after").first().cells == {"a": "x"}


def test_rules_replay_in_seq_order(spark):
    rules = spark.createDataFrame(
        [(1, "c", 100, "t", "s", "id", "id"), (2, "d", 50, "t", "s", "id", "id")],
        "seq long, op string, ts_ms long, source_table string, sink_table string, sink_columns string, sink_row_key string")
    assert table_chain(rules).count() == 0


def test_extreme_dates(spark):
    row = spark.createDataFrame([(9 * 10**18, dt.date(2026, 6, 1), "99999999")], "ms long, born date, days string").select(
        utc_date_text(F.col("ms")).alias("day"), age_years(F.col("born"), dt.date(2026, 1, 1)).alias("age"),
        age_years(birthday_from_epoch_day("days"), dt.date(2026, 1, 1)).alias("far")).first()
    assert row.day is None and row.age == 0 and row.far < -200_000


def test_extreme_cart_quantities(spark):
    feed = spark.createDataFrame([(1, "u", 1, ("shop", "cart_info"), {"id": "1", "sku_num": "-2147483648"}, {"id": "1", "sku_num": "2147483647"})], CHANGE_FEED_SCHEMA)
    assert cart_add_fact(feed, ("u",)).first().sku_num is None


def test_event_with_a_ts_column(spark):
    row = spark.createDataFrame([({"ts": "old", "a": "1"}, 5)], "data map<string,string>, ts long").select(event_json(F.col("data"), F.col("ts")).alias("j")).first()
    assert json.loads(row.j) == {"a": "1", "ts": 5}
