"""Builders of small change feeds for tests (all rows are made up)."""

from cartwheel.sources.tables import CHANGE_FEED_SCHEMA


def envelope(seq, table, op, after=None, before=None, ts_ms=None):
    return (seq, op, ts_ms if ts_ms is not None else 1_772_323_200_000 + seq, ("shop_db", table), before, after)


def feed(spark, rows):
    return spark.createDataFrame(rows, CHANGE_FEED_SCHEMA)
