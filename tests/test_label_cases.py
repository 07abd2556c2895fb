"""Demographic labels and age-band scores: recorded and hand-worked cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cartwheel.functions import labels


def _epoch_day(d: dt.date) -> str:
    return str((d - dt.date(1970, 1, 1)).days)


def test_zodiac_boundaries(spark):
    days = [dt.date(2000, 6, 21), dt.date(2000, 6, 22), dt.date(2000, 10, 23), dt.date(2000, 10, 24),
            dt.date(2000, 1, 19), dt.date(2000, 12, 22)]
    df = spark.createDataFrame([(d,) for d in days], "b date")
    got = [r.z for r in df.select(labels.zodiac_sign(F.col("b")).alias("z")).collect()]
    assert got == ["双子座", "巨蟹座", "天秤座", "天蝎座", "摩羯座", "摩羯座"]
