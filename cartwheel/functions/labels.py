"""Demographic labels from a birthday: decade, completed years and zodiac sign."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First day (month * 100 + day) of each zodiac sign, with the sign's name as
# the labels carry it: Aquarius, Pisces, Aries, Taurus, Gemini, Cancer, Leo,
# Virgo, Libra, Scorpio, Sagittarius, Capricorn.
ZODIAC_FIRST_DAYS = [
    (120, "水瓶座"), (219, "双鱼座"), (321, "白羊座"), (420, "金牛座"),
    (521, "双子座"), (622, "巨蟹座"), (723, "狮子座"), (823, "处女座"),
    (923, "天秤座"), (1024, "天蝎座"), (1123, "射手座"), (1222, "摩羯座"),
]

DEFAULT_AS_OF = dt.date(2026, 4, 1)


def birthday_from_epoch_day(text) -> Column:
    """Birthday from epoch-day text; non-integer text gives null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.date_from_unix_date(col.try_cast("int"))


def decade(birthday: Column) -> Column:
    """Decade of birth: year div 10 × 10."""
    return (F.floor(F.year(birthday) / 10) * 10).cast("int")


def _yyyymmdd(d: Column) -> Column:
    return F.year(d).cast("bigint") * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def age_years(birthday: Column, as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """Completed years on ``as_of``: (yyyyMMdd(as_of) − yyyyMMdd(birthday)) div 10000."""
    ref = as_of.year * 10000 + as_of.month * 100 + as_of.day
    apart = F.lit(ref) - _yyyymmdd(birthday)
    return ((apart - apart % 10000) / 10000).cast("int")  # towards zero


def zodiac_sign(birthday: Column) -> Column:
    """Zodiac sign of a birthday by the first days above (Capricorn wraps the new year)."""
    md = F.month(birthday) * 100 + F.dayofmonth(birthday)
    expr = F.when(md < ZODIAC_FIRST_DAYS[0][0], F.lit(ZODIAC_FIRST_DAYS[-1][1]))
    for first_day, name in reversed(ZODIAC_FIRST_DAYS):
        expr = expr.when(md >= first_day, F.lit(name))
    return F.when(birthday.isNotNull(), expr)
