"""Epoch milliseconds to calendar text and back, independent of the session zone.

Dates and times are worked out with integer arithmetic on epoch
milliseconds, so results do not depend on ``spark.sql.session.timeZone``
and agree with any SQL engine that does the same arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def _ms(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_day(ms) -> Column:
    """Days since 1970-01-01 of an epoch-ms instant, in UTC (floor for negatives)."""
    ms = _ms(ms)
    return ((ms - F.pmod(ms, F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("bigint")


def utc_date(ms) -> Column:
    """UTC calendar date of an epoch-ms instant."""
    return F.date_from_unix_date(utc_day(ms).try_cast("int"))


def utc_date_text(ms) -> Column:
    """'yyyy-MM-dd' of an epoch-ms instant in UTC."""
    return F.date_format(utc_date(ms), "yyyy-MM-dd")


def utc_datetime_text(ms) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of an epoch-ms instant in UTC."""
    ms = _ms(ms)
    sod = F.pmod(ms, F.lit(DAY_MS))
    return F.format_string(
        "%s %02d:%02d:%02d",
        utc_date_text(ms),
        (sod / 3_600_000).cast("int"),
        (F.pmod(sod, F.lit(3_600_000)) / 60_000).cast("int"),
        (F.pmod(sod, F.lit(60_000)) / 1000).cast("int"),
    )


def utc_compact_date(ms) -> Column:
    """Partition key 'yyyyMMdd' of an epoch-ms instant in UTC."""
    return F.date_format(utc_date(ms), "yyyyMMdd")


def epoch_to_calendar(ms, fmt: str = "yyyy-MM-dd", tz: str = "UTC") -> Column:
    """Format epoch ms as calendar text in time zone ``tz``.

    ``fmt`` is a Spark datetime pattern such as 'yyyy-MM-dd',
    'yyyy-MM-dd HH:mm:ss' or 'yyyyMMdd'.  The instant is shifted from UTC to
    ``tz`` before formatting, so the session zone must be UTC.
    """
    ts = F.timestamp_millis(_ms(ms))
    if tz != "UTC":
        ts = F.from_utc_timestamp(ts, tz)
    return F.date_format(ts, fmt)


def calendar_to_epoch(text, tz: str = "Asia/Shanghai") -> Column:
    """Parse date or datetime text as wall time in ``tz`` and return epoch ms.

    Unparseable text gives null.  The session zone must be UTC.
    """
    text = _ms(text)
    parsed = F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd")),
    )
    return F.unix_millis(F.to_utc_timestamp(parsed, tz))


def tumbling_bounds(ms, width_ms: int) -> tuple[Column, Column]:
    """Epoch-aligned, half-open tumbling window [start, start + width) in ms."""
    ms = _ms(ms)
    start = ms - F.pmod(ms, F.lit(int(width_ms)))
    return start, start + F.lit(int(width_ms))


def window_text(start_ms, end_ms) -> list[Column]:
    """The stt, edt and cur_date columns of a window summary row."""
    return [
        utc_datetime_text(start_ms).alias("stt"),
        utc_datetime_text(end_ms).alias("edt"),
        utc_date_text(start_ms).alias("cur_date"),
    ]
