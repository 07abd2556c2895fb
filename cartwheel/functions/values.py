"""Typed values from untrusted text: ids, integers, money and epoch times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(16,2)"
SUM_MONEY = "decimal(26,2)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_long(col) -> Column:
    """Integer text to bigint; anything else gives null."""
    return _try_cast(_c(col), "bigint")


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)


def as_int(col) -> Column:
    """Integer text to int; anything else gives null."""
    return _try_cast(_c(col), "int")


def as_money(col) -> Column:
    """Decimal text to decimal(16,2); non-numbers give null."""
    return _try_cast(_c(col), MONEY)


def money_product(quantity, price) -> Column:
    """quantity × price as decimal(16,2), null when either is null."""
    return _try_cast(_c(quantity).cast("decimal(10,0)") * _c(price), MONEY)


def money_or_zero(col) -> Column:
    """Money for sums: null or non-numeric counts 0."""
    return F.coalesce(as_money(col), F.lit(0).cast(MONEY))
