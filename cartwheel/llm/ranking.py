"""Running totals over large groups without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket(count: int, *columns: str) -> Column:
    """A number below ``count`` that depends on the columns' values alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(count)).cast("int")


def running_total(rows: DataFrame, within: list[str], cell: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the rows before this one in its group ``within``.

    Rows stand in order of the columns ``cell``, then ``order``.  Only the
    rows of one cell are ever sorted together, and a group needs a bounded
    number of cells.  Columns of ``within`` and ``cell`` must not be null.
    """
    keys = within + cell
    before = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = rows.groupBy(*keys).agg(F.sum(value).alias("_sum")).select(
        *keys, before("_sum", Window.partitionBy(*within).orderBy(*cell)).alias("_base"))
    inside = rows.withColumn("_inside", before(value, Window.partitionBy(*keys).orderBy(*order)))
    return inside.join(bases, keys).withColumn(name, F.col("_base") + F.col("_inside")).drop("_base", "_inside")
