"""Change envelopes: select a table, key its rows, keep the latest version per key.

Envelopes carry ``seq`` (arrival order), ``op`` (r snapshot, c, u, d),
``ts_ms``, ``source`` and the ``before``/``after`` images as string maps.
Latest-per-key is a ``max_by`` aggregate, which combines map-side, so a
hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SNAPSHOT = ("r",)
LIVE = ("r", "c", "u")


def table_envelopes(feed: DataFrame, table: str) -> DataFrame:
    """Envelopes of one source table."""
    return feed.where(F.col("source.table") == table)


def image_key(key: str) -> Column:
    """The row key: from ``after``, or from ``before`` for deletes."""
    return F.when(F.col("op") == "d", F.col("before")[key]).otherwise(F.col("after")[key])


def is_snapshot(ops: Sequence[str]) -> bool:
    return set(ops) <= set(SNAPSHOT)


def current_rows(feed: DataFrame, table: str, ops: Sequence[str] = SNAPSHOT, key: str = "id") -> DataFrame:
    """Current rows of ``table``: per key, the envelope with the greatest seq.

    With snapshot ops (the default, 'r' only) only those envelopes count and
    the key comes from ``after``.  With live ops (any of c, u) every
    envelope counts, deletes included: the key comes from ``before`` for a
    delete, and a key whose latest envelope is a delete has no row.
    Output: key (named ``key``), seq, op, ts_ms, after.
    """
    env = table_envelopes(feed, table)
    if is_snapshot(ops):
        env = env.where(F.col("op").isin(*ops)).withColumn("_k", F.col("after")[key])
    else:
        env = env.where(F.col("op").isin(*(tuple(ops) + ("d",)))).withColumn("_k", image_key(key))
    latest = (env.where(F.col("_k").isNotNull())
              .groupBy("_k")
              .agg(F.max_by(F.struct("seq", "op", "ts_ms", "after"), F.col("seq")).alias("r")))
    out = latest.select(F.col("_k").alias(key), "r.seq", "r.op", "r.ts_ms", "r.after")
    if not is_snapshot(ops):
        out = out.where(F.col("op") != "d")
    return out


def latest_by(df: DataFrame, key: str | list[str], order: str | Column = "seq") -> DataFrame:
    """The row with the greatest ``order`` per ``key`` (all columns kept)."""
    keys = [key] if isinstance(key, str) else list(key)
    order_col = F.col(order) if isinstance(order, str) else order
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*others), order_col).alias("_r"))
    return agg.select(*keys, *[F.col("_r")[c].alias(c) for c in others])
