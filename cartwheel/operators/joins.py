"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side that is broadcast by hint, in bytes of its rows as JSON.  Config
# tables and dictionaries are far below it.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint when its rows take at most ``max_bytes``.

    Meant for fixed-size inputs (routing rules, dictionaries, category
    maps), whose plans are cheap to run once more for their size.  No more
    than ``max_rows`` are measured; above either bound the plain frame is
    returned and the join shuffles.
    """
    if df.isStreaming:
        return df
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    size = df.limit(max_rows + 1).agg(F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")).first()
    return F.broadcast(df) if size.rows <= max_rows and (size.bytes or 0) <= max_bytes else df


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on equal keys, null with null; the keys come from ``left``."""
    right = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(right, same, how).drop(*(f"_right_{k}" for k in keys))
