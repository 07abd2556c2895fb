"""Approximate first-occurrence filter on a pair of longs, with per-partition Bloom filters.

Rows are hash-partitioned by key and sorted by arrival (seq) inside each
partition; each partition runs its own Bloom filter sized for its share
of the expected keys.  A key that tests positive is dropped, so a later
copy of an emitted key is never emitted, and a dropped first occurrence
is a false positive.  Exact repeats inside one Arrow batch are removed
before the test, and the filter is updated once per batch, so the work is
vectorised with numpy rather than done row by row.
"""

from __future__ import annotations

import math

import numpy as np
import sys
from pyspark import cloudpickle
from pyspark.sql import DataFrame

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser on uint64 arrays."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * _M1
        x = (x ^ (x >> np.uint64(27))) * _M2
        return x ^ (x >> np.uint64(31))


def bloom_size(n: int, fpp: float) -> tuple[int, int]:
    """Bits and hash count of a Bloom filter for ``n`` keys at false-positive rate ``fpp``."""
    n = max(int(n), 1)
    m = max(64, int(math.ceil(-n * math.log(fpp) / (math.log(2) ** 2))))
    k = max(1, int(round(m / n * math.log(2))))
    return m, k


def _positions(a: np.ndarray, b: np.ndarray, m: int, k: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        h1 = _mix(a.astype(np.uint64) ^ _mix(b.astype(np.uint64) + _GOLDEN))
        h2 = _mix(h1 + _GOLDEN) | np.uint64(1)
        steps = np.arange(k, dtype=np.uint64)
        return ((h1[:, None] + steps[None, :] * h2[:, None]) % np.uint64(m)).astype(np.int64)


def _filter_partition(m: int, k: int, key1: str, key2: str):
    def run(batches):
        bits = np.zeros(m, dtype=bool)
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.drop_duplicates(subset=[key1, key2], keep="first")
            pos = _positions(pdf[key1].to_numpy(np.int64), pdf[key2].to_numpy(np.int64), m, k)
            seen = bits[pos].all(axis=1)
            keep = pdf[~seen]
            bits[pos[~seen].ravel()] = True
            if not keep.empty:
                yield keep
    return run


def bloom_first_occurrence(df: DataFrame, key1: str, key2: str, order: str, n: int = 1_000_000,
                           fpp: float = 0.01, partitions: int | None = None) -> DataFrame:
    """Rows that a Bloom filter of capacity ``n`` and rate ``fpp`` lets through, in ``order`` per key."""
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    m, k = bloom_size(math.ceil(n / parts), fpp)
    laid = df.repartition(parts, key1, key2).sortWithinPartitions(order)
    return laid.mapInPandas(_filter_partition(m, k, key1, key2), schema=df.schema)



# Ship these functions to Python workers by value, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
