"""Versions of order lines in keyed state: hold them back for a moment, or take the old one back."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState

HOLD_MS = 5_000
VERSION = "id string, seq bigint, ts_ms bigint, order_id string, province_id string, amount decimal(16,2)"
FIELDS = ["id", "seq", "ts_ms", "order_id", "province_id", "amount"]


def held_back(versions: DataFrame, hold_ms: int = HOLD_MS) -> DataFrame:
    """The version of each line with the greatest (ts_ms, seq), once, ``hold_ms`` of clock time after the first one arrived.

    ``versions`` is a stream with the columns of VERSION.  Versions that come
    after a line was emitted are held anew.  Held lines survive a restart.
    """
    def hold(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            _, *best = state.get
            state.remove()
            yield pd.DataFrame([best], columns=FIELDS)
            return
        now = state.getCurrentProcessingTimeMs()
        due, *best = state.get if state.exists else (now + hold_ms, *[None] * len(FIELDS))
        for frame in frames:
            newest = frame.sort_values(["ts_ms", "seq"]).iloc[-1][FIELDS].tolist()
            if best[0] is None or (newest[2], newest[1]) > (best[2], best[1]):
                best = newest
        state.update((due, *best))
        state.setTimeoutDuration(max(1, due - now))

    return versions.groupBy("id").applyInPandasWithState(hold, VERSION, f"due bigint, {VERSION}", "append", "ProcessingTimeTimeout")


def retracted(versions: DataFrame, keep_ms: int | None = None) -> DataFrame:
    """Every version of each line, after the one before it with its amount negated: sums over the rows count each line once.

    ``versions`` is a stream with the columns of VERSION, whose rows arrive in
    order of seq.  The last version survives a restart.  It is forgotten when
    nothing came for ``keep_ms`` of clock time, or never if that is None.
    """
    def replace(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(frames).sort_values("seq")[FIELDS].values.tolist()
        known = [list(state.get)] if state.exists else []
        out = []
        for before, version in zip([*known, *rows] if known else [None, *rows], rows):
            if before is not None:
                out.append([*before[:-1], None if before[-1] is None else -before[-1]])
            out.append(version)
        state.update(tuple(rows[-1]))
        if keep_ms is not None:
            state.setTimeoutDuration(keep_ms)
        yield pd.DataFrame(out, columns=FIELDS)

    return versions.groupBy("id").applyInPandasWithState(
        replace, VERSION, VERSION, "append", "NoTimeout" if keep_ms is None else "ProcessingTimeTimeout")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
