"""Config-driven routing of change envelopes to sink tables.

Routing rules arrive as a change log of their own.  A rule is in effect
from its ``ts_ms`` until the next rule for the same key, so each rule
becomes a validity interval and routing is an equi-join on the key plus a
range condition.  Rule logs are small and fixed in size, so they are
broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.dims import DIM_KEYS, upsert_state
from cartwheel.operators.joins import broadcast_if_small, null_safe_join

CHANGE_TYPES = {"r": "bootstrap-insert", "c": "insert", "u": "update", "d": "delete"}


def rule_state(rules: DataFrame, key_cols: Sequence[str] = ("source_table",), upto_seq: int | None = None) -> DataFrame:
    """Replay a rule log in seq order: a 'd' removes the key's rule, other ops replace it."""
    if upto_seq is not None:
        rules = rules.where(F.col("seq") <= upto_seq)
    keys = list(key_cols)
    others = [c for c in rules.columns if c not in keys]
    latest = rules.groupBy(*keys).agg(F.max_by(F.struct(*others), "seq").alias("r"))
    out = latest.select(*keys, *[F.col("r")[c].alias(c) for c in others])
    return out.where(F.col("op") != "d")


def routing_config_state(rules: DataFrame, upto_seq: int | None = None) -> DataFrame:
    """Current dimension routing rule per source table."""
    state = rule_state(rules, ("source_table",), upto_seq)
    return state.select("source_table", "sink_table", "sink_columns", "sink_family", "sink_row_key", "seq")


def rule_intervals(rules: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Each rule with the interval [valid_from, valid_to) of envelope times it governs.

    Rules of one key are ordered by (ts_ms, seq); a rule governs times from
    its ts_ms up to the next rule's ts_ms (open end for the last rule).  A
    rule followed by another at the same ts_ms governs nothing.
    """
    order = Window.partitionBy(*key_cols).orderBy("ts_ms", "seq")
    return (rules.withColumn("valid_from", F.col("ts_ms"))
            .withColumn("valid_to", F.lead("ts_ms").over(order))
            .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))


def keep_columns(payload: Column, sink_columns: Column) -> Column:
    """Keep only map keys equal to an item of the comma list (items are not trimmed)."""
    return F.map_filter(payload, lambda k, v: F.array_contains(F.split(sink_columns, ","), k))


def route(envelopes: DataFrame, rules: DataFrame, env_keys: Sequence[str], rule_keys: Sequence[str]) -> DataFrame:
    """Attach to each envelope the rule in effect at its ts_ms; drop envelopes without one.

    The rule in effect is the one with the greatest (ts_ms, seq) whose ts_ms
    is at most the envelope's; a delete rule means no rule.
    """
    iv = rule_intervals(rules, rule_keys)
    cols = [F.col(c).alias(f"rule_{c}") for c in iv.columns]
    iv = broadcast_if_small(iv.select(*cols))
    cond = [envelopes[e] == iv[f"rule_{r}"] for e, r in zip(env_keys, rule_keys)]
    cond.append(envelopes["ts_ms"] >= iv["rule_valid_from"])
    cond.append(iv["rule_valid_to"].isNull() | (envelopes["ts_ms"] < iv["rule_valid_to"]))
    joined = envelopes.join(iv, cond, "inner")
    return joined.where(F.col("rule_op") != "d")


def _dim_envelopes(dim_feed: DataFrame) -> DataFrame:
    return dim_feed.select("seq", "op", "ts_ms", F.col("source.table").alias("source_table"),
                           F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after")).alias("image"))


def _routed_dim_rows(routed: DataFrame) -> DataFrame:
    payload = keep_columns(F.col("image"), F.col("rule_sink_columns"))
    return routed.select("seq", "op", "ts_ms", "source_table", F.col("rule_sink_table").alias("sink_table"),
                         payload.alias("payload"), F.col("rule_sink_row_key").alias("sink_row_key"))


def route_dimensions(dim_feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Dimension envelopes with the rule in effect: seq, op, source_table, sink_table, row_key, payload."""
    routed = _routed_dim_rows(route(_dim_envelopes(dim_feed), rules, ["source_table"], ["source_table"]))
    return routed.select("seq", "op", "source_table", "sink_table",
                         F.col("payload")[F.col("sink_row_key")].alias("row_key"), "payload")


def table_chain(rules: DataFrame, key: str = "source_table") -> DataFrame:
    """Per source table (or sink table), the final rule and the rule that last (re)created its table.

    Replayed in seq order: r or c creates the table when absent,
    u drops and recreates it, d drops it.  Only tables whose final rule is
    not a delete appear.  Output: source_table, final rule columns, epoch_seq,
    epoch_ts, epoch_op and the epoch rule's sink_columns/sink_row_key.
    """
    order = Window.partitionBy(key).orderBy("seq")
    prev = F.lag("op").over(order)
    flagged = rules.withColumn(
        "creates", (F.col("op") == "u") | (F.col("op").isin("r", "c") & (prev.isNull() | (prev == "d"))))
    final = flagged.groupBy(F.col(key).alias("_key")).agg(
        F.max_by(F.struct("op", "seq", "source_table", "sink_table", "sink_columns", "sink_row_key"),
                 "seq").alias("final"),
        F.max_by(F.struct("seq", "ts_ms", "op", "sink_columns", "sink_row_key"),
                 F.when(F.col("creates"), F.col("seq"))).alias("epoch"))
    live = final.where(F.col("final.op") != "d")
    return live.select(
        F.col("final.source_table").alias("source_table"), F.col("final.sink_table").alias("sink_table"),
        F.col("final.sink_columns").alias("sink_columns"), F.col("final.seq").alias("final_seq"),
        F.col("epoch.seq").alias("epoch_seq"), F.col("epoch.ts_ms").alias("epoch_ts"),
        F.col("epoch.op").alias("epoch_op"), F.col("epoch.sink_columns").alias("epoch_columns"),
        F.col("epoch.sink_row_key").alias("epoch_row_key"))


def dim_build(dim_feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Every configured dimension table under changing rules: sink_table, row_key, cells, last_seq.

    Envelopes from the table's (re)creation on are routed by the rule in
    effect at their time.  When the table was last recreated by a rule
    update, it was rebuilt from the whole feed of its source table, so
    earlier envelopes are routed by that updated rule.  The routed payloads
    are then applied per (sink_table, row_key) with upsert rules.
    """
    env = _dim_envelopes(dim_feed)
    chain = broadcast_if_small(table_chain(rules))
    timed = _routed_dim_rows(route(env, rules, ["source_table"], ["source_table"]))
    timed = (timed.join(chain.select("source_table", "epoch_ts"), "source_table")
             .where(F.col("ts_ms") >= F.col("epoch_ts"))
             .select("seq", "op", "sink_table", "payload", "sink_row_key"))
    rebuilt = (env.join(chain.where(F.col("epoch_op") == "u"), "source_table")
               .where(F.col("ts_ms") < F.col("epoch_ts"))
               .select("seq", "op", "sink_table",
                       keep_columns(F.col("image"), F.col("epoch_columns")).alias("payload"),
                       F.col("epoch_row_key").alias("sink_row_key")))
    rows = timed.unionByName(rebuilt).withColumn("row_key", F.col("payload")[F.col("sink_row_key")])
    rows = rows.where(F.col("row_key").isNotNull())
    state = upsert_state(rows, ("sink_table", "row_key"), payload="payload")
    return state.select("sink_table", "row_key", "cells", "last_seq")


def dim_table_lifecycle(dim_feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Sink tables existing after replaying the rule log, with their creating rule and row count.

    Each rule concerns the sink table that it names: a source that turns to
    another sink leaves the first one as it is, and a sink that several
    sources share is one table.
    """
    chain = table_chain(rules, "sink_table")
    counts = dim_build(dim_feed, rules).groupBy("sink_table").agg(F.count(F.lit(1)).alias("row_count"))
    out = null_safe_join(chain, counts, ["sink_table"], "left")
    return out.select("sink_table", "source_table", "sink_columns", F.col("epoch_seq").alias("created_seq"),
                      F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))


def change_type_events(feed: DataFrame) -> DataFrame:
    """Stand-in events of the (table, type, ts seconds, data) change style, built from envelopes."""
    kind = F.create_map(*[x for k, v in CHANGE_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return feed.select(
        "seq", "ts_ms", F.col("source.table").alias("table"), kind[F.col("op")].alias("type"),
        F.floor(F.col("ts_ms") / 1000).cast("bigint").alias("ts"),
        F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after")).alias("data"))


def route_facts(feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Fact events routed by (table, type) rules: seq, sink_table, ts, data (configured keys only)."""
    events = change_type_events(feed)
    routed = route(events, rules, ["table", "type"], ["source_table", "source_type"])
    return routed.select("seq", F.col("rule_sink_table").alias("sink_table"), "ts",
                         keep_columns(F.col("data"), F.col("rule_sink_columns")).alias("data"))


def event_json(data: Column, ts: Column) -> Column:
    """The routed event as one JSON object: its data keys (nulls left out) plus the event's ts, which replaces a data key of that name."""
    values = F.transform_values(F.map_filter(data, lambda k, v: v.isNotNull() & (k != "ts")),
                                lambda k, v: v.cast("variant"))
    return F.to_json(F.map_concat(values, F.create_map(F.lit("ts"), ts.cast("variant"))))


def write_routed(routed: DataFrame, path: str) -> None:
    """Write routed events to one folder per sink table (``sink_table=<name>``), replacing a previous run."""
    out = routed.select("sink_table", "seq", event_json(F.col("data"), F.col("ts")).alias("json"))
    out.write.mode("overwrite").partitionBy("sink_table").parquet(path)
