"""Dimension state, routing and lifecycle on small made-up feeds, with brute-force replays."""

import os

from cartwheel.operators import dims, routing
from cartwheel.sources.tables import read_table
from tests import brute
from tests.feeds import envelope as e
from tests.feeds import feed


def test_upsert_never_clears_and_delete_restarts(spark):
    steps = [e(1, "t", "c", {"id": "k", "a": "1", "b": "2"}),
             e(2, "t", "u", {"id": "k", "a": None, "b": "3"}),
             e(3, "t", "d", None, {"id": "k"}),
             e(4, "t", "c", {"id": "k", "b": "4"})]
    want = [{"id": "k", "a": "1", "b": "2"}, {"id": "k", "a": "1", "b": "3"}, None, {"id": "k", "b": "4"}]
    for n, expected in enumerate(want, start=1):
        out = dims.dim_upsert(feed(spark, steps[:n])).collect()
        if expected is None:
            assert out == []
        else:
            assert len(out) == 1 and out[0].cells == expected and out[0].last_seq == n


def test_repeated_envelope_changes_nothing(spark):
    rows = [e(1, "t", "c", {"id": "k", "a": "1"}), e(2, "t", "c", {"id": "k", "a": "1"})]
    one = dims.dim_upsert(feed(spark, rows[:1])).collect()[0]
    two = dims.dim_upsert(feed(spark, rows)).collect()[0]
    assert one.cells == two.cells


def test_upsert_matches_replay_on_odd_tables(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    src = read_table(spark, odd, "dim_topic")
    got = {(r.tbl, r.row_key): (r.cells, r.last_seq) for r in dims.dim_upsert(src).collect()}
    changes = {}
    for r in src.collect():
        tbl = r.source["table"]
        key_col = "dic_code" if tbl == "base_dic" else "id"
        img = r.before if r.op == "d" else r.after
        key = (img or {}).get(key_col)
        if key is None:
            continue
        changes.setdefault(tbl, []).append((r.seq, r.op, key, r.after))
    want = {}
    for tbl, ch in changes.items():
        for key, v in brute.upsert_replay(ch).items():
            want[(tbl, key)] = v
    assert got == want


def test_hashed_keys_are_md5_and_nulls_are_text(spark):
    rows = [e(1, "t", "c", {"id": "7", "a": None, "b": ""}), e(2, "t", "d", None, {"id": "7"})]
    out = dims.dim_upsert_hashed(feed(spark, rows)).collect()
    assert len(out) == 1
    assert out[0].row_key == "8f14e45fceea167a5a36dedd4bea2543"
    assert out[0].cells == {"id": "7", "a": "null", "b": ""}


def test_scan_limit_orders_by_bytes(spark):
    rows = [e(i, "t", "c", {"id": k}) for i, k in enumerate(["9", "10", "2"], start=1)]
    state = dims.dim_upsert(feed(spark, rows))
    assert [r.row_key for r in dims.dim_scan_limit(state, "t", 2).collect()] == ["10", "2"]
    assert dims.dim_scan_limit(state, "t", 0).collect() == []


def rules_df(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, op string, ts_ms bigint, source_table string, "
                                       "sink_table string, sink_columns string, sink_family string, sink_row_key string")


def test_routing_by_rule_in_effect_and_exact_columns(spark):
    rules = rules_df(spark, [(1, "r", 0, "t", "dim_t", "id,a", "info", "id"),
                             (2, "u", 100, "t", "dim_t", "id,a, b", "info", "id"),
                             (3, "d", 200, "t", "dim_t", "id,a", "info", "id")])
    env = feed(spark, [e(10, "t", "c", {"id": "1", "a": "x", "b": "y"}, ts_ms=50),
                       e(11, "t", "c", {"id": "2", "a": "x", "b": "y"}, ts_ms=150),
                       e(12, "t", "c", {"id": "3", "a": "x"}, ts_ms=250)])
    out = {r.seq: r for r in routing.route_dimensions(env, rules).collect()}
    assert sorted(out) == [10, 11]
    assert out[10].payload == {"id": "1", "a": "x"} and out[11].payload == {"id": "2", "a": "x"}
    assert out[10].row_key == "1"
    state = routing.routing_config_state(rules).collect()
    assert state == []


def test_rule_update_rebuilds_table_from_whole_feed(spark):
    rules = rules_df(spark, [(1, "r", 0, "t", "dim_t", "id,a", "info", "id"),
                             (2, "u", 100, "t", "dim_t", "id,a,b", "info", "id"),
                             (3, "c", 120, "s", "dim_s", "id", "info", "id")])
    env = feed(spark, [e(10, "t", "c", {"id": "1", "a": "x", "b": "y"}, ts_ms=50),
                       e(11, "s", "c", {"id": "9"}, ts_ms=60),
                       e(12, "s", "c", {"id": "8"}, ts_ms=130)])
    out = {(r.sink_table, r.row_key): r.cells for r in routing.dim_build(env, rules).collect()}
    assert out == {("dim_t", "1"): {"id": "1", "a": "x", "b": "y"}, ("dim_s", "8"): {"id": "8"}}
    life = {r.sink_table: r for r in routing.dim_table_lifecycle(env, rules).collect()}
    assert life["dim_t"].created_seq == 2 and life["dim_t"].row_count == 1
    assert life["dim_s"].row_count == 1


def test_lifecycle_follows_the_sink_tables(spark):
    rules = rules_df(spark, [(1, "r", 0, "t", "dim_x", "id", "info", "id"), (2, "c", 100, "t", "dim_y", "id", "info", "id"),
                             (3, "r", 0, "s", "dim_x", "id,b", "info", "id"), (4, "c", 0, "q", "dim_q", "id", "info", "id"),
                             (5, "d", 50, "q", "dim_q", "id", "info", "id")])
    env = feed(spark, [e(10, "t", "c", {"id": "1"}, ts_ms=50), e(11, "t", "c", {"id": "2"}, ts_ms=150), e(12, "s", "c", {"id": "3"}, ts_ms=60)])
    life = [tuple(r) for r in routing.dim_table_lifecycle(env, rules).orderBy("sink_table").collect()]
    assert life == [("dim_x", "s", "id,b", 1, 2), ("dim_y", "t", "id", 2, 1)]
