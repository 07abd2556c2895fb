"""Worked cases of the click-log jobs on small made-up records."""

import json

from cartwheel.operators import clicklog

DAY = 86_400_000
D1 = 1_772_323_200_000  # 2026-03-01 00:00:00 UTC


def rec(offset, ts, mid="m1", is_new="1", page=None, **extra):
    body = {"common": {"mid": mid, "is_new": is_new, "vc": "v1", "ch": "c", "ar": "1", "uid": "u1"}, "ts": ts}
    if page is not None:
        body["page"] = page
    body.update(extra)
    return (offset, 0, None, json.dumps(body))


def log_df(spark, rows):
    return spark.createDataFrame(rows, "topic_offset bigint, topic_partition int, record_ts timestamp, value string")


def test_quarantine_keeps_only_objects_with_integer_ts_and_text_mid(spark):
    rows = [(1, 0, None, '{"ts":1,"common":{"mid":"a"}}'), (2, 0, None, "{bad"), (3, 0, None, ""),
            (4, 0, None, '{"ts":"1","common":{"mid":"a"}}'), (5, 0, None, '{"ts":1,"common":{"mid":7}}'),
            (6, 0, None, "[1]"), (7, 0, None, None)]
    out = clicklog.base_log_split(log_df(spark, rows)).collect()
    topics = sorted((r.topic_offset, r.topic) for r in out)
    assert topics == [(1, "dwd_traffic_page"), (2, "dirty_data"), (3, "dirty_data"), (4, "dirty_data"),
                      (5, "dirty_data"), (6, "dirty_data")]
    dirty = {r.topic_offset: r for r in out if r.topic == "dirty_data"}
    assert dirty[2].value == "{bad" and dirty[2].mid is None and dirty[2].ts is None


def test_split_counts_errors_starts_displays_actions_pages(spark):
    page = {"page_id": "home"}
    rows = [rec(1, D1, page=page, err={"error_code": 1, "msg": "x"}, displays=[{"item": "a"}, {"item": "b"}],
                actions=[{"action_id": "z"}]),
            rec(2, D1 + 1, start={"entry": "icon"}, err={"error_code": 2}, displays=[{"item": "c"}])]
    out = clicklog.base_log_split(log_df(spark, rows)).collect()
    counts = {}
    for r in out:
        counts[r.topic] = counts.get(r.topic, 0) + 1
    assert counts == {"dwd_traffic_err": 2, "dwd_traffic_start": 1, "dwd_traffic_display": 2,
                      "dwd_traffic_action": 1, "dwd_traffic_page": 1}
    page_row = [r for r in out if r.topic == "dwd_traffic_page"][0]
    assert set(json.loads(page_row.value)) == {"common", "page", "ts"}
    displays = sorted(r.element_index for r in out if r.topic == "dwd_traffic_display")
    assert displays == [0, 1]


def test_new_visitor_repair(spark):
    rows = [rec(1, D1, "a", "1", {"page_id": "p"}), rec(2, D1 + 5, "a", "1", {"page_id": "p"}),
            rec(3, D1 + DAY, "a", "1", {"page_id": "p"}),
            rec(4, D1, "b", "0", {"page_id": "p"}), rec(5, D1 + 5, "b", "1", {"page_id": "p"})]
    pages = clicklog.page_records(log_df(spark, rows)).collect()
    got = {r.topic_offset: r.is_new for r in pages}
    assert got == {1: "1", 2: "1", 3: "0", 4: "0", 5: "0"}


def test_error_objects_keep_long_messages(spark):
    msg = "trace " * 2000
    rows = [rec(1, D1, page={"page_id": "p"}, err={"error_code": 500, "msg": msg}),
            rec(2, D1, start={"entry": "x"}, err={"error_code": 7})]
    out = {r.topic_offset: r for r in clicklog.error_objects(log_df(spark, rows)).collect()}
    assert out[1].msg == msg and out[1].error_code == "500"
    assert out[2].msg is None and out[2].error_code == "7"


def test_records_meet_their_devices_unsorted(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = clicklog.base_log_split(log_df(spark, [rec(0, 1000)]))._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_every_topic_carries_the_repaired_flag(spark):
    day = 86_400_000
    rows = [rec(0, 0), rec(1, day, displays=[{"item": "a\"}"}, None], actions=[7], err={"msg": "}"})]
    values = {(r.topic, r.topic_offset, r.element_index): json.loads(r.value) for r in clicklog.base_log_split(log_df(spark, rows)).collect()}
    assert values["dwd_traffic_page", 0, None]["common"]["is_new"] == "1"
    later = {k: v for k, v in values.items() if k[1] == 1}
    assert len(later) == 5 and {v["common"]["is_new"] for v in later.values()} == {"0"}
    assert [later["dwd_traffic_display", 1, i]["display"] for i in (0, 1)] == [{"item": "a\"}"}, None]
    assert later["dwd_traffic_action", 1, 0]["action"] == 7
    assert not {"err", "displays", "actions"} & set(later["dwd_traffic_page", 1, None])


def test_topics_keep_all_json_however_a_record_is_written(spark):
    # Made-up records: text that can be copied as it is, and text that cannot (spaces, plain values, long numbers, other keys).
    common = '{"mid":"m1","is_new":"1","x":{"is_new":"1"}}'
    values = ['{"common":{"mid":"m1","is_new":"1"},"displays":[{"a":"b,c"},{"d":1.5}],"ts":%d}' % D1,
              '{"common":{"mid":"m1","is_new":"1"},"page":{"page_id":"p"},"displays":["{}",7,null],"ts":%d}' % (D1 + DAY),
              '{"common":%s,"page":"{}","actions":[{"n":0.12345678901234567891}],"ts":%d}' % (common, D1 + DAY),
              '{ "common": {"mid": "m1", "is_new": "1"}, "other": [1], "ts": %d }' % (D1 + DAY)]
    out = clicklog.base_log_split(log_df(spark, [(i, 0, None, v) for i, v in enumerate(values)])).collect()
    rows = {(r.topic_offset, r.topic.removeprefix("dwd_traffic_"), r.element_index): json.loads(r.value, parse_float=str) for r in out}
    first, later = {"mid": "m1", "is_new": "1"}, {"mid": "m1", "is_new": "0"}
    nested = later | {"x": {"is_new": "1"}}
    assert rows == {
        (0, "display", 0): {"common": first, "display": {"a": "b,c"}, "ts": D1},
        (0, "display", 1): {"common": first, "display": {"d": "1.5"}, "ts": D1},
        (0, "page", None): {"common": first, "ts": D1},
        **{(1, "display", i): {"common": later, "page": {"page_id": "p"}, "display": x, "ts": D1 + DAY} for i, x in enumerate(["{}", 7, None])},
        (1, "page", None): {"common": later, "page": {"page_id": "p"}, "ts": D1 + DAY},
        (2, "action", 0): {"common": nested, "page": "{}", "action": {"n": "0.12345678901234567891"}},
        (2, "page", None): {"common": nested, "page": "{}", "ts": D1 + DAY},
        (3, "page", None): {"common": later, "other": [1], "ts": D1 + DAY}}
