"""Click-log records: parse with quarantine, repair new-visitor flags, split into topics.

A record is one JSON object per topic record.  It is parsed once into a
VARIANT, so type checks ("ts is an integer", "mid is a string") are exact
and every later field access is a cheap path lookup on the binary form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.calendar import utc_day

TOPIC_ERR = "dwd_traffic_err"
TOPIC_START = "dwd_traffic_start"
TOPIC_DISPLAY = "dwd_traffic_display"
TOPIC_ACTION = "dwd_traffic_action"
TOPIC_PAGE = "dwd_traffic_page"
TOPIC_DIRTY = "dirty_data"
TOPICS = (TOPIC_ERR, TOPIC_START, TOPIC_DISPLAY, TOPIC_ACTION, TOPIC_PAGE, TOPIC_DIRTY)

COMMON_FIELDS = ("ar", "ba", "ch", "is_new", "md", "mid", "os", "sid", "uid", "vc")
PAGE_FIELDS = ("page_id", "last_page_id", "item", "item_type")


def present(path: str) -> Column:
    """The JSON value at ``path`` exists and is not JSON null."""
    return F.expr(f"(v:{path} IS NOT NULL AND NOT is_variant_null(v:{path}))")


def vstr(path: str) -> Column:
    """Text of the JSON value at ``path`` (numbers as their digits), null if absent."""
    return F.expr(f"try_variant_get(v, '$.{path}', 'string')")


def is_integer(path: str) -> Column:
    """The JSON value at ``path`` is an integer."""
    return F.expr(f"coalesce(schema_of_variant(v:{path}) = 'BIGINT', false)")


def parse_records(log: DataFrame) -> DataFrame:
    """Parse each non-null record and mark it valid or dirty.

    Valid means: the text is a JSON object whose ``ts`` is an integer and
    whose ``common.mid`` is a string.  Adds ``v`` (variant, null when the
    text is not JSON), ``valid``, ``ts`` and ``mid``.
    """
    # Filters on fields do not move below a generator.  Below a plain column they would, and each would parse the text again.
    parsed = log.where(F.col("value").isNotNull()).withColumn("v", F.explode(F.array(F.expr("try_parse_json(value)"))))
    valid = is_integer("ts") & F.expr("coalesce(schema_of_variant(v:common.mid) = 'STRING', false)")
    return (parsed
            .withColumn("valid", valid)
            .withColumn("ts", F.when(F.col("valid"), F.expr("try_variant_get(v, '$.ts', 'bigint')")))
            .withColumn("mid", F.when(F.col("valid"), vstr("common.mid"))))


def raw_flags(records: DataFrame) -> DataFrame:
    """Add the new-visitor flag as sent (``is_new_raw``) and the UTC ``day`` to parsed records."""
    return (records
            .withColumn("is_new_raw", F.when(F.col("valid"), vstr("common.is_new")))
            .withColumn("day", utc_day("ts")))


def repaired_flag(first: str = "first") -> Column:
    """``is_new_raw`` repaired by the device's first record (a struct column with day and is_new_raw).

    The first record fixes an anchor date: its UTC date when its flag is '1',
    else the day before.  A '1' on another date becomes '0'; a '0' stays.
    """
    anchor = F.when(F.col(f"{first}.is_new_raw") == "1", F.col(f"{first}.day")).otherwise(F.col(f"{first}.day") - 1)
    return F.when((F.col("is_new_raw") == "1") & (F.col("day") != anchor), F.lit("0")).otherwise(F.col("is_new_raw"))


def first_records(flagged: DataFrame, *order: str) -> DataFrame:
    """Each device's first valid record in ``order``: mid and ``first`` (order columns, day, is_new_raw)."""
    return flagged.where("valid").groupBy("mid").agg(F.min(F.struct(*order, "day", "is_new_raw")).alias("first"))


def with_repaired_flag(flagged: DataFrame, firsts: DataFrame) -> DataFrame:
    """Add ``is_new`` to records of ``raw_flags`` by their devices' first records.

    Only the devices are held in memory: records stream past them unsorted,
    and adaptive execution splits the partition of a busy device.
    """
    return flagged.join(firsts.hint("shuffle_hash"), "mid", "left").withColumn("is_new", repaired_flag()).drop("first")


def _texts(path: str, fields: Sequence[str]) -> Column:
    """The texts of several fields of a valid record's JSON object at ``path``, taken at once."""
    return F.when(F.col("valid"), F.expr(f"try_variant_get(v, '$.{path}', 'struct<{', '.join(f'{f}: string' for f in fields)}>')"))


def typed_records(log: DataFrame) -> DataFrame:
    """Each non-null record with its fields as typed columns, parsed once, beside its text.

    topic_offset, record_ts, value, valid, ts, mid, is_new_raw, day, ``has_start``, uid, vc, ch, ar, os, md, ba, sid,
    page_id, last_page_id, item, item_type, during_time (bigint, null when absent or not an integer) and
    ``uid_is_text``/``item_is_text`` for callers that need the JSON types.  Fields of dirty records are null.
    """
    common = [f for f in COMMON_FIELDS if f not in ("mid", "is_new")]
    flagged = raw_flags(parse_records(log)).withColumns({"_common": _texts("common", common), "_page": _texts("page", PAGE_FIELDS)})
    return flagged.withColumns({f: F.col(f"_common.{f}") for f in common} | {f: F.col(f"_page.{f}") for f in PAGE_FIELDS} | {
        "has_start": F.col("valid") & present("start"),
        "during_time": F.when(F.col("valid"), during_time()),
        "uid_is_text": F.col("valid") & F.expr("coalesce(schema_of_variant(v:common.uid) = 'STRING', false)"),
        "item_is_text": F.col("valid") & F.expr("coalesce(schema_of_variant(v:page.item) = 'STRING', false)"),
    }).drop("v", "_common", "_page")


def _common_json() -> Column:
    """``common`` as JSON text with the repaired flag.  Most records came with that flag and are taken as they are."""
    others = "map_filter(try_variant_get(v, '$.common', 'map<string,variant>'), (k, x) -> k != 'is_new')"
    return F.expr(
        "CASE WHEN is_new = is_new_raw AND schema_of_variant(v:common.is_new) = 'STRING' THEN to_json(v:common) "
        f"WHEN is_new IS NULL THEN to_json(to_variant_object({others})) "
        f"ELSE to_json(to_variant_object(map_concat({others}, map('is_new', cast(is_new AS variant))))) END")


def _other_keys(dropped: str) -> Column:
    """The record's keys besides ``common`` and those that ``dropped`` holds for, as JSON text that is still open at its end."""
    text = ("to_json(map_filter(try_variant_get(v, '$', 'map<string,variant>'), "
            f"(k, x) -> k != 'common' AND NOT ({dropped})))")
    return F.regexp_replace(F.expr(text), r"\}$", "")


# Keys that the split looks at; a record may have others.
RECORD_KEYS = ("common", "page", "start", "err", "displays", "actions", "ts")


def _elements(key: str) -> Column:
    """The elements of the JSON array whose text is in ``_{key}``, as text."""
    return F.from_json(f"_{key}", "array<string>")


def _with_parts(records: DataFrame) -> DataFrame:
    """Add the text of each of ``RECORD_KEYS`` (``_common``, ...) and of the array elements, and whether these are ``exact``.

    Text is copied from the record, which is far cheaper than writing parsed JSON anew.  It is exact when it stands in
    the record as it is and nothing else does: other keys, spaces, quotes around a value or changed digits all differ.
    """
    texts = [F.col(f"_{k}") for k in RECORD_KEYS]
    cut = records.select("*", F.json_tuple(F.when(F.col("valid"), F.col("value")), *RECORD_KEYS).alias(*(f"_{k}" for k in RECORD_KEYS)))
    cut = cut.withColumns({f"{k}_list": _elements(k) for k in ("displays", "actions")})
    length = F.lit(1)
    same = F.col("valid")
    for key, text in zip(RECORD_KEYS, texts):
        length = length + F.coalesce(F.octet_length(text) + len(key) + 4, F.lit(0))
        same = same & F.coalesce(F.contains("value", text), F.lit(True))
    for key in ("displays", "actions"):
        whole = F.concat(F.lit("["), F.array_join(f"{key}_list", ","), F.lit("]"))
        same = same & (F.col(f"_{key}").isNull() | F.coalesce(whole == F.col(f"_{key}"), F.lit(False)))
    flags = F.octet_length("_common") - F.octet_length(F.replace("_common", F.lit('"is_new":"1"'), F.lit('"is_new":""')))
    repairable = F.col("is_new").eqNullSafe(F.col("is_new_raw")) | (flags == 1)
    return cut.withColumn("exact", F.coalesce((F.octet_length("value") == length) & same & repairable, F.lit(False)))


def _joined(*keys: str) -> Column:
    """The record's ``ts`` and those of ``keys`` that it has, as JSON text that is still open at its end."""
    return F.concat(F.lit('{"ts":'), F.col("_ts"), *(F.coalesce(F.concat(F.lit(f',"{k}":'), F.col(f"_{k}")), F.lit("")) for k in keys))


def split_topics(repaired: DataFrame) -> DataFrame:
    """Split typed, repaired records into the traffic topics in one pass.

    Dirty records go unchanged to ``dirty_data``.  A valid record gives its
    whole self to ``dwd_traffic_err`` when ``err`` is present; a record with
    ``start`` gives one start row (without err) and nothing else; any other
    record gives one display row per ``displays`` element, one action row
    per ``actions`` element and one page row without err, displays and
    actions.  Output: topic, topic_offset, element_index, mid, is_new,
    page_id, ts, value.
    """
    records = repaired.select("topic_offset", "mid", "is_new", "is_new_raw", "ts", "page_id", "valid", "has_start", "value")
    df = _with_parts(records)
    exact, parsed = F.col("exact"), F.col("valid") & ~F.col("exact")
    # Records whose parts are not exact are parsed, and their parts written anew.
    df = df.withColumn("v", F.when(parsed, F.expr("try_parse_json(value)")))
    df = df.withColumn("has_err", F.when(exact, F.col("_err").isNotNull()).otherwise(parsed & present("err")))
    repaired_common = F.when(F.col("is_new").eqNullSafe(F.col("is_new_raw")), F.col("_common")).otherwise(
        F.replace("_common", F.lit('"is_new":"1"'), F.lit('"is_new":"0"')))
    others = "k = 'err' OR NOT has_start AND k IN ('displays', 'actions')"
    df = df.withColumns({
        "common_json": F.when(exact, repaired_common).when(parsed, _common_json()),
        "page_json": F.when(exact, F.col("_page")).when(parsed, F.expr("to_json(v:page)")),
        "ts_json": F.when(exact, F.col("_ts")).when(parsed, F.expr("to_json(v:ts)")),
        "whole": F.when(exact & F.col("has_err"), _joined("page", "start", "err", "displays", "actions"))
                  .when(parsed & F.col("has_err"), _other_keys("false")),
        "rest": F.when(exact & F.col("has_start"), _joined("page", "start", "displays", "actions")).when(exact, _joined("page"))
                 .when(parsed, _other_keys(others)),
        **{f"{k}_list": F.when(exact, F.col(f"{k}_list")).when(parsed, F.expr(
            f"transform(try_variant_get(v, '$.{k}', 'array<variant>'), x -> to_json(x))")) for k in ("displays", "actions")}})

    def one(topic: str) -> str:
        return f"array(named_struct('topic', '{topic}', 'element_index', cast(NULL AS int), 'part', cast(NULL AS string)))"

    def each(topic: str, parts: str) -> str:
        return f"coalesce(transform({parts}, (x, i) -> named_struct('topic', '{topic}', 'element_index', i, 'part', x)), array())"

    outputs = F.expr(
        f"CASE WHEN NOT valid THEN {one(TOPIC_DIRTY)} ELSE concat(IF(has_err, {one(TOPIC_ERR)}, array()), "
        f"IF(has_start, {one(TOPIC_START)}, concat({each(TOPIC_DISPLAY, 'displays_list')}, {each(TOPIC_ACTION, 'actions_list')}, {one(TOPIC_PAGE)}))) END")
    rows = df.select("topic_offset", "mid", "is_new", "ts", "page_id", "common_json", "page_json", "ts_json", "whole", "rest",
                     F.when(~F.col("valid"), F.col("value")).alias("dirty"), F.explode(outputs).alias("o"))
    head = "'{\"common\":', common_json, coalesce(concat(',\"page\":', page_json), '')"
    value = F.expr(
        f"CASE o.topic WHEN '{TOPIC_DIRTY}' THEN dirty "
        f"WHEN '{TOPIC_DISPLAY}' THEN concat({head}, ',\"display\":', o.part, ',\"ts\":', ts_json, '}}') "
        f"WHEN '{TOPIC_ACTION}' THEN concat({head}, ',\"action\":', o.part, '}}') "
        f"WHEN '{TOPIC_ERR}' THEN concat(whole, ',\"common\":', common_json, '}}') "
        "ELSE concat(rest, ',\"common\":', common_json, '}') END")
    return rows.select("o.topic", "topic_offset", "o.element_index", "mid", "is_new", "page_id", "ts", value.alias("value"))


def base_log_split(log: DataFrame) -> DataFrame:
    """Parse, quarantine, repair and split the raw click log (all topics, one frame)."""
    return topics_of(typed_records(log))


def topics_of(records: DataFrame) -> DataFrame:
    """All topic rows of typed records."""
    return split_topics(with_repaired_flag(records, first_records(records, "ts", "topic_offset")))


def during_time() -> Column:
    """Dwell time of a page, null when absent or not an integer."""
    return F.when(is_integer("page.during_time"), F.expr("try_variant_get(v, '$.page.during_time', 'bigint')"))


def pages_of(records: DataFrame) -> DataFrame:
    """Those typed records that are page visits: valid and without ``start``."""
    return records.where(F.col("valid") & ~F.col("has_start"))


def page_records(log: DataFrame) -> DataFrame:
    """The page topic's records as typed columns, with the repaired is_new.

    One row per valid record without ``start`` (re-deliveries kept):
    topic_offset, record_ts, ts, mid, uid, vc, ch, ar, is_new, os, md, ba,
    sid, page_id, last_page_id, item, item_type, during_time (bigint, null
    when absent or not an integer) and ``uid_is_text``/``item_is_text``
    flags for callers that need the JSON types.
    """
    records = typed_records(log)
    names = ["topic_offset", "record_ts", "ts", "mid", *(f for f in COMMON_FIELDS if f not in ("mid", "is_new")),
             *PAGE_FIELDS, "during_time", "uid_is_text", "item_is_text"]
    # Only these columns meet the devices' first records, not the text.
    typed = pages_of(records).select(*names, "is_new_raw", "day")
    repaired = with_repaired_flag(typed, first_records(records, "ts", "topic_offset"))
    at = names.index("page_id")
    return repaired.select(*names[:at], "is_new", *names[at:])


def valid_records(log: DataFrame) -> DataFrame:
    """Valid records (no is_new repair) with the variant kept as ``v``."""
    return parse_records(log).where("valid")


def error_objects(log: DataFrame) -> DataFrame:
    """The ``err`` object of each valid record whose err is a JSON object.

    Output: topic_offset, ts, error_code, msg (text unchanged, null when absent).
    """
    recs = valid_records(log).where(F.expr("coalesce(schema_of_variant(v:err) LIKE 'OBJECT%', false)"))
    return recs.select("topic_offset", "ts",
                       vstr("err.error_code").alias("error_code"),
                       vstr("err.msg").alias("msg"))


def search_records(log: DataFrame) -> DataFrame:
    """Valid page records reached from 'search' whose keyword item is text: topic_offset, ts, record_ts, item."""
    return searches_of(typed_records(log))


def searches_of(records: DataFrame) -> DataFrame:
    """The search records among typed records."""
    searches = pages_of(records).where("last_page_id = 'search' AND item_type = 'keyword' AND item_is_text")
    return searches.select("topic_offset", "ts", "record_ts", "item")
