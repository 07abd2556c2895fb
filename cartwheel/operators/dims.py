"""Dimension state from the dimension change feed.

Three write disciplines are supported, each as aggregates keyed by
(table, row key) rather than an ordered replay:

* upsert: a delete removes the row; other ops write only non-null,
  non-empty cells, so null or '' never clears a cell;
* hashed: the row key is the MD5 of the key, every cell of ``after`` is
  written (null as the text 'null') and deletes are ignored;
* mirror: a delete removes the row; other ops replace the whole row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.joins import null_safe_join

# Key column of each dimension table; tables not listed use 'id'.
DIM_KEYS = {"base_dic": "dic_code"}
# Key column of each business table in the mirror; tables not listed use 'id'.
MIRROR_KEYS = {"user_info_sup_msg": "uid"}


def _key_expr(keys: dict[str, str], image: str, default: str = "id") -> Column:
    expr = F.col(image)[default]
    for table, key in keys.items():
        expr = F.when(F.col("source.table") == table, F.col(image)[key]).otherwise(expr)
    return expr


def keyed_changes(feed: DataFrame, keys: dict[str, str] = DIM_KEYS) -> DataFrame:
    """Envelopes with ``tbl`` and ``row_key`` (after's key, before's for deletes); keyless ones dropped."""
    row_key = F.when(F.col("op") == "d", _key_expr(keys, "before")).otherwise(_key_expr(keys, "after"))
    return (feed.select(F.col("source.table").alias("tbl"), row_key.alias("row_key"),
                        "seq", "op", "ts_ms", "before", "after")
            .where(F.col("row_key").isNotNull()))


def upsert_state(changes: DataFrame, key_cols: Sequence[str] = ("tbl", "row_key"),
                 payload: str = "after") -> DataFrame:
    """Apply changes in seq order with upsert rules; one row per existing key.

    ``changes`` has ``key_cols``, seq, op and a ``payload`` map.  A row
    exists when its last change is not a delete.  A cell holds the last
    non-empty value written after the row's last delete: the latest write
    of a column is kept only when it is newer than that delete.
    Output: key_cols, cells (map), last_seq.
    """
    keys = list(key_cols)
    heads = changes.groupBy(*keys).agg(
        F.max("seq").alias("last_seq"),
        F.max_by("op", "seq").alias("last_op"),
        F.max(F.when(F.col("op") == "d", F.col("seq"))).alias("del_seq"))
    cells = (changes.where(F.col("op") != "d")
             .select(*keys, "seq", F.explode(payload).alias("col", "val"))
             .where(F.col("val").isNotNull() & (F.col("val") != ""))
             .groupBy(*keys, "col")
             .agg(F.max_by("val", "seq").alias("val"), F.max("seq").alias("cell_seq")))
    live = heads.where(F.col("last_op") != "d")
    joined = null_safe_join(live, cells, keys, "left")
    fresh = F.col("cell_seq") > F.coalesce(F.col("del_seq"), F.lit(-1).cast("bigint"))
    out = joined.groupBy(*keys, "last_seq").agg(
        F.map_from_entries(F.collect_list(F.when(fresh, F.struct("col", "val")))).alias("cells"))
    return out.select(*keys, "cells", "last_seq")


def dim_upsert(dim_feed: DataFrame, tables: Sequence[str] | None = None) -> DataFrame:
    """Current state of every dimension table: tbl, row_key, cells, last_seq."""
    changes = keyed_changes(dim_feed)
    if tables is not None:
        changes = changes.where(F.col("tbl").isin(*tables))
    return upsert_state(changes)


def dim_table(state: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Typed view of one dimension table: ``row_key`` as ``id`` plus the named cells."""
    rows = state.where(F.col("tbl") == table)
    return rows.select(F.col("row_key").alias("id"), *[F.col("cells")[c].alias(c) for c in columns])


def dim_upsert_hashed(dim_feed: DataFrame) -> DataFrame:
    """Hashed-key state: row key is md5(key); every cell written, null as 'null'; deletes ignored."""
    changes = keyed_changes(dim_feed).where(F.col("op") != "d")
    cells = (changes.select("tbl", F.md5(F.col("row_key").cast("binary")).alias("row_key"), "seq",
                            F.explode("after").alias("col", "val"))
             .withColumn("val", F.coalesce(F.col("val"), F.lit("null")))
             .groupBy("tbl", "row_key", "col").agg(F.max_by("val", "seq").alias("val")))
    keys = changes.select("tbl", F.md5(F.col("row_key").cast("binary")).alias("row_key")).distinct()
    out = null_safe_join(keys, cells, ["tbl", "row_key"], "left").groupBy("tbl", "row_key").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("col").isNotNull(), F.struct("col", "val")))).alias("cells"))
    return out


def source_table_mirror(feed: DataFrame) -> DataFrame:
    """Current row per (table, key) of the business feed: deletes remove, other ops replace."""
    changes = keyed_changes(feed, MIRROR_KEYS)
    latest = changes.groupBy("tbl", "row_key").agg(
        F.max_by(F.struct("seq", "op", "ts_ms", "after"), "seq").alias("r"))
    live = latest.where(F.col("r.op") != "d")
    return live.select("tbl", "row_key", F.col("r.after").alias("row"), F.col("r.op").alias("op"),
                       F.col("r.ts_ms").alias("ts_ms"), F.col("r.seq").alias("seq"))


def dim_scan_limit(state: DataFrame, table: str, n: int) -> DataFrame:
    """The ``n`` rows of one table with the smallest row keys in byte order."""
    rows = state.where(F.col("tbl") == table).select("row_key", "cells")
    if n <= 0:
        return rows.limit(0)
    return rows.orderBy("row_key").limit(int(n))


def dim_row_count(state: DataFrame) -> DataFrame:
    """Rows per dimension table."""
    return state.groupBy("tbl").agg(F.count(F.lit(1)).alias("row_count"))


def sku_snowflake(state: DataFrame) -> DataFrame:
    """Each current SKU with its SPU, trademark and three category levels (chained left lookups)."""
    sku = dim_table(state, "sku_info", ["sku_name", "spu_id", "tm_id", "category3_id"]).withColumnRenamed("id", "sku_id")
    spu = dim_table(state, "spu_info", ["spu_name"]).withColumnRenamed("id", "spu_id")
    tm = dim_table(state, "base_trademark", ["tm_name"]).select(
        F.col("id").alias("trademark_id"), F.col("tm_name").alias("trademark_name"))
    c3 = dim_table(state, "base_category3", ["name", "category2_id"]).select(
        F.col("id").alias("category3_id"), F.col("name").alias("category3_name"), "category2_id")
    c2 = dim_table(state, "base_category2", ["name", "category1_id"]).select(
        F.col("id").alias("category2_id"), F.col("name").alias("category2_name"), "category1_id")
    c1 = dim_table(state, "base_category1", ["name"]).select(
        F.col("id").alias("category1_id"), F.col("name").alias("category1_name"))
    s = (sku.withColumnRenamed("tm_id", "trademark_id")
         .join(spu, "spu_id", "left")
         .join(tm, "trademark_id", "left")
         .join(c3, "category3_id", "left")
         .join(c2, "category2_id", "left")
         .join(c1, "category1_id", "left"))
    return s.select("sku_id", "sku_name", "spu_id", "spu_name", "trademark_id", "trademark_name",
                    "category3_id", "category3_name", "category2_id", "category2_name",
                    "category1_id", "category1_name")


def category_hierarchy(state: DataFrame) -> DataFrame:
    """Current third-level categories with their second- and first-level names (inner joins)."""
    c3 = dim_table(state, "base_category3", ["name", "category2_id"]).select(
        "id", F.col("name").alias("b3name"), "category2_id")
    c2 = dim_table(state, "base_category2", ["name", "category1_id"]).select(
        F.col("id").alias("category2_id"), F.col("name").alias("b2name"), "category1_id")
    c1 = dim_table(state, "base_category1", ["name"]).select(
        F.col("id").alias("category1_id"), F.col("name").alias("b1name"))
    return c3.join(c2, "category2_id").join(c1, "category1_id").select("id", "b3name", "b2name", "b1name")
