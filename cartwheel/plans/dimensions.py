"""Dimension jobs: state tables, routing, table lifecycle, scans and the business-table mirror."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import dims, routing
from cartwheel.session import checkpoint_root
from cartwheel.sources.tables import read_table


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dim_topic")


def dim_upsert(spark: SparkSession, base_dir: str, tables: Sequence[str] | None = None) -> DataFrame:
    """Current state of every dimension table (deletes remove rows; empty values never clear cells)."""
    return dims.dim_upsert(_feed(spark, base_dir), tables)


def dim_upsert_hashed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension state keyed by the MD5 of the key, all values written, deletes ignored."""
    return dims.dim_upsert_hashed(_feed(spark, base_dir))


def dim_scan_limit(spark: SparkSession, base_dir: str, tbl: str = "base_province", n: int = 10) -> DataFrame:
    """The first ``n`` rows of dimension table ``tbl`` in row-key byte order."""
    return dims.dim_scan_limit(dims.dim_upsert(_feed(spark, base_dir), [tbl]), tbl, n)


def dim_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of rows in each dimension table."""
    return dims.dim_row_count(dims.dim_upsert(_feed(spark, base_dir)))


def sku_snowflake_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current SKU with its SPU, trademark and category names."""
    return dims.sku_snowflake(dims.dim_upsert(_feed(spark, base_dir), list(SKU_TABLES)))


def category_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current third-level category with its second- and first-level names."""
    return dims.category_hierarchy(
        dims.dim_upsert(_feed(spark, base_dir), ["base_category1", "base_category2", "base_category3"]))


def source_table_mirror(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current row per primary key of every business table in the change feed."""
    return dims.source_table_mirror(read_table(spark, base_dir, "db_topic"))


def routing_config_state(spark: SparkSession, base_dir: str, upto_seq: int | None = None) -> DataFrame:
    """The dimension routing rule in effect for each source table."""
    return routing.routing_config_state(read_table(spark, base_dir, "table_process_dim"), upto_seq)


def route_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension envelopes routed by the rule in effect at their time."""
    return routing.route_dimensions(_feed(spark, base_dir), read_table(spark, base_dir, "table_process_dim"))


def dim_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every configured dimension table maintained under changing routing rules."""
    return routing.dim_build(_feed(spark, base_dir), read_table(spark, base_dir, "table_process_dim"))


def dim_table_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sink tables that exist after replaying the routing rules, with creating rule and row count."""
    return routing.dim_table_lifecycle(_feed(spark, base_dir), read_table(spark, base_dir, "table_process_dim"))


def route_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business change events routed by (table, change type) rules."""
    return routing.route_facts(read_table(spark, base_dir, "db_topic"),
                               read_table(spark, base_dir, "table_process_dwd"))


def routed_sink(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write routed fact events to one folder per sink table and read back what was written.

    ``output_dir`` defaults to a fresh folder under the session's checkpoint root.
    """
    out = output_dir or f"{checkpoint_root(spark)}/routed_sink/{uuid.uuid4().hex}"
    routing.write_routed(route_facts(spark, base_dir), out)
    return spark.read.parquet(out).select("sink_table", "seq", "json")


SKU_TABLES = ("sku_info", "spu_info", "base_trademark", "base_category1", "base_category2", "base_category3")

# Upsert replay of the dimension feed as SQL (DuckDB): one row per live key
# with its cells; base_dic is keyed by dic_code, the rest by id.
DIM_UPSERT_SQL = """
WITH ch AS (
  SELECT struct_extract(source, 'table') AS tbl,
         CASE WHEN op = 'd' THEN (CASE WHEN struct_extract(source, 'table') = 'base_dic' THEN before['dic_code'] ELSE before['id'] END)
              ELSE (CASE WHEN struct_extract(source, 'table') = 'base_dic' THEN after['dic_code'] ELSE after['id'] END) END AS row_key,
         seq, op, after
  FROM dim_topic),
heads AS (
  SELECT tbl, row_key, max(seq) AS last_seq, arg_max(op, seq) AS last_op,
         max(CASE WHEN op = 'd' THEN seq END) AS del_seq
  FROM ch WHERE row_key IS NOT NULL GROUP BY 1, 2),
cells AS (
  SELECT tbl, row_key, k AS col, arg_max(v, seq) AS val, max(seq) AS cell_seq FROM (
    SELECT tbl, row_key, seq, unnest(map_keys(after)) AS k, unnest(map_values(after)) AS v
    FROM ch WHERE op <> 'd' AND row_key IS NOT NULL)
  WHERE v IS NOT NULL AND v <> '' GROUP BY 1, 2, 3)
SELECT h.tbl, h.row_key,
       coalesce(map_from_entries(list(struct_pack(k := c.col, v := c.val)) FILTER (WHERE c.col IS NOT NULL)), MAP {}) AS cells,
       h.last_seq
FROM heads h LEFT JOIN cells c ON h.tbl = c.tbl AND h.row_key = c.row_key AND c.cell_seq > coalesce(h.del_seq, -1)
WHERE h.last_op <> 'd'
GROUP BY h.tbl, h.row_key, h.last_seq
"""

DIM_ROW_COUNT_SQL = f"SELECT tbl, CAST(count(*) AS BIGINT) AS row_count FROM ({DIM_UPSERT_SQL}) s GROUP BY tbl"

DIM_SCAN_LIMIT_SQL = f"""
SELECT row_key, cells FROM ({DIM_UPSERT_SQL}) s WHERE tbl = 'base_province'
ORDER BY CAST(row_key AS BLOB) LIMIT 10
"""

DIM_UPSERT_HASHED_SQL = """
WITH ch AS (
  SELECT struct_extract(source, 'table') AS tbl,
         md5(CASE WHEN struct_extract(source, 'table') = 'base_dic' THEN after['dic_code'] ELSE after['id'] END) AS row_key,
         seq, after
  FROM dim_topic WHERE op <> 'd'),
cells AS (
  SELECT tbl, row_key, k AS col, arg_max(coalesce(v, 'null'), seq) AS val FROM (
    SELECT tbl, row_key, seq, unnest(map_keys(after)) AS k, unnest(map_values(after)) AS v
    FROM ch WHERE row_key IS NOT NULL)
  GROUP BY 1, 2, 3)
SELECT k.tbl, k.row_key,
       coalesce(map_from_entries(list(struct_pack(k := c.col, v := c.val)) FILTER (WHERE c.col IS NOT NULL)), MAP {}) AS cells
FROM (SELECT DISTINCT tbl, row_key FROM ch WHERE row_key IS NOT NULL) k
LEFT JOIN cells c ON k.tbl = c.tbl AND k.row_key = c.row_key
GROUP BY k.tbl, k.row_key
"""


def _dim_cells(table: str, columns: Sequence[str], key_alias: str = "id") -> str:
    picks = ", ".join(f"cells['{c}'] AS {c}" for c in columns)
    return f"(SELECT row_key AS {key_alias}, {picks} FROM ({DIM_UPSERT_SQL}) s WHERE tbl = '{table}')"


CATEGORY_HIERARCHY_SQL = f"""
SELECT c3.id, c3.name AS b3name, c2.name AS b2name, c1.name AS b1name
FROM {_dim_cells('base_category3', ['name', 'category2_id'])} c3
JOIN {_dim_cells('base_category2', ['name', 'category1_id'])} c2 ON c3.category2_id = c2.id
JOIN {_dim_cells('base_category1', ['name'])} c1 ON c2.category1_id = c1.id
"""

SKU_SNOWFLAKE_ENRICH_SQL = f"""
SELECT s.id AS sku_id, s.sku_name, s.spu_id, p.spu_name, s.tm_id AS trademark_id, t.tm_name AS trademark_name,
       s.category3_id, c3.name AS category3_name, c3.category2_id, c2.name AS category2_name,
       c2.category1_id, c1.name AS category1_name
FROM {_dim_cells('sku_info', ['sku_name', 'spu_id', 'tm_id', 'category3_id'])} s
LEFT JOIN {_dim_cells('spu_info', ['spu_name'])} p ON s.spu_id = p.id
LEFT JOIN {_dim_cells('base_trademark', ['tm_name'])} t ON s.tm_id = t.id
LEFT JOIN {_dim_cells('base_category3', ['name', 'category2_id'])} c3 ON s.category3_id = c3.id
LEFT JOIN {_dim_cells('base_category2', ['name', 'category1_id'])} c2 ON c3.category2_id = c2.id
LEFT JOIN {_dim_cells('base_category1', ['name'])} c1 ON c2.category1_id = c1.id
"""

SOURCE_TABLE_MIRROR_SQL = """
WITH ch AS (
  SELECT struct_extract(source, 'table') AS tbl,
         CASE WHEN op = 'd' THEN (CASE WHEN struct_extract(source, 'table') = 'user_info_sup_msg' THEN before['uid'] ELSE before['id'] END)
              ELSE (CASE WHEN struct_extract(source, 'table') = 'user_info_sup_msg' THEN after['uid'] ELSE after['id'] END) END AS row_key,
         seq, op, ts_ms, after
  FROM db_topic),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY tbl, row_key ORDER BY seq DESC) AS rn FROM ch WHERE row_key IS NOT NULL)
SELECT tbl, row_key, after AS "row", op, ts_ms, seq FROM latest WHERE rn = 1 AND op <> 'd'
"""

ROUTING_CONFIG_STATE_SQL = """
SELECT source_table, sink_table, sink_columns, sink_family, sink_row_key, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY source_table ORDER BY seq DESC) AS rn FROM table_process_dim)
WHERE rn = 1 AND op <> 'd'
"""

ROUTE_DIMENSIONS_SQL = """
WITH env AS (
  SELECT seq, op, ts_ms, struct_extract(source, 'table') AS source_table,
         CASE WHEN op = 'd' THEN before ELSE after END AS image FROM dim_topic),
ruled AS (
  SELECT e.*, (SELECT struct_pack(op := r.op, sink_table := r.sink_table, sink_columns := r.sink_columns,
                                  sink_row_key := r.sink_row_key)
               FROM table_process_dim r WHERE r.source_table = e.source_table AND r.ts_ms <= e.ts_ms
               ORDER BY r.ts_ms DESC, r.seq DESC LIMIT 1) AS rule
  FROM env e),
routed AS (
  SELECT seq, op, source_table, rule.sink_table AS sink_table, rule.sink_row_key AS sink_row_key,
         map_from_entries(list_filter(map_entries(image),
             lambda x: list_contains(string_split(rule.sink_columns, ','), x.key))) AS payload
  FROM ruled WHERE rule IS NOT NULL AND rule.op <> 'd')
SELECT seq, op, source_table, sink_table, payload[sink_row_key] AS row_key, payload FROM routed
"""

ROUTE_FACTS_SQL = """
WITH ev AS (
  SELECT seq, ts_ms, struct_extract(source, 'table') AS tbl,
         CASE op WHEN 'r' THEN 'bootstrap-insert' WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' END AS type,
         CAST(floor(ts_ms / 1000) AS BIGINT) AS ts,
         CASE WHEN op = 'd' THEN before ELSE after END AS data FROM db_topic),
ruled AS (
  SELECT e.*, (SELECT struct_pack(op := r.op, sink_table := r.sink_table, sink_columns := r.sink_columns)
               FROM table_process_dwd r
               WHERE r.source_table = e.tbl AND r.source_type = e.type AND r.ts_ms <= e.ts_ms
               ORDER BY r.ts_ms DESC, r.seq DESC LIMIT 1) AS rule
  FROM ev e)
SELECT seq, rule.sink_table AS sink_table, ts,
       map_from_entries(list_filter(map_entries(data),
           lambda x: list_contains(string_split(rule.sink_columns, ','), x.key))) AS data
FROM ruled WHERE rule IS NOT NULL AND rule.op <> 'd'
"""
