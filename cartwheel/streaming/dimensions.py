"""Dimension and mirror tables that running streams keep, one row per key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import dims, routing
from cartwheel.sources.tables import CHANGE_FEED_SCHEMA
from cartwheel.streaming.batches import read_batches, write_batch
from cartwheel.streaming.facts import run_stream
from cartwheel.streaming.keyed import KeyedTable

MIRROR = "tbl string, row_key string, seq bigint, op string, ts_ms bigint, after map<string,string>"
CELL_WRITES = "tbl string, row_key string, cell string, seq bigint, op string, payload map<string,string>"
# Maps can't be compared, so stored rows have their cells as sorted entries.
ROWS = "{table} string, row_key string, entries array<struct<key:string,value:string>>, last_seq bigint"


def keep_mirror(spark: SparkSession, db_path: str, root: str, max_files: int | None = None, **options) -> DataFrame:
    """Merge the business change feed into the current row of each key: tbl, row_key, row, op, ts_ms, seq. Call again to go on."""
    # A deleted row stays as its delete, so that an older change that comes late does not bring it back.
    table = KeyedTable(spark, f"{root}/mirror", MIRROR, ["tbl", "row_key"], "row_key", newest="seq", **options)

    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = dims.keyed_changes(batch, dims.MIRROR_KEYS).groupBy("tbl", "row_key").agg(F.max_by(F.struct("seq", "op", "ts_ms", "after"), "seq").alias("_row"))
        table.upsert(newest.select("tbl", "row_key", "_row.*"), batch_id)

    run_stream(spark, db_path, root, handle, max_files)
    return table.current().where("op != 'd'").select("tbl", "row_key", F.col("after").alias("row"), "op", "ts_ms", "seq")


def cell_writes(batch: DataFrame) -> DataFrame:
    """What a batch does to each row: the newest write of each cell, its last delete, and its last change of any kind."""
    changes = dims.keyed_changes(batch)
    cells = changes.where("op != 'd'").select("tbl", "row_key", "seq", "op", F.explode("after").alias("name", "value")).where("value != ''")
    none = F.create_map().cast("map<string,string>")
    rows = cells.select("tbl", "row_key", F.concat(F.lit("cell "), "name").alias("cell"), "seq", "op", F.create_map("name", "value").alias("payload"))
    rows = rows.unionByName(changes.where("op = 'd'").select("tbl", "row_key", F.lit("delete").alias("cell"), "seq", "op", none.alias("payload")))
    rows = rows.unionByName(changes.select("tbl", "row_key", F.lit("last").alias("cell"), "seq", "op", none.alias("payload")))
    return rows.groupBy("tbl", "row_key", "cell").agg(F.max_by(F.struct("seq", "op", "payload"), "seq").alias("_row")).select("tbl", "row_key", "cell", "_row.*")


def _packed(state: DataFrame, table: str) -> DataFrame:
    return state.select(table, "row_key", F.array_sort(F.map_entries("cells")).alias("entries"), "last_seq")


def _unpacked(rows: DataFrame, table: str) -> DataFrame:
    return rows.select(table, "row_key", F.map_from_entries("entries").alias("cells"), "last_seq")


def keep_dimensions(spark: SparkSession, dim_path: str, root: str, max_files: int | None = None, **options) -> DataFrame:
    """Apply the dimension feed with upsert rules to one table per dimension: tbl, row_key, cells, last_seq. Call again to go on."""
    writes = KeyedTable(spark, f"{root}/writes", CELL_WRITES, ["tbl", "row_key", "cell"], "row_key", newest="seq", **options)
    table = KeyedTable(spark, f"{root}/dimensions", ROWS.format(table="tbl"), ["tbl", "row_key"], "row_key", **options)

    def handle(batch: DataFrame, batch_id: int) -> None:
        writes.upsert(cell_writes(batch), batch_id)
        touched = writes.touched(batch_id)
        table.replace(_packed(dims.upsert_state(writes.current(batch_id, touched), payload="payload"), "tbl"), touched, batch_id)

    run_stream(spark, dim_path, root, handle, max_files)
    return _unpacked(table.current(), "tbl")


def keep_routed_dimensions(spark: SparkSession, dim_path: str, root: str, rules: Callable[[], DataFrame],
                           max_files: int | None = None, **options) -> DataFrame:
    """Keep the tables that routing rules configure: sink_table, row_key, cells, last_seq. Call again to go on.

    ``rules`` reads the rule log; every batch does so anew.  A changed rule
    can change any row of its table, so each batch makes all rows from the
    stored feed, which is small, and writes those that differ.  Rows of a
    dropped table are marked as gone.
    """
    table = KeyedTable(spark, f"{root}/sinks", ROWS.format(table="sink_table"), ["sink_table", "row_key"], "row_key", **options)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CHANGE_FEED_SCHEMA.fields)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/feed", batch_id)
        feed = read_batches(spark, f"{root}/feed", schema, batch_id)
        table.replace(_packed(routing.dim_build(feed, rules()).where("sink_table is not null"), "sink_table"), None, batch_id)

    run_stream(spark, dim_path, root, handle, max_files)
    return _unpacked(table.current(), "sink_table")
