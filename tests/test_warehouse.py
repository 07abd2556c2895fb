"""The written warehouse: complete tables, one row per key, the same after a second run."""

from pyspark.sql import functions as F

from cartwheel.operators import clicklog
from cartwheel.plans import trade, warehouse


def test_two_runs_leave_the_same_tables(spark, sf0001, scratch_dir):
    first = {(r.layer, r.table_name, r.dt): r.row_count for r in warehouse.warehouse_build(spark, sf0001, scratch_dir).collect()}
    before = warehouse.current_run(spark, scratch_dir)
    second = {(r.layer, r.table_name, r.dt): r.row_count for r in warehouse.warehouse_build(spark, sf0001, scratch_dir).collect()}
    assert first == second and warehouse.current_run(spark, scratch_dir) != before
    assert set(warehouse.FACTS + warehouse.SUMMARIES) <= {table for _, table, _ in first}
    lines = sum(n for (_, table, _), n in first.items() if table == "dwd_trade_order_detail")
    assert lines == trade.order_detail_fact_live(spark, sf0001).count()
    carts = spark.read.parquet(f"{before}/facts/dwd_trade_cart_add")
    assert carts.groupBy("id").count().where(F.col("count") > 1).isEmpty()


def test_click_records_are_parsed_once_for_all_tables(spark, sf0001, scratch_dir, monkeypatch):
    parsed, parse = [], clicklog.parse_records
    monkeypatch.setattr(clicklog, "parse_records", lambda log: parsed.append(log) or parse(log))
    warehouse.warehouse_build(spark, sf0001, scratch_dir)
    assert len(parsed) == 1
