"""The whole warehouse as written tables: log topics, facts, dimensions and summaries.

Every run writes a folder of its own and is entered in ``runs`` once all its
tables are complete.  Readers take the last entry, so they see each row once
and never a warehouse that is half built.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.calendar import utc_date_text
from cartwheel.operators import clicklog, facts, summaries, tokenize, versions
from cartwheel.operators.cdc import latest_by
from cartwheel.plans import dimensions, trade, traffic
from cartwheel.session import checkpoint_root
from cartwheel.streaming.batches import gather

LIVE = ("r", "c", "u")


def _write(rows: DataFrame, path: str, *columns: str) -> None:
    gather(rows, *columns).write.partitionBy(*columns).parquet(path)


def click_records(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """The click log as typed records, kept in the run's folder: topics and summaries all read them, so each text is parsed once."""
    path = f"{root}/records"
    clicklog.typed_records(traffic.log_topic(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


def write_topics(records: DataFrame, root: str) -> None:
    """The topics of the click log, one folder each, by date."""
    _write(clicklog.topics_of(records).withColumn("dt", utc_date_text("ts")), f"{root}/topics", "topic", "dt")


def change_feed(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """The business change feed, kept in the run's folder by source table, so that each fact reads only its own tables."""
    path = f"{root}/changes"
    feed = trade.db_feed(spark, base_dir).withColumn("source_table", F.col("source.table"))
    feed.write.partitionBy("source_table").parquet(path)
    return spark.read.schema(feed.schema).parquet(path).withColumn(
        "source", F.struct(F.col("source.db").alias("db"), F.col("source_table").alias("table"))).drop("source_table")


def write_facts(spark: SparkSession, base_dir: str, feed: DataFrame, root: str) -> None:
    """The detail facts over live changes, one row per key, by date of capture."""
    facts.order_line_facts(feed, LIVE).write.parquet(f"{root}/order_lines")
    lines = spark.read.parquet(f"{root}/order_lines")
    tables = {
        "dwd_trade_order_detail": facts.order_detail_fact(feed, LIVE, lines),
        "dwd_trade_order_cancel": facts.order_cancel_fact(feed, LIVE, lines=lines),
        "dwd_trade_order_payment_success": facts.payment_success_fact(feed, LIVE, lines),
        "dwd_trade_order_refund": facts.order_refund_fact(feed, LIVE),
        "dwd_trade_refund_payment_success": facts.refund_payment_fact(feed, LIVE),
        "dwd_interaction_comment_info": facts.comment_fact(feed, trade.code_dictionary(spark, base_dir), LIVE),
        "dwd_trade_cart_add": latest_by(facts.cart_add_fact(feed, LIVE), "id"),
    }
    for name, rows in tables.items():
        _write(rows.withColumn("dt", utc_date_text("ts_ms")), f"{root}/facts/{name}", "dt")


def write_dimensions(spark: SparkSession, base_dir: str, root: str) -> None:
    """The configured dimension tables, one folder each."""
    _write(dimensions.dim_build(spark, base_dir).where("sink_table IS NOT NULL"), f"{root}/dimensions", "sink_table")


def write_traffic_summaries(spark: SparkSession, base_dir: str, records: DataFrame, root: str) -> None:
    """The window summaries of the click log, by date."""
    pages = clicklog.pages_of(records)
    keywords = tokenize.tokenize(clicklog.searches_of(records), traffic.segment_words(spark, base_dir))
    _write_summaries({
        "traffic_window": summaries.traffic_of_parts(summaries.parts_of_records(records)),
        "home_detail_uv_window": summaries.home_detail_uv_window(pages),
        "keyword_window": summaries.keyword_window(keywords),
        "user_login_window": summaries.user_login_window(pages),
    }, root)


def write_trade_summaries(spark: SparkSession, base_dir: str, feed: DataFrame, root: str) -> None:
    """The window summaries of carts and orders, by date."""
    lines = versions.line_versions(feed)
    _write_summaries({
        "cart_add_uu_window": summaries.cart_add_uu_window(facts.cart_add_fact(feed, LIVE)),
        "province_order_window": summaries.province_order_window(versions.retract_and_replace(lines), trade.province_names(spark, base_dir)),
        "sku_order_window": trade.with_product_names(spark, base_dir, summaries.sku_order_window(versions.latest_versions(lines))),
    }, root)


def _write_summaries(tables: dict[str, DataFrame], root: str) -> None:
    for name, rows in tables.items():
        _write(rows, f"{root}/summaries/{name}", "cur_date")


FACTS = ("dwd_trade_order_detail", "dwd_trade_order_cancel", "dwd_trade_order_payment_success", "dwd_trade_order_refund",
         "dwd_trade_refund_payment_success", "dwd_interaction_comment_info", "dwd_trade_cart_add")
SUMMARIES = ("traffic_window", "home_detail_uv_window", "keyword_window", "user_login_window", "cart_add_uu_window",
             "province_order_window", "sku_order_window")


def inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows per layer, table and date of one run, counted in the written tables."""
    def counts(path: str, columns: str, layer: str, table: Column, dt: Column) -> DataFrame:
        # Only partition columns are read; with a schema, tables without rows count too.
        rows = spark.read.schema(columns).parquet(f"{root}/{path}").select(
            F.lit(layer).alias("layer"), table.alias("table_name"), dt.cast("string").alias("dt"))
        return rows.groupBy("layer", "table_name", "dt").agg(F.count("*").alias("row_count"))

    parts = [counts("topics", "topic string, dt string", "dwd", F.col("topic"), F.col("dt")),
             counts("dimensions", "sink_table string", "dim", F.col("sink_table"), F.lit(None))]
    parts += [counts(f"facts/{name}", "dt string", "dwd", F.lit(name), F.col("dt")) for name in FACTS]
    parts += [counts(f"summaries/{name}", "cur_date string", "dws", F.lit(name), F.col("cur_date")) for name in SUMMARIES]
    return reduce(DataFrame.unionByName, parts)


def current_run(spark: SparkSession, warehouse: str) -> str:
    """Folder of the last complete run."""
    return spark.read.parquet(f"{warehouse}/runs").agg(F.max_by("folder", "finished")).first()[0]


def warehouse_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every table of the warehouse and return its inventory.

    ``out_dir`` is the warehouse, by default a folder under the session's
    checkpoint root.  A run replaces the one before for readers; files of
    earlier runs stay until their owner removes them.
    """
    warehouse = out_dir or f"{checkpoint_root(spark)}/warehouse"
    root = f"{warehouse}/{uuid.uuid4().hex}"
    # The layers do not depend on each other, so small tables need not wait for large ones.
    with ThreadPoolExecutor() as pool:
        dims, clicks = pool.submit(write_dimensions, spark, base_dir, root), pool.submit(click_records, spark, base_dir, root)
        feed = change_feed(spark, base_dir, root)
        trades = [pool.submit(write, spark, base_dir, feed, root) for write in (write_facts, write_trade_summaries)]
        records = clicks.result()
        for done in (dims, *trades, pool.submit(write_topics, records, root),
                     pool.submit(write_traffic_summaries, spark, base_dir, records, root)):
            done.result()
    spark.range(1).select(F.lit(root).alias("folder"), F.current_timestamp().alias("finished")).write.mode("append").parquet(f"{warehouse}/runs")
    return inventory(spark, root)
