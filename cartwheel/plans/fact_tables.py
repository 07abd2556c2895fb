"""The fact tables as streams keep them: each job applies the change feed to its stored table and reads it back.

``out_dir`` holds the table and the stream's checkpoint; the same folder goes
on where it stopped.  By default each run takes a new folder under the
session's checkpoint root.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators.cdc import LIVE, SNAPSHOT
from cartwheel.operators.streamjoin import RETENTION_MS
from cartwheel.plans.trade import code_dictionary
from cartwheel.session import checkpoint_root
from cartwheel.sources.tables import table_path
from cartwheel.streaming import facts, linejoin


def _keep(spark: SparkSession, base_dir: str, fact: facts.Fact, ops: Sequence[str], out_dir: str | None) -> DataFrame:
    root = out_dir or f"{checkpoint_root(spark)}/{fact.topic}/{uuid.uuid4().hex}"
    return facts.keep_fact(spark, table_path(base_dir, "db_topic"), root, fact, ops)


def order_detail_table(spark: SparkSession, base_dir: str, ops: Sequence[str] = SNAPSHOT, out_dir: str | None = None) -> DataFrame:
    """Order lines with their order, activity, coupon and split amounts, from snapshot rows."""
    return _keep(spark, base_dir, facts.ORDER_DETAIL, ops, out_dir)


def live_order_detail_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order lines at the latest version of every source row; deleted lines and orders leave the table."""
    return _keep(spark, base_dir, facts.ORDER_DETAIL, LIVE, out_dir)


def order_cancel_table(spark: SparkSession, base_dir: str, ops: Sequence[str] = SNAPSHOT, out_dir: str | None = None) -> DataFrame:
    """Order lines of cancelled orders, with the cancel time."""
    return _keep(spark, base_dir, facts.ORDER_CANCEL, ops, out_dir)


def payment_success_table(spark: SparkSession, base_dir: str, ops: Sequence[str] = SNAPSHOT, out_dir: str | None = None) -> DataFrame:
    """Order lines of paid orders, by order_detail_id."""
    return _keep(spark, base_dir, facts.PAYMENT_SUCCESS, ops, out_dir)


def order_refund_table(spark: SparkSession, base_dir: str, ops: Sequence[str] = SNAPSHOT, out_dir: str | None = None) -> DataFrame:
    """Refund requests of refunded orders."""
    return _keep(spark, base_dir, facts.ORDER_REFUND, ops, out_dir)


def refund_payment_table(spark: SparkSession, base_dir: str, ops: Sequence[str] = SNAPSHOT, out_dir: str | None = None) -> DataFrame:
    """Successful refund payments of completed refund requests."""
    return _keep(spark, base_dir, facts.REFUND_PAYMENT, ops, out_dir)


def comment_table(spark: SparkSession, base_dir: str, ops: Sequence[str] = SNAPSHOT, out_dir: str | None = None) -> DataFrame:
    """Comments with the name of their appraisal code."""
    return _keep(spark, base_dir, facts.comments(code_dictionary(spark, base_dir)), ops, out_dir)


def cart_add_table(spark: SparkSession, base_dir: str, ops: Sequence[str] = SNAPSHOT, out_dir: str | None = None) -> DataFrame:
    """Cart adds, one row for each change; the table dwd_trade_cart_add beside them holds the last one of each cart row."""
    root = out_dir or f"{checkpoint_root(spark)}/dwd_trade_cart_add/{uuid.uuid4().hex}"
    return facts.keep_cart_adds(spark, table_path(base_dir, "db_topic"), root, ops)


def joined_order_detail_table(spark: SparkSession, base_dir: str, bound_ms: int = RETENTION_MS, out_dir: str | None = None) -> DataFrame:
    """Order lines from a stream join that keeps changes for ``bound_ms`` of event time."""
    root = out_dir or f"{checkpoint_root(spark)}/order_detail_join/{uuid.uuid4().hex}"
    linejoin.join_lines(spark, table_path(base_dir, "db_topic"), root, bound_ms).awaitTermination()
    return linejoin.joined_lines(spark, root).current()
