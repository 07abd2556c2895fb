"""Trade and interaction facts as tables that a running stream keeps.

All rows of a fact come from the change envelopes of one order (or of one
comment).  The stream stores the newest envelopes of each order, and makes
the facts of the orders that a batch touches anew.  What differs from the
stored facts is written: new and changed rows, and marks for rows whose order
or line is gone.  So neither the division into batches nor a restart changes
the table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators import facts
from cartwheel.operators.cdc import SNAPSHOT, latest_by
from cartwheel.sources.tables import CHANGE_FEED_SCHEMA
from cartwheel.streaming.batches import read_batches, write_batch
from cartwheel.streaming.ingest import feed_stream
from cartwheel.streaming.keyed import KeyedTable

LINE_TABLES = {"order_detail": "order_id", "order_info": "id", "order_detail_activity": "order_id", "order_detail_coupon": "order_id"}
REFUND_TABLES = {"order_refund_info": "order_id", "order_info": "id"}


@dataclass(frozen=True)
class Fact:
    """A fact table: its topic, its key, the column of what its rows belong to, and where source tables name that."""

    topic: str
    key: str
    owner: str
    tables: Mapping[str, str]
    build: Callable[..., DataFrame]  # (feed, ops) -> rows


ORDER_DETAIL = Fact("dwd_trade_order_detail", "id", "order_id", LINE_TABLES, facts.order_detail_fact)
ORDER_CANCEL = Fact("dwd_trade_order_cancel", "id", "order_id", LINE_TABLES, facts.order_cancel_fact)
PAYMENT_SUCCESS = Fact("dwd_trade_order_payment_success", "order_detail_id", "order_id", LINE_TABLES | {"payment_info": "order_id"}, facts.payment_success_fact)
ORDER_REFUND = Fact("dwd_trade_order_refund", "id", "order_id", REFUND_TABLES, facts.order_refund_fact)
REFUND_PAYMENT = Fact("dwd_trade_refund_payment_success", "id", "order_id", REFUND_TABLES | {"refund_payment": "order_id"}, facts.refund_payment_fact)


def comments(dictionary: DataFrame) -> Fact:
    """Comments with the names of their appraisal codes as ``dictionary`` (dic_code, dic_name) has them."""
    return Fact("dwd_interaction_comment_info", "id", "id", {"comment_info": "id"}, lambda feed, ops: facts.comment_fact(feed, dictionary, ops))


def owned(batch: DataFrame, tables: Mapping[str, str], ops: Sequence[str]) -> DataFrame:
    """Envelopes that count for ``ops``, with their row key and owner; one that changes the owner goes to both."""
    table = F.col("source.table")
    owner = F.coalesce(*(F.when(table == name, F.lit(column)) for name, column in tables.items()))
    taken = tuple(ops) if set(ops) <= set(SNAPSHOT) else (*ops, "d")
    rows = batch.where(table.isin(*tables) & F.col("op").isin(*taken)).withColumn("_owner", owner)
    value = lambda image, column: F.when(F.col(image).isNotNull(), F.element_at(image, column))
    return rows.select(
        *batch.columns, F.coalesce(value("after", F.lit("id")), value("before", F.lit("id"))).alias("row_key"), (F.col("op") == "r").alias("snapshot"),
        F.explode(F.array_distinct(F.array(value("before", F.col("_owner")), value("after", F.col("_owner"))))).alias("owner")
    ).where("owner is not null and row_key is not null").withColumn("tbl", F.col("source.table"))


ENVELOPES = T.StructType([*CHANGE_FEED_SCHEMA.fields, T.StructField("row_key", T.StringType()), T.StructField("snapshot", T.BooleanType()),
                          T.StructField("owner", T.StringType()), T.StructField("tbl", T.StringType())])


class FactTable:
    """The stored table of a fact under ``root``, and the envelopes that it is made of."""

    def __init__(self, spark: SparkSession, fact: Fact, root: str, ops: Sequence[str] = SNAPSHOT, **options):
        self.fact, self.ops = fact, ops
        schema = fact.build(spark.createDataFrame([], CHANGE_FEED_SCHEMA), ops).schema
        # Snapshot rows and live changes count for different facts, so the newest of both stay.
        self.envelopes = KeyedTable(spark, f"{root}/envelopes", ENVELOPES, ["tbl", "row_key", "snapshot", "owner"], "owner", newest="seq", **options)
        self.rows = KeyedTable(spark, f"{root}/{fact.topic}", schema, dict.fromkeys([fact.owner, fact.key]), fact.owner, **options)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Bring the table up to date with a batch of change envelopes."""
        found = owned(batch, self.fact.tables, self.ops)
        newest = found.groupBy(*self.envelopes.keys).agg(F.max_by(F.struct(*CHANGE_FEED_SCHEMA.names), "seq").alias("_row"))
        self.envelopes.upsert(newest.select(*self.envelopes.keys, "_row.*"), batch_id)
        touched = self.envelopes.touched(batch_id)
        rows = self.fact.build(self.envelopes.current(batch_id, touched), self.ops)
        if touched is not None:
            touched = touched.withColumnRenamed("owner", self.fact.owner)
            # An order's envelopes may name rows that have moved on to another order; their facts belong there.
            rows = rows.join(touched, self.fact.owner, "left_semi")
        self.rows.replace(rows, touched, batch_id)


def run_stream(spark: SparkSession, db_path: str, root: str, handle: Callable[[DataFrame, int], None], max_files: int | None = None) -> None:
    """Feed all envelopes that the checkpoint under ``root`` has not seen to ``handle``, in micro-batches."""
    (feed_stream(spark, db_path, max_files).writeStream.foreachBatch(handle)
     .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start().awaitTermination())


def keep_fact(spark: SparkSession, db_path: str, root: str, fact: Fact, ops: Sequence[str] = SNAPSHOT,
              max_files: int | None = None, **options) -> DataFrame:
    """Bring the fact's table under ``root`` up to date with the change feed and return it. Call again to go on."""
    table = FactTable(spark, fact, root, ops, **options)
    run_stream(spark, db_path, root, table.apply, max_files)
    return table.rows.current()


CART_ADDS = "seq bigint, id string, user_id string, sku_id string, sku_num int, ts_ms bigint"


def keep_cart_adds(spark: SparkSession, db_path: str, root: str, ops: Sequence[str] = SNAPSHOT, max_files: int | None = None, **options) -> DataFrame:
    """Keep the last cart add of each cart row as a table by id, and return all cart adds, one for each envelope."""
    table = cart_table(spark, root, **options)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(facts.cart_add_fact(batch, ops), f"{root}/adds", batch_id)
        own = spark.read.schema(f"{CART_ADDS}, batch_id bigint").parquet(f"{root}/adds").where(F.col("batch_id") == batch_id).drop("batch_id")
        table.upsert(latest_by(own.where("id is not null"), "id"), batch_id)

    run_stream(spark, db_path, root, handle, max_files)
    return read_batches(spark, f"{root}/adds", CART_ADDS)


def cart_table(spark: SparkSession, root: str, **options) -> KeyedTable:
    """The last cart add of each cart row."""
    return KeyedTable(spark, f"{root}/dwd_trade_cart_add", CART_ADDS, ["id"], "id", newest="seq", **options)
