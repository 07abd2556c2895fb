"""Tables with one row per key that the micro-batches of a stream change.

A batch writes its changes as files of its own, dealt into buckets: new
rows, and marks for rows that are gone.  Readers take the newest change of
each key.  A batch that runs again after a failure writes the same files
again, so it changes nothing.  From time to time a batch also writes the whole
table as it is then, and readers go on from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.streaming.batches import gather, write_batch

BUCKETS = 16
COMPACT_EVERY = 32
SNAPSHOTS = "upto bigint, folder string"


class KeyedTable:
    """A keyed table under ``path``.

    ``keys`` name a row.  ``within`` (one of them) says where rows lie, so
    that a batch reads only the buckets that it touches.  The change with the
    greatest ``newest`` counts, by default that of the last batch; a table
    with another order must not mark rows as deleted.  ``buckets`` must stay
    as it was when the table was begun.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, keys: Sequence[str], within: str,
                 newest: str = "batch_id", buckets: int = BUCKETS, compact_every: int = COMPACT_EVERY):
        schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.spark, self.path, self.keys, self.within = spark, path, list(keys), within
        self.columns, self.newest, self.buckets, self.compact_every = schema.names, newest, buckets, compact_every
        self.schema = T.StructType(schema.fields + [
            T.StructField("deleted", T.BooleanType()), T.StructField("bucket", T.IntegerType()), T.StructField("batch_id", T.LongType())])

    def _bucket(self):
        return F.pmod(F.xxhash64(self.within), F.lit(self.buckets)).cast("int")

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{path}")

    def _latest(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), F.struct(*dict.fromkeys([self.newest, "batch_id"]))).alias("_row"))
        return newest.select(*self.keys, "_row.*").where("not deleted")

    def written(self, batch_id: int) -> DataFrame:
        """The changes that one batch has written."""
        return self._read("changes").where(F.col("batch_id") == batch_id)

    def touched(self, batch_id: int) -> DataFrame | None:
        """The values of ``within`` that a batch has written to, or None if they are all there are."""
        return self.written(batch_id).select(self.within).distinct() if batch_id > 0 else None

    def current(self, upto: int | None = None, touched: DataFrame | None = None) -> DataFrame:
        """The rows after batch ``upto`` (the last one if None), or those of them with a value of ``touched``, which has the column ``within``."""
        if upto is not None and upto < 0:
            return self.spark.createDataFrame([], self.schema).select(*self.columns)
        changes = self._read("changes")
        if upto is not None:
            changes = changes.where(F.col("batch_id") <= upto)
        if upto is None or upto >= self.compact_every - 1:  # there may be a snapshot
            snapshots = self.spark.read.schema(SNAPSHOTS).parquet(f"{self.path}/snapshots")
            last = (snapshots if upto is None else snapshots.where(F.col("upto") <= upto)).agg(F.max(F.struct("upto", "folder")).alias("s")).first().s
            if last:
                changes = self._read(last.folder).unionByName(changes.where(F.col("batch_id") > last.upto))
        if touched is not None:
            hit = [r.bucket for r in touched.select(self._bucket().alias("bucket")).distinct().collect()]  # no more than there are buckets
            changes = changes.where(F.col("bucket").isin(hit)).join(touched.select(self.within).distinct(), self.within, "left_semi")
        return self._latest(changes).select(*self.columns)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Write the changes of a batch; rows with a true column ``deleted`` are gone, and only their keys matter."""
        if "deleted" not in rows.columns:
            rows = rows.withColumn("deleted", F.lit(False))
        if batch_id == 0:
            self.spark.createDataFrame([], SNAPSHOTS).write.mode("ignore").parquet(f"{self.path}/snapshots")
        write_batch(rows.select(*self.columns, "deleted", self._bucket().alias("bucket")), f"{self.path}/changes", batch_id, "bucket")
        if (batch_id + 1) % self.compact_every == 0:
            self._compact(batch_id)

    def replace(self, rows: DataFrame, touched: DataFrame | None, batch_id: int) -> None:
        """Make ``rows`` all there is of ``touched``: write only rows that are new or differ, and mark those that are gone."""
        others = [c for c in self.columns if c not in self.keys]
        packed = lambda frame, name: frame.select(*self.keys, F.struct(*others).alias(name))
        both = packed(rows, "_new").join(packed(self.current(batch_id - 1, touched), "_old"), self.keys, "full")
        changed = both.where(~F.col("_new").eqNullSafe(F.col("_old"))).select(
            *self.keys, F.coalesce("_new", "_old").alias("_row"), F.col("_new").isNull().alias("deleted"))
        self.upsert(changed.select(*self.keys, "_row.*", "deleted"), batch_id)

    def _compact(self, batch_id: int) -> None:
        """Write the table as one snapshot; it counts once it is listed, and files of earlier ones stay for their readers."""
        folder = f"snapshot-{uuid.uuid4().hex}"
        rows = self.current(batch_id).withColumns({"deleted": F.lit(False), "bucket": self._bucket(), "batch_id": F.lit(batch_id).cast("bigint")})
        gather(rows, "bucket").write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
        self.spark.createDataFrame([(batch_id, folder)], SNAPSHOTS).write.mode("append").parquet(f"{self.path}/snapshots")
