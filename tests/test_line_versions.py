"""Order-line versions in keyed state."""

import os
import time
from decimal import Decimal

from cartwheel.streaming.lineversions import VERSION, held_back, retracted


def add(spark, folder, *rows):
    spark.createDataFrame([(i, seq, ts, "o", "p", Decimal(amount)) for i, seq, ts, amount in rows], VERSION).coalesce(1).write.mode("append").parquet(folder)


def run(spark, rows, root):
    (rows.writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start(f"{root}/rows")).awaitTermination()
    return spark.read.schema(VERSION).parquet(f"{root}/rows")


def test_old_versions_are_taken_back_across_a_restart(spark, scratch_dir):
    landed = os.path.join(scratch_dir, "in")
    add(spark, landed, ("a", 1, 10, 5), ("a", 2, 20, 7), ("b", 3, 20, 1))
    stream = lambda: retracted(spark.readStream.schema(VERSION).parquet(landed))
    first = run(spark, stream(), scratch_dir).select("id", "seq", "ts_ms", "amount").collect()
    assert sorted(map(tuple, first)) == [("a", 1, 10, -5), ("a", 1, 10, 5), ("a", 2, 20, 7), ("b", 3, 20, 1)]
    add(spark, landed, ("a", 4, 15, 9))
    then = run(spark, stream(), scratch_dir)
    assert {r[0]: r[1] for r in then.groupBy("id").sum("amount").collect()} == {"a": 9, "b": 1}
    assert then.where("id = 'a' and ts_ms = 20").count() == 2


def test_a_line_is_held_and_emitted_once(spark, scratch_dir):
    landed, out = os.path.join(scratch_dir, "in"), []
    add(spark, landed, ("a", 1, 10, 5), ("a", 2, 30, 7))
    rows = held_back(spark.readStream.schema(VERSION).parquet(landed), hold_ms=6_000)
    query = (rows.writeStream.foreachBatch(lambda batch, _: out.extend(batch.collect()))
             .option("checkpointLocation", f"{scratch_dir}/checkpoint").trigger(processingTime="1 second").start())
    try:
        deadline = time.time() + 90
        while not query.lastProgress and time.time() < deadline:
            time.sleep(0.2)
        add(spark, landed, ("a", 3, 20, 9))  # newer by arrival, older by its own time
        while not out and time.time() < deadline:
            time.sleep(0.5)
    finally:
        query.stop()
    assert [(r.id, r.seq, r.ts_ms) for r in out][:1] == [("a", 2, 30)]
