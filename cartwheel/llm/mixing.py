"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.ranking import bucket, running_total
from cartwheel.llm.storage import settled

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target of each source of ``sizes`` (source, source_size; one row per source).

    Sources in order of code points, null last, take the weights in turn
    and share the sum of all sizes by weight.  A source stops at ``most``
    times its own size; what it can't take goes to the others by weight.
    So each target is the lesser of that limit and weight times one common
    level, the greatest that any number of stopped sources gives.
    """
    everything = Window.partitionBy()
    numbered = sizes.withColumn("source_no", F.row_number().over(everything.orderBy(F.asc_nulls_last("source")))).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int")).cast("double"))
    limit = F.col("source_size") * F.lit(float(most))
    stopping = everything.orderBy(limit / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(stopping), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(stopping), F.lit(0.0)))
    return numbered.withColumn("_level", level).withColumn(
        "target", F.least(limit, F.col("weight") * F.max("_level").over(everything))).drop("_level", "weight")


def mix(docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES, seed: int = 11) -> DataFrame:
    """How many copies of each document a mix takes that gives each source its target.

    ``docs`` has doc_id, source and text.  A document's size is its number
    of words (null: 0).  All documents of a source have the same expected
    copies, target over size; their prefix sum runs over the documents in
    order of size, so that the copies taken represent short and long ones
    alike, and a document is taken once for each integer that the sum plus
    one random offset crosses in it.  Returns per row: doc_id, text_hash,
    source, size, source_size, target, copies.  Repeated rows count as
    documents of their own; a source without words has target 0.
    """
    sized = settled(docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    numbered = sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    ordered = running_total(
        numbered.withColumn("_length", F.floor(F.log2(F.col("size") + 1.0) * 4).cast("int")).withColumn("_part", bucket(256, "doc_id", "text_hash")),
        ["source_no"], ["_length", "_part"], ["size", "doc_id", "text_hash"], F.lit(1), "_place")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = random.Random(seed).random()
    crossed = F.floor((F.col("_place") + 1) * expected + offset) - F.floor(F.col("_place") * expected + offset)
    return ordered.select("doc_id", "text_hash", "source", "size", "source_size", "target", F.least(crossed, F.lit(most)).cast("int").alias("copies"))


def mix_report(spark, base_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mix(spark.read.parquet(f"{base_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
