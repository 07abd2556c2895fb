"""From raw documents to training shards.

Each stage takes (spark, docs, base_dir), works on all that the one before
kept, and returns documents; the last returns their shards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import decontaminate, language, mixing, sharding, similarity
from cartwheel.llm.storage import shared_folder


def _matching(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Documents with (or without) the doc_id and text of a row of ``rows`` (doc_id, text_hash, ...)."""
    keys = rows.select(F.col("doc_id").alias("_id"), *(c for c in rows.columns if c != "doc_id"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("text_hash"))
    return docs.join(keys, same, how)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without any language: those that are null or have no letter."""
    found = language.identify(docs, language.learn(docs))
    return _matching(docs, found.where(F.col("lang_pred") == language.UNKNOWN).select("doc_id", "text_hash"), "left_anti")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document of the least doc_id in each near-duplicate group; repeated rows of it count as one."""
    found = similarity.similar_sets(docs)
    others = found.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "text_hash")
    repeated = found.groupBy("doc_id", "text_hash").agg(F.count("*").alias("n")).where("n > 1")
    kept = _matching(docs, others, "left_anti")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    found = decontaminate.contamination(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return _matching(docs, found.where("n_hit > 0").select("doc_id", "text_hash"), "left_anti")


def mix_to_targets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share."""
    copies = mixing.mix(docs).groupBy("doc_id", "text_hash", F.col("source").alias("_source")).agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    # Repeated rows share their copies: the first of them takes all.
    first = docs if copies.where("rows > 1").isEmpty() else docs.dropDuplicates(["doc_id", "text", "source"])
    taken = _matching(first, copies.where("copies > 0"), "inner").where(F.col("source").eqNullSafe(F.col("_source")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.shard(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_targets),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written to shared storage and read again by the next."""
    docs, folder = spark.read.parquet(f"{base_dir}/documents.parquet"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
