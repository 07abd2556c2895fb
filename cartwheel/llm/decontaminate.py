"""Benchmark decontamination by winnowing.

Of every few consecutive short word runs the one with the least hash is a
fingerprint, so two texts that share ``span`` consecutive words share a
fingerprint inside them.  Fingerprints of documents that some benchmark
item has are extended to the windows of ``span`` words around them, and
these are joined with the benchmark's windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.storage import settled
from cartwheel.llm.textbuf import ALPHANUMERIC, Words, runs, short_runs, slices

SPAN = 10
GRAM = 5
FILTER_BITS = 1 << 23


def winnow(words: Words, hashes: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each text: of every ``span - gram + 1`` consecutive runs of ``gram`` words the first of the least hash."""
    at, grams = runs(words, hashes, gram)
    reach = span - gram + 1
    count = len(at) - reach + 1
    if count <= 0:
        return at[:0], grams[:0]
    least, where = grams[:count].copy(), np.arange(count)
    for k in range(1, reach):
        lower = grams[k:k + count] < least
        least[lower] = grams[k:k + count][lower]
        where[lower] = np.flatnonzero(lower) + k
    where = np.unique(where[at[reach - 1:] - at[:count] == reach - 1])
    return at[where], grams[where]


def benchmark_windows(items: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """Windows and fingerprints of items (item_id, text).

    Columns: item_id, length (words in the window; 0 marks a fingerprint),
    hash.  An item of fewer than ``span`` words is one window; one without
    words has none.
    """
    def cut(batches):
        for batch in batches:
            for row, end, data, offsets in slices(batch.column("text")):
                words = Words(data, offsets, ALPHANUMERIC)
                hashes = words.hashes()
                full, short = runs(words, hashes, span), short_runs(words, hashes, span)
                marks = winnow(words, hashes, span, gram)
                first = np.concatenate([full[0], short[0], marks[0]])
                text = words.text[first]
                length = np.concatenate([np.full(len(full[0]), span), words.counts[words.text[short[0]]], np.zeros(len(marks[0]), int)])
                yield pa.RecordBatch.from_arrays([
                    batch.column("item_id").take(pa.array(text + row)), pa.array(length, pa.int32()),
                    pa.array(np.concatenate([full[1], short[1], marks[1]]).view(np.int64))], ["item_id", "length", "hash"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(cut, f"item_id {kind}, length int, hash bigint").distinct()


def membership_bits(hashes: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit table of fixed size, set at each value of column ``hash``: at most ``bits / 64`` rows reach the driver."""
    place = F.pmod("hash", F.lit(bits))
    rows = hashes.groupBy(F.shiftright(place, 6).alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(hash, {bits}) & 63 as int))")).alias("mask")).toPandas()
    table = np.zeros(bits // 64, np.int64)
    table[rows["cell"].to_numpy(np.int64)] = rows["mask"].to_numpy(np.int64)
    return np.unpackbits(table.view(np.uint8), bitorder="little")


def contamination(docs: DataFrame, items: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """How much of each document some benchmark item has.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Words are
    runs of ASCII letters, digits and non-ASCII characters, A-Z taken as
    a-z.  Returns one row per input row: doc_id, text_hash (xxhash64 of the
    text), n_words, n_hit (words inside any occurrence of a window) and
    item_ids (sorted as strings).  A null text has no words.  Repeated
    documents each get their row; an item_id that is null or repeated
    counts as hit, and is listed never or once.
    """
    windows = settled(benchmark_windows(items, span, gram))
    lengths = [r[0] for r in windows.where(F.col("length").between(1, span - 1)).select("length").distinct().collect()]
    known = docs.sparkSession.sparkContext.broadcast(np.packbits(membership_bits(windows)))

    def search(batches):
        table = np.unpackbits(known.value).view(bool)
        listed = lambda hashes: table[hashes & np.uint64(len(table) - 1)]
        for batch in batches:
            for row, end, data, offsets in slices(batch.column("text")):
                words = Words(data, offsets, ALPHANUMERIC)
                hashes = words.hashes()
                marks, values = winnow(words, hashes, span, gram)
                marks = marks[listed(values)]
                near = np.zeros(len(hashes), bool)
                for back in range(span - gram + 1):
                    near[np.maximum(marks - back, 0)] = True
                found = []
                for length in [span, *lengths]:
                    at, value = runs(words, hashes, length)
                    keep = listed(value) & (near[at] if length == span else True)
                    found.append((at[keep], np.full(keep.sum(), length), value[keep]))
                at, length, value = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(words.text[at], kind="stable")
                at, text = at[order], words.text[at[order]]
                bounds = np.searchsorted(text, np.arange(end - row + 1)).astype(np.int32)
                hits = pa.StructArray.from_arrays([
                    pa.array(at - words.first[text], pa.int64()), pa.array(length[order], pa.int32()),
                    pa.array(value[order].view(np.int64))], ["start", "length", "hash"])
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([
                    part.column("row"), part.column("doc_id"), part.column("text_hash"), pa.array(words.counts, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(bounds), hits)], ["row", "doc_id", "text_hash", "n_words", "hits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        search, f"row bigint, doc_id {kind}, text_hash bigint, n_words bigint, hits array<struct<start:bigint,length:int,hash:bigint>>")
    rows = counted.select("row", "doc_id", "text_hash", "n_words", F.explode_outer("hits").alias("hit")).select(
        "row", "doc_id", "text_hash", "n_words", "hit.*")
    listed = windows.where("length > 0").withColumn("matched", F.lit(True))
    found = rows.join(listed, ["length", "hash"], "left").groupBy("row", "doc_id", "text_hash", "n_words").agg(
        F.sort_array(F.collect_set(F.when(F.col("matched"), F.struct("start", (F.col("start") + F.col("length")).alias("stop"))))).alias("spans"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    # Spans in order of their starts: each adds the words beyond the furthest stop so far.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("stop"), F.lit(0).cast("long").alias("words")),
        lambda so_far, span: F.struct(
            F.greatest(so_far["stop"], span["stop"]).alias("stop"),
            (so_far["words"] + F.greatest(F.lit(0).cast("long"), span["stop"] - F.greatest(span["start"], so_far["stop"]))).alias("words")),
        lambda total: total["words"])
    return found.select("doc_id", "text_hash", "n_words", covered.alias("n_hit"), "item_ids")


def contamination_report(spark, base_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark table, with the items as a digest."""
    found = contamination(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
