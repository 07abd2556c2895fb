"""Phrases whose words keep company more often than chance, mined from truncated suffix trees.

Every word begins a suffix of up to four words that ends with its piece of
text.  Suffixes are dealt out by their first words into groups of bounded
size; a prefix with too many suffixes is made longer first.  Each group
builds the part of the suffix tree below its prefixes on its own: sorted
suffixes are its leaves, and a phrase occurs as often as the leaves below it
say.  Words and pairs that are too rare to be in any phrase are left out
before, by bit tables of fixed size that never miss a frequent one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.decontaminate import membership_bits
from cartwheel.llm.ranking import bucket
from cartwheel.llm.storage import settled
from cartwheel.llm.textbuf import LOWER, STEP, Words, mix, slices

MOST_WORDS = 4
MIN_COUNT = 30
BUDGET = 1 << 18  # suffixes of one group
SLICE_BYTES = 4 << 20
FILTER_BITS = 1 << 24
PAIR_BITS = 40  # short hashes compress well in shuffles
TOP_BUCKETS = 128

# Bytes that end a piece of text, and those that belong to words.
PIECE_END = np.zeros(256, np.int32)
PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = 1
WORD = PIECE_END == 0
WORD[[0x20, 0x09]] = False


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Pieces:
    """The words of a slice: an id of each, other in every language, and whether the next word is in the same piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        self.words = words = Words(data, offsets, WORD)
        self.ids = np.maximum(mix(words.hashes() ^ mix(languages.view(np.uint64))[words.text]), np.uint64(1))
        ended = np.cumsum(PIECE_END[data], dtype=np.int32)[words.starts]
        self.joined = np.append((words.text[1:] == words.text[:-1]) & (ended[1:] == ended[:-1]), False)[:len(words.starts)]

    def spelled(self, which: np.ndarray) -> pa.Array:
        """The words of some places, A-Z as a-z."""
        starts, sizes = self.words.starts[which], (self.words.ends - self.words.starts)[which]
        letters = LOWER[self.words.data[_ranges(starts, sizes)]]
        return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(np.append(0, np.cumsum(sizes))), pa.py_buffer(letters)).cast(pa.string())


def _following(values: np.ndarray, steps: int) -> np.ndarray:
    """Each value's successor so many places on; zeros beyond the end."""
    out = np.zeros_like(values)
    out[:max(0, len(values) - steps)] = values[steps:]
    return out


def _subtree(table: pa.Table, min_count: int) -> pa.Table:
    """Phrases of a group's suffixes with their counts: frequent ones, and those that other groups also have suffixes of."""
    columns = [table.column(f"w{k}").to_numpy() for k in range(MOST_WORDS)]
    order = np.lexsort(columns[::-1])
    words, total, deep = np.stack(columns, 1)[order], table.column("n").to_numpy()[order], table.column("depth").to_numpy()[order]
    new, found, counts = np.arange(len(order)) == 0, [], []
    for size in range(1, MOST_WORDS + 1):
        new[1:] |= words[1:, size - 1] != words[:-1, size - 1]
        first = np.flatnonzero(new)
        count = np.add.reduceat(total, first)
        known = (words[first, size - 1] != 0) & ((count >= min_count) | (deep[first] > size)) & (size > 1)
        found.append(words[first[known], :size])
        counts.append(count[known])
    sizes = np.repeat(np.arange(1, MOST_WORDS + 1), [len(f) for f in found])
    return pa.table([
        pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(np.concatenate([f.ravel() for f in found]))),
        pa.array(np.concatenate(counts))], ["words", "n"])


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, budget: int = BUDGET) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words and phrases of two to four words that occur ``min_count`` times or more in a language of ``docs`` (text, lang).

    Returns the words (id, lang, word, n), the phrases (words: their ids, n)
    and the number of all words of each language (lang, n).
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"), F.xxhash64(F.coalesce("lang", F.lit("und"))).alias("key"))

    def pieces(batches):
        for batch in batches:
            languages = batch.column("key").to_numpy()
            for row, end, data, offsets in slices(batch.column("text"), SLICE_BYTES):
                yield batch.column("lang").slice(row, end - row), Pieces(data, offsets, languages[row:end])

    def count_words(batches):
        for languages, found in pieces(batches):
            _, first, counts = np.unique(found.ids, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(found.ids[first].view(np.int64)), languages.take(pa.array(found.words.text[first])), found.spelled(first), pa.array(counts)],
                ["id", "lang", "word", "n"])
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(languages), pa.int64()), languages, pa.nulls(len(languages), pa.string()), pa.array(found.words.counts)], ["id", "lang", "word", "n"])

    counted = settled(texts.mapInArrow(count_words, "id bigint, lang string, word string, n bigint").groupBy("id", "lang", "word").agg(
        F.sum("n").alias("n")).where(F.col("id").isNull() | (F.col("n") >= min_count)))
    words, totals = counted.where("id is not null"), counted.where("id is null").select("lang", "n")

    def bits(rows: DataFrame, column: str, condition: str):
        return context.broadcast(np.packbits(membership_bits(rows.where(condition).select(F.col(column).alias("hash")), FILTER_BITS)))

    def held(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return table[ids & np.uint64(FILTER_BITS - 1)] > 0

    frequent_words, heavy_words = bits(words, "id", "true"), bits(words, "id", f"n > {budget}")

    def pairs_of(found: Pieces, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where two frequent words follow each other, and a hash of both. Pairs that share one only pass the filter together."""
        known = held(table, found.ids)
        at = np.flatnonzero(found.joined & known & _following(known, 1))
        return at, mix(found.ids[at] * np.uint64(STEP) + found.ids[at + 1]) >> np.uint64(64 - PAIR_BITS)

    def count_pairs(batches):
        table = np.unpackbits(frequent_words.value)
        for _, found in pieces(batches):
            pair, counts = np.unique(pairs_of(found, table)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(counts)], ["pair", "n"])

    pairs = settled(texts.mapInArrow(count_pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    frequent_pairs, heavy_pairs = bits(pairs, "pair", "true"), bits(pairs, "pair", f"n > {budget}")
    groups = 1 + 2 * (pairs.agg(F.sum("n")).first()[0] or 0) // budget

    def suffixes(batches):
        tables = [np.unpackbits(b.value) for b in (frequent_words, frequent_pairs, heavy_words, heavy_pairs)]
        for _, found in pieces(batches):
            at, pair = pairs_of(found, tables[0])
            known = held(tables[1], pair)
            at, pair = at[known], pair[known]
            goes_on = np.zeros(len(found.ids), bool)
            goes_on[at] = True
            suffix, inside = [found.ids[at], found.ids[at + 1]], np.ones(len(at), bool)
            for k in range(2, MOST_WORDS):
                inside = inside & _following(goes_on, k - 1)[at]
                suffix.append(np.where(inside, _following(found.ids, k)[at], np.uint64(0)))
            whole = pair
            for word in suffix[2:]:
                whole = mix(whole * np.uint64(STEP) + word)
            _, first, counts = np.unique(whole, return_index=True, return_counts=True)
            suffix, pair, whole = [w[first] for w in suffix], pair[first], whole[first]
            # A prefix is one word, or two, or the whole suffix, until few enough suffixes begin with it.
            heavy = held(tables[2], suffix[0])
            depth = np.where(heavy, np.where(held(tables[3], pair), MOST_WORDS, 2), 1)
            prefix = np.select([depth == 1, depth == 2], [suffix[0], pair], whole)
            yield pa.RecordBatch.from_arrays(
                [pa.array((mix(prefix) % np.uint64(groups)).astype(np.int64)), *(pa.array(w.view(np.int64)) for w in suffix), pa.array(depth, pa.int32()), pa.array(counts)],
                ["group", *(f"w{k}" for k in range(MOST_WORDS)), "depth", "n"])

    columns = ", ".join(f"w{k} bigint" for k in range(MOST_WORDS))
    phrases = texts.mapInArrow(suffixes, f"group bigint, {columns}, depth int, n bigint").groupBy("group").applyInArrow(
        lambda table: _subtree(table, min_count), "words array<bigint>, n bigint")
    return words, settled(phrases.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)), totals


def best_of_each(rows: DataFrame, key: str, order: list, limit: int) -> DataFrame:
    """The first ``limit`` rows of each key with their ``rank``; parts of a key are ranked first, so that no task sees all of it."""
    part = bucket(TOP_BUCKETS, *rows.columns)
    some = rows.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy(key, "part").orderBy(*order))).where(F.col("rank") <= limit)
    return some.drop("part").withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("long")).where(F.col("rank") <= limit)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, limit: int = 2000, budget: int = BUDGET) -> DataFrame:
    """The ``limit`` best phrases of two to four words in each language of ``docs`` (text, lang).

    A phrase occurs a times, its first words l times and the others r times;
    2,000,000 a / (l + r), rounded down, is the score of that cut, and the
    lowest score over all cuts (ties: the earliest) is that of the phrase.
    Phrases that occur mostly (80 %) inside one longer phrase are left out.
    Case of A-Z does not matter.  Null texts are empty; rows without lang
    count as ``und``; other columns are ignored.  Returns lang, rank,
    phrase, a, l, r, n (words of the language), score.
    """
    words, phrases, totals = count_phrases(docs, min_count, budget)
    known = phrases.unionByName(words.select(F.array("id").alias("words"), "n"))
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.select("*", F.expr("slice(words, 1, k)").alias("left"), F.expr("slice(words, k + 1, size(words))").alias("right"))
    cuts = cuts.join(known.select(F.col("words").alias("left"), F.col("n").alias("l")), "left").join(
        known.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
    score = F.expr("2000000BD * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    parts = phrases.select(F.col("n").alias("longer"), F.explode(F.expr("""
        flatten(transform(sequence(2, greatest(2, size(words) - 1)), length ->
          transform(sequence(1, size(words) - length + 1), start -> slice(words, start, length))))""")).alias("words"), F.size("words").alias("size"))
    parts = parts.where(F.size("words") < F.col("size")).groupBy("words").agg(F.max("longer").alias("longer"))
    swallowed = F.expr("100BD * cast(longer as decimal(20,0)) >= 80BD * cast(a as decimal(20,0))")
    kept = scored.join(parts, "words", "left").where(F.col("longer").isNull() | ~swallowed)

    spelled = kept.select("words", "a", "cut", F.posexplode("words").alias("place", "id")).join(words.select("id", "lang", "word"), "id").groupBy(
        "words", "a", "cut").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled"))
    rows = spelled.select("lang", F.concat_ws(" ", "spelled.word").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    best = best_of_each(rows, "lang", [F.desc("score"), F.desc("a"), "phrase"], limit)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark, base_dir: str) -> DataFrame:
    """The best phrases of all documents, by language."""
    return collocations(spark.read.parquet(f"{base_dir}/documents.parquet"))
