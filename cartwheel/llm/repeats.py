"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes (a window) takes the gram of least hash
inside it as its anchor, so equal windows have equal anchors at equal places,
and neighbouring windows mostly share theirs.  An anchor that occurs once
settles all its windows at once; so does one whose surroundings are the same
everywhere.  The different surroundings of each other anchor, where repeated
passages begin, end or differ, are sorted with a suffix array: equal windows
are neighbours in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.decontaminate import membership_bits
from cartwheel.llm.storage import settled
from cartwheel.llm.suffixes import suffix_array
from cartwheel.llm.textbuf import PRIME, mix, powers, slices

LENGTH = 200
SLICE_BYTES = 1 << 20
FILTER_BITS = 1 << 24
# Anchors that occur more often have their windows compared one by one, each in a group of its own.
FREQUENT = 10_000
# Surroundings sorted at once.
SORTED_BYTES = 1 << 13


def _powers(base: int, count: int, known: dict = {}) -> np.ndarray:
    """Powers, kept from call to call: a worker needs the same two tables for every slice."""
    if (base, count) not in known:
        if len(known) > 1:
            known.clear()
        known[base, count] = powers(base, count)
    return known[base, count]


def gram_length(length: int) -> int:
    """Length of anchors: longer ones have fewer windows around them to sort, shorter ones are fewer."""
    return max(1, length * 3 // 4)


class Windows:
    """Runs of neighbouring windows with one anchor: ``first`` and ``last`` window, where the ``anchor`` is, its hash
    (``mark``), and a hash of all ``bytes`` of the run."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        self.length, count = length, len(data) - length + 1
        self.first = self.last = self.anchor = np.empty(0, np.int64)
        self.mark = self.bytes = np.empty(0, np.uint64)
        inside = np.zeros(max(count, 0) + 1, np.int8)
        long = np.diff(offsets) >= length
        if not long.any():
            return
        begins = offsets[:-1][long]
        inside[begins] += 1
        np.subtract.at(inside, offsets[1:][long] - length + 1, 1)
        inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
        most = max(len(data), SLICE_BYTES + length)
        self.down = _powers(pow(PRIME, -1, 1 << 64), most)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[data] * _powers(PRIME, most)[:len(data)], out=self.sums[1:])
        gram = gram_length(length)
        grams = mix((self.sums[gram:] - self.sums[:-gram]) * self.down[:len(data) - gram + 1])
        # The upper bits rank grams; the lower ones hold the place, so that the first of equal grams is the anchor.
        low = np.uint64((1 << (SLICE_BYTES + length).bit_length()) - 1)
        least = grams & ~low | np.arange(len(grams), dtype=np.uint64)
        reach, width = length - gram + 1, 1
        while width < reach:  # least of ever wider ranges of grams
            step = min(width, reach - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        new = inside.copy()
        new[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
        new[begins] = True
        end = inside.copy()
        end[:-1] &= ~inside[1:] | new[1:]
        self.first, self.last = np.flatnonzero(new), np.flatnonzero(end)
        self.anchor = (least[self.first] & low).astype(np.int64)
        self.mark = grams[self.anchor]
        self.bytes = self.hashes(self.first, self.last - self.first + length)

    def hashes(self, at: np.ndarray, size) -> np.ndarray:
        return mix(mix((self.sums[at + size] - self.sums[at]) * self.down[at]) + np.asarray(size, np.uint64))


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (sizes[0] of them), first[1], ..."""
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def _pieces(column: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a column: first row, where in its text the slice begins, bytes, offsets. Very long texts come in
    pieces that share ``length`` - 1 bytes, so that every window is in exactly one."""
    for row, _, data, offsets in slices(column, SLICE_BYTES):
        if len(data) <= SLICE_BYTES:
            yield row, 0, data, offsets
            continue
        for at in range(0, len(data) - length + 1, SLICE_BYTES):
            piece = data[at:at + SLICE_BYTES + length - 1]
            yield row, at, piece, np.array([0, len(piece)])


def equal_windows(around: list[bytes], left: np.ndarray, mark: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that more than one of several surroundings have: number of the surroundings, and window in them.

    ``around`` are the bytes around anchors, ``left`` how many of them come
    before, ``mark`` which anchors are the same.  The anchor counts as one
    symbol, so windows have ``symbols`` symbols.
    """
    sizes = np.array([len(a) for a in around]) + 2  # the anchor and an end
    begins = np.cumsum(sizes) - sizes
    text = np.zeros(sizes.sum(), np.int64)
    anchors = begins + left
    letters = np.ones(len(text), bool)
    letters[anchors] = letters[begins + sizes - 1] = False
    text[letters] = np.frombuffer(b"".join(around), np.uint8) + np.int64(1)
    text[anchors] = 257 + np.unique(mark, return_inverse=True)[1]
    whole = np.zeros(len(text) + 1, bool)
    whole[_ranges(begins, sizes - symbols)] = True
    order = suffix_array(text)
    order = order[whole[order]]
    same = np.arange(len(order) - 1)  # neighbours with a common prefix of k symbols
    for k in range(symbols):
        same = same[text[order[same] + k] == text[order[same + 1] + k]]
    found = order[np.union1d(same, same + 1)]
    owner = np.searchsorted(begins, found, "right") - 1
    return owner, found - begins[owner]


def _repeated_parts(batches, length: int):
    """Parts of runs that occur again: content, begin, size. Rows come sorted by mark."""
    symbols = length - gram_length(length) + 1
    content, begin, size = [], [], []
    held, held_bytes, mark = [], 0, None

    def sort_held():
        marks = np.array([h[0] for h in held])
        _, which, counts = np.unique(marks, return_inverse=True, return_counts=True)
        several = [h for h, c in zip(held, counts[which]) if c > 1]
        if several:
            owner, window = equal_windows([h[2] for h in several], np.array([h[3] for h in several]), np.array([h[0] for h in several]), symbols)
            keys = np.unique(owner * (length + 1) + window)
            cuts = np.flatnonzero(np.diff(keys, prepend=-2) != 1)
            ends = np.append(cuts[1:], len(keys)) - 1
            for a, b in zip(keys[cuts].tolist(), keys[ends[:len(cuts)]].tolist()) if len(keys) else ():
                known = several[a // (length + 1)]
                if known[4] == 1:
                    content.append(known[1])
                    begin.append(a % (length + 1))
                    size.append(b - a + length)

    def parts():
        out = pa.RecordBatch.from_arrays([pa.array(content, pa.int64()), pa.array(begin, pa.int32()), pa.array(size, pa.int32())], ["content", "begin", "size"])
        for column in (content, begin, size):
            column.clear()
        return out

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("mark", "content", "around", "left", "n", "bytes"))):
            if row[0] != mark and held_bytes > SORTED_BYTES:
                sort_held()
                held, held_bytes = [], 0
            mark = row[0]
            if row[4] > 1:  # the whole run occurs again
                content.append(row[1])
                begin.append(0)
                size.append(row[5])
            if row[2]:
                held.append(row)
                held_bytes += len(row[2])
        yield parts()
    if held:
        sort_held()
        yield parts()


def _merged(spans: pa.StructArray) -> Iterator[tuple[int, int]]:
    """Maximal runs, as start and end, that overlapping or touching spans (start, size) cover."""
    start, size = (spans.field(name).to_numpy() for name in ("start", "size"))
    order = np.argsort(start)
    start, reach = start[order], np.maximum.accumulate((start + size)[order])
    first = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
    return zip(start[first].tolist(), reach[np.append(first[1:], len(start)) - 1].tolist())


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of each text without every byte that a repeated window covers.

    ``docs`` has doc_id and text.  Texts count as UTF-8, null as empty;
    windows never cross texts, may overlap, and are judged on the input.
    All occurrences go, in the same text too.  Returns per row: doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs), kept (binary).
    """
    context, kind = docs.sparkSession.sparkContext, docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", F.xxhash64("text", F.lit("text")).alias("key"))
    gram = gram_length(length)

    def marks(batches):
        for batch in batches:
            for _, _, data, offsets in _pieces(batch.column("text"), length):
                found = Windows(data, offsets, length)
                yield pa.RecordBatch.from_arrays([pa.array(found.mark.view(np.int64)), pa.array(found.bytes.view(np.int64))], ["mark", "bytes"])

    repeated = settled(docs.select("text").mapInArrow(marks, "mark bigint, bytes bigint").groupBy("mark").agg(
        F.count("*").alias("n"), (F.min("bytes") != F.max("bytes")).alias("differs")).where("n > 1").select(F.col("mark").alias("hash"), "n", "differs"))
    tables = context.broadcast([np.packbits(membership_bits(repeated.where(c), FILTER_BITS)) for c in (
        "not differs", "differs", f"differs and n > {FREQUENT}")])

    def runs(batches):
        same, differing, frequent = map(np.unpackbits, tables.value)
        for batch in batches:
            for row, shift, data, offsets in _pieces(batch.column("text"), length):
                found = Windows(data, offsets, length)
                place = found.mark & np.uint64(FILTER_BITS - 1)
                single = np.flatnonzero(frequent[place])
                sort = np.flatnonzero((differing[place] > 0) & (frequent[place] == 0))
                whole = np.flatnonzero((same[place] > 0) & (differing[place] == 0))
                # Of the runs to sort, the bytes before and after the anchor.
                first, anchor, end = found.first[sort], found.anchor[sort], found.last[sort] + length
                parts = np.stack([anchor - first, end - anchor - gram], 1)
                around = data[_ranges(np.stack([first, anchor + gram], 1).ravel(), parts.ravel())]
                windows = (found.last - found.first + 1)[single]
                at = _ranges(found.first[single], windows)
                start = np.concatenate([first, found.first[whole], at])
                if not len(start):
                    continue
                others = len(start) - len(sort)
                bounds = np.concatenate([[0], np.cumsum(parts.sum(1)), np.full(others, parts.sum())]).astype(np.int32)
                text = np.searchsorted(offsets, start, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([found.mark[sort], found.mark[whole], found.hashes(at, length)]).view(np.int64)),
                    pa.array(np.concatenate([found.bytes[sort], found.bytes[whole], found.hashes(at, length)]).view(np.int64)),
                    batch.column("key").take(pa.array(text + row)),
                    pa.array(start - offsets[text] + shift, pa.int32()),
                    pa.array(np.concatenate([end - first, (found.last - found.first)[whole] + length, np.full(len(at), length)]), pa.int32()),
                    pa.array(np.concatenate([parts[:, 0], np.zeros(others, np.int64)]), pa.int32()),
                    pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(around))]),
                ], ["mark", "content", "key", "start", "bytes", "left", "around"])

    rows = settled(keyed.mapInArrow(runs, "mark bigint, content bigint, key bigint, start int, bytes int, left int, around binary"))
    distinct = rows.groupBy("mark", "content").agg(F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("bytes", "left", "around")))
    again = distinct.where("n > 1 or length(around) > 0").repartition("mark").sortWithinPartitions("mark").mapInArrow(
        lambda batches: _repeated_parts(batches, length), "content bigint, begin int, size int")
    # Equal texts have equal spans: each is kept once.
    spans = settled(rows.select("content", "key", "start").join(again, "content").groupBy("key").agg(
        F.collect_set(F.struct((F.col("start") + F.col("begin")).alias("start"), "size")).alias("spans")))
    touched = context.broadcast(np.packbits(membership_bits(spans.select(F.col("key").alias("hash")), FILTER_BITS)))

    def cut(batches):
        for batch in batches:
            for at in range(0, len(batch), 200):
                part, out = batch.slice(at, 200), []
                found = part.column("spans") if "spans" in part.schema.names else pa.nulls(len(part), pa.list_(pa.struct({"start": pa.int32(), "size": pa.int32()})))
                for text, spans in zip(part.column("text").to_pylist(), found):
                    data = (text or "").encode()
                    kept, end, removed = [], 0, 0
                    for start, stop in _merged(spans.values) if spans.is_valid else ():
                        kept.append(data[end:start])
                        end, removed = stop, removed + stop - start
                    out.append((len(data), removed, len(kept), b"".join([*kept, data[end:]])))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    def split(inside: bool):
        def choose(batches):
            table = np.unpackbits(touched.value)
            for batch in batches:
                yield batch.filter(pa.array((table[batch.column("key").to_numpy() & (FILTER_BITS - 1)] > 0) == inside))
        return keyed.mapInArrow(choose, f"doc_id {kind}, text string, key bigint")

    schema = f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return split(True).join(spans, "key", "left").mapInArrow(cut, schema).unionByName(split(False).mapInArrow(cut, schema))


def repeat_report(spark, base_dir: str) -> DataFrame:
    """What the removal of repeated 200-byte strings leaves of every document."""
    left = without_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
