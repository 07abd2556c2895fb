"""N-gram Jaccard join on a prefix tree.

A set with too many shingles of its own has no similar set, and most are
found out by some of their shingles.  Those of the others stand in one
global order, from rare to common.  Two sets that are similar enough share
a shingle among the first few of both, so sets meet in the group of the
least set that shares one with them.  Each group is a prefix tree: one walk compares
a set with all others at once, counts a shared beginning once, and leaves a
subtree when its remaining lengths, or known links, make it needless.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.components import components
from cartwheel.llm.decontaminate import membership_bits
from cartwheel.llm.storage import settled
from cartwheel.llm.textbuf import SPACED, Words, mix, runs, short_runs, slices

SHINGLE_WORDS = 5
# Sets are similar if their intersection is at least this share of their union: 80 of 100.
SHARE, OF = 80, 100
EXAMINED = 0.35  # share of a set's shingles, those of the least hashes, that are first looked up in all sets
BLOCK_SETS, BLOCK_SHINGLES = 1000, 1 << 19
FILTER_BITS = 1 << 24


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text numbers and hashes, in that order."""
    words = Words(data, offsets, SPACED)
    hashes = words.hashes()
    full, short = runs(words, hashes, length), short_runs(words, hashes, length)
    text, shingles = words.text[np.concatenate([full[0], short[0]])], np.concatenate([full[1], short[1]])
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    return text[new], shingles[new]


def set_numbers(text: np.ndarray, shingles: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set, and a hash that equal sets share."""
    sizes = np.bincount(text, minlength=texts)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


class PrefixTree:
    """Sets of whole numbers in ascending order, those that begin alike on one branch.

    A node is a run ``low`` to ``high`` of the sorted sets with the numbers
    from ``start`` to ``stop`` in common.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        self.children: dict[tuple[int, int, int], list] = {}

    def node(self, low: int, high: int, start: int) -> tuple:
        first, last = self.sets[low], self.sets[high - 1]
        size = min(len(first), len(last))
        differ = np.flatnonzero(first[start:size] != last[start:size])
        stop = start + int(differ[0]) if len(differ) else size
        return low, high, start, stop, int(self.sizes[low:high].min()), int(self.sizes[low:high].max())

    def below(self, node: tuple) -> list[tuple]:
        """The node's branches; a set that ends here is a branch of its own."""
        low, high, _, stop, *_ = node
        if (low, high, stop) not in self.children:
            cuts, begin = [], low
            heads = [int(s[stop]) if len(s) > stop else -1 for s in self.sets[low:high]]
            for k in range(1, high - low + 1):
                if k == high - low or heads[k] != heads[k - 1] or heads[k] < 0:
                    cuts.append(self.node(begin, low + k, stop))
                    begin = low + k
            self.children[low, high, stop] = cuts
        return self.children[low, high, stop]


def link(sets: list[np.ndarray], known: np.ndarray, probes: np.ndarray) -> list[tuple[int, int]]:
    """Links between similar sets that join all which are connected.

    ``known`` numbers the components so far; only the sets at ``probes``
    look for others.  Links inside a component are not looked for.
    """
    values, where = np.unique(np.concatenate(sets), return_inverse=True)
    # In the tree the most common shingles come first, so that similar sets begin alike.
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(-np.bincount(where), kind="stable")] = np.arange(len(values))
    bounds = np.cumsum([0, *map(len, sets)])
    tree = PrefixTree([np.sort(rank[where[a:b]]) for a, b in zip(bounds, bounds[1:])])
    component, asks = known[tree.order].copy(), np.isin(tree.order, probes)
    marked, links = np.zeros(len(values), bool), []
    waiting = np.concatenate([[0], np.cumsum(~asks)]).tolist()  # sets before each that don't look for others themselves
    root = tree.node(0, len(sets), 0)
    for own in np.flatnonzero(asks):
        mine, size = tree.sets[own], int(tree.sizes[own])
        marked[mine] = True
        walk = [(root, 0)]
        while walk:
            node, shared = walk.pop()
            low, high, start, stop, least, most = node
            if high <= own and waiting[low] == waiting[high]:  # all of them have looked at this set already
                continue
            if component[low] == component[own] and (high - low == 1 or (component[low:high] == component[own]).all()):
                continue
            if stop > start:
                edge = tree.sets[low][start:stop]
                shared += int(np.count_nonzero(marked[edge]))
                rest = size - int(mine.searchsorted(edge[-1], "right"))
            else:
                rest = size - shared
            # All that may still be shared is not enough, even with the smallest set below.
            if (OF + SHARE) * (shared + min(rest, most - stop)) < SHARE * (size + least):
                continue
            if high - low == 1:
                links.append((tree.order[own], tree.order[low]))
                component[component == component[low]] = component[own]
            else:
                walk += [(child, shared) for child in tree.below(node)]
        marked[mine] = False
    return links


def similar_sets(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """Component of each document of ``docs`` (doc_id, text) by links between similar shingle sets.

    Words are runs without ASCII white space, A-Z taken as a-z.  A text of
    fewer words than ``length`` has one shingle; one that is null or has no
    words has none and no links.  Returns per row: doc_id, text_hash,
    n_shingles, component_id (the least doc_id that links lead to).
    Documents with equal sets are linked, and count as one set from then on.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def number(batches):
        for batch in batches:
            for row, end, data, offsets in slices(batch.column("text")):
                sizes, sets = set_numbers(*shingle_sets(data, offsets, length), end - row)
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_hash"), pa.array(sizes), pa.array(sets)],
                                                 ["doc_id", "text_hash", "n_shingles", "set"])

    def examined(batches):
        for batch in batches:
            for row, end, data, offsets in slices(batch.column("text")):
                text, shingles = shingle_sets(data, offsets, length)
                sizes, sets = set_numbers(text, shingles, end - row)
                place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                keep = place <= EXAMINED * sizes[text]
                yield pa.RecordBatch.from_arrays([pa.array(shingles[keep].view(np.int64)), pa.array(sets[text[keep]])], ["shingle", "set"])

    rows = settled(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        number, f"doc_id {kind}, text_hash bigint, n_shingles bigint, set bigint"))
    single = docs.select("text").mapInArrow(examined, "shingle bigint, set bigint").groupBy("shingle").agg(
        F.min("set").alias("set"), F.max("set").alias("other")).where("set = other")
    # A similar set may hold a shared shingle just past those it looks up, so one more than spare can seem to be a set's own.
    own = single.groupBy("set").agg(F.count("*").alias("own"))
    left = settled(rows.where("n_shingles > 0").groupBy("set").agg(F.first("n_shingles").alias("size")).join(own, "set", "left").where(
        F.coalesce("own", F.lit(0)) <= spare(F.col("size")) + 1).select("set"))
    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(membership_bits(left.select(F.col("set").alias("hash")), FILTER_BITS)))

    def whole_sets(batches):
        table = np.unpackbits(wanted.value)
        for batch in batches:
            for row, end, data, offsets in slices(batch.column("text")):
                text, shingles = shingle_sets(data, offsets, length)
                sizes, sets = set_numbers(text, shingles, end - row)
                _, first = np.unique(sets, return_index=True)
                first = first[(table[sets[first] & (FILTER_BITS - 1)] > 0) & (sizes[first] > 0)]
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sets[first]), pa.array([shingles[ends[i] - sizes[i]:ends[i]].tobytes() for i in first], pa.binary())], ["set", "shingles"])

    contents = settled(docs.select("text").mapInArrow(whole_sets, "set bigint, shingles binary").join(
        left, "set", "left_semi").groupBy("set").agg(F.first("shingles").alias("shingles")))
    return labelled(rows, components(group_links(settled(meeting(contents)), contents)))


def spare(size):
    """How many of its shingles a set of this size can lack in a similar one."""
    return F.floor(size * (OF - SHARE) / OF)


def meeting(contents: DataFrame) -> DataFrame:
    """Groups in which all pairs of similar sets meet: centre, set.

    Shingles are ordered by the number of sets that have them, then by
    hash.  Similar sets share one of the first ``spare + 1`` of each.
    """
    def unpack(batches):
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                sets = [np.frombuffer(s, np.int64) for s in part.column("shingles").to_pylist()]
                sizes = np.array([len(s) for s in sets])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(sets)), pa.array(np.repeat(part.column("set").to_numpy(), sizes)), pa.array(np.repeat(sizes, sizes), pa.int32())],
                    ["shingle", "set", "size"])

    rows = contents.mapInArrow(unpack, "shingle bigint, set bigint, size int")
    common = rows.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    by_set = Window.partitionBy("set")
    first = rows.join(common, "shingle").withColumn("own", F.col("size") - F.count("*").over(by_set)).withColumn(
        "place", F.row_number().over(by_set.orderBy("sets", "shingle"))).where(F.col("own") + F.col("place") <= spare(F.col("size")) + 1)
    # Two sets meet in a step of size only if their sizes allow them to be similar.
    step = F.floor(F.log("size") / F.log(F.lit(OF / SHARE + 1e-6))).cast("int")
    stepped = first.select("shingle", "set", F.explode(F.array(step, step + 1)).alias("step"))
    shared = stepped.groupBy("shingle", "step").agg(F.min("set").alias("centre"), F.max("set").alias("other")).where("centre != other").drop("other")
    return stepped.join(shared, ["shingle", "step"]).select("centre", "set").distinct()


def group_links(members: DataFrame, contents: DataFrame) -> DataFrame:
    """Links (a, b) between the sets of each centre's group.

    A large group is cut into blocks, each with its centre.  Sets that this
    leaves outside the group's largest component then meet the sets of all
    blocks, in blocks of their own, so that no link is missed.
    """
    sized = members.join(contents.select("set", F.expr("length(shingles) div 8").alias("n")), "set")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int")
    groups = settled(sized.groupBy("centre").agg(blocks.alias("blocks"), F.count("*").alias("size")))
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    dealt = settled(members.join(groups, "centre").withColumn("block", block))

    def search(table: pa.Table) -> pa.Table:
        sets = table.column("set").to_numpy()
        found = link([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()],
                     np.unique(table.column("component").to_numpy(), return_inverse=True)[1], np.flatnonzero(table.column("probe").to_numpy()))
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": sets[ends[:, 0]], "b": sets[ends[:, 1]]})

    everywhere = F.when(F.col("set") == F.col("centre"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    near = dealt.select("centre", "set", F.explode(everywhere).alias("block"), F.col("set").alias("component"), F.lit(True).alias("probe"))
    links = settled(near.join(contents, "set").groupBy("centre", "block").applyInArrow(search, "a bigint, b bigint"))

    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return links
    placed = large.join(components(links).withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("root", "set")).drop("root")
    main = placed.groupBy("centre", "component").count().groupBy("centre").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    placed = settled(placed.join(main, "centre"))
    outside = placed.where("component != main")
    if outside.isEmpty():
        return links
    cuts = outside.groupBy("centre").agg(F.ceil(F.count("*") * F.first("blocks") / F.first("size")).cast("int").alias("cuts"))
    probes = outside.join(cuts, "centre").select(
        "centre", "set", "component", F.lit(True).alias("probe"), F.pmod(F.xxhash64("set", F.lit(1)), F.col("cuts")).cast("int").alias("cut"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    others = placed.join(cuts, "centre").select(
        "centre", "set", "component", F.lit(False).alias("probe"), F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("cut"), "block")
    crossing = probes.unionByName(others).join(contents, "set").groupBy("centre", "cut", "block").applyInArrow(search, "a bigint, b bigint")
    return settled(links.unionByName(crossing))


def labelled(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """``rows`` with the least doc_id of their component."""
    ids = rows.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("least")).join(
        roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    least = ids.groupBy("root").agg(F.min("least").alias("component_id"))
    named = ids.join(least, "root").select("set", "component_id", F.lit(True).alias("linked"))
    joined = rows.join(named, "set", "left")
    return joined.select("doc_id", "text_hash", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("linked"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similarity_report(spark, base_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return similar_sets(spark.read.parquet(f"{base_dir}/documents.parquet")).select("doc_id", "n_shingles", "component_id")
