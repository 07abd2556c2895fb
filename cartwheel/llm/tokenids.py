"""Corpora as token ids of fixed width.

Ids take the fewest bits that hold the vocabulary.  A corpus is a Parquet
dataset of blocks, each with the ids of whole documents, its place in the
order of all ids, and where each document ends.  Because all ids have one
width, numpy unpacks a block at once, and any range of ids can be read from
the blocks that hold it.
"""

from __future__ import annotations

import json
import os
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm.storage import shared_folder
from cartwheel.llm.textbuf import slices

BLOCK_IDS = 1 << 16
SLICE_BYTES = 16 << 20
JOINED_BYTES = 1 << 16

# Bytes that surely begin something else than white space: no control signs, and no first byte of Unicode's spaces.
SOLID = np.zeros(256, bool)
SOLID[0x21:] = True
SOLID[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids in ``width`` bits each, lowest bit first."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def unpack(packed, width: int, start: int, stop: int) -> np.ndarray:
    """The ids from place ``start`` up to ``stop`` of a packed block; only their bytes are read."""
    low = start * width // 8
    data = np.frombuffer(packed, np.uint8)[low:-(-stop * width // 8)]
    bits = np.unpackbits(data, bitorder="little")[start * width - low * 8:][:(stop - start) * width]
    whole = np.zeros((stop - start, 32), np.uint8)
    whole[:, :width] = bits.reshape(-1, width)
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


class Encoder:
    """A byte-level vocabulary that encodes each different piece of many texts once.

    Pre-tokens never cross a space that something solid follows.  Pieces
    between such spaces can thus be encoded apart, or behind each other.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        cut = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True):
            raise ValueError("only byte-level vocabularies without a normaliser can be encoded in pieces")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)  # bytes of each token, which has one sign for each
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.sizes[number] = len(token)
        for number, added in self.tokenizer.get_added_tokens_decoder().items():
            self.sizes[number] = len(added.content.encode())

    def _encode(self, texts: list[str]) -> np.ndarray:
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate(found) if found else np.empty(0, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, and how many each text has."""
        space = np.flatnonzero(data == 0x20)
        cut = np.zeros(len(data) + 1, bool)
        cut[space[SOLID[data[np.minimum(space + 1, len(data) - 1)]]]] = True
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)).dictionary_encode()
        different, which = pieces.dictionary, pieces.indices.to_numpy()

        _, bounds, content = different.buffers()
        bounds = np.frombuffer(bounds, np.int64)[:len(different) + 1]
        content = np.append(np.frombuffer(content, np.uint8)[:bounds[-1]] if content else np.empty(0, np.uint8), np.uint8(0x21))
        first, sizes = bounds[:-1], np.diff(bounds)
        joined = (content[first] == 0x20) & ((sizes == 1) | SOLID[content[np.minimum(first + 1, len(content) - 1)]])
        order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
        row, texts = different.filter(pa.array(joined)), []
        cuts = [*np.flatnonzero(np.diff(np.cumsum(sizes[joined]) // JOINED_BYTES, prepend=-1)), len(row)]
        for low, high in zip(cuts, cuts[1:]):
            texts.append("".join(row[low:high].to_pylist()))
        ids = self._encode(texts + different.filter(pa.array(~joined)).to_pylist())

        ends = np.cumsum(self.sizes[ids])
        stop = np.searchsorted(ends, np.cumsum(sizes[order])) + 1
        begin, count = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        begin[order], count[order] = np.append(0, stop[:-1])[:len(order)], np.diff(stop, prepend=0)
        counts = count[which]
        before = np.append(0, np.cumsum(counts))
        own = np.arange(before[-1]) + np.repeat(begin[which] - before[:-1], counts)
        return ids[own], np.diff(before[np.searchsorted(edges, offsets)])


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of every whole text of ``docs`` (doc_id, text) in ascending order of doc_id, ``end_id`` behind each.

    ``tokenizer`` is the file of a byte-level vocabulary, which the driver
    reads.  A null text is empty; rows of one doc_id stand in order of text,
    those without doc_id come first.  ``path`` must not exist.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    width = max(end_id, Tokenizer.from_str(shared.value).get_vocab_size() - 1, 1).bit_length()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        encoder, part, first = Encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, end, data, offsets in slices(batch.column("text"), SLICE_BYTES):
                ids, counts = encoder.encode(data, offsets)
                ended = np.full(len(ids) + len(counts), end_id, np.uint32)
                ended[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
                ends = np.cumsum(counts + 1)
                cuts = [*np.flatnonzero(np.diff((ends - counts - 1) // block_ids, prepend=-1)), len(ends)]
                for low, high in zip(cuts, cuts[1:]):
                    start, stop = int(ends[low] - counts[low] - 1), int(ends[high - 1])
                    yield pa.RecordBatch.from_arrays([
                        pa.array([part], pa.int32()), pa.array([first + start]), pa.array([stop - start]), pa.array([width], pa.int32()),
                        pa.ListArray.from_arrays(pa.array([0, high - low], pa.int32()), batch.column("doc_id").slice(row + low, high - low)),
                        pa.array([ends[low:high] - start]), pa.array([pack(ended[start:stop], width)]),
                    ], ["part", "first", "n_ids", "width", "doc_ids", "ends", "packed"])
                first += len(ended)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, f"part int, first bigint, n_ids bigint, width int, doc_ids array<{kind}>, ends array<bigint>, packed binary").write.option(
        "compression", "none").parquet(path)


def _part_starts(blocks: DataFrame) -> DataFrame:
    """How many ids come before each part; there are as many parts as tasks wrote."""
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return blocks.groupBy("part").agg(F.sum("n_ids").alias("ids")).select("part", F.coalesce(before, F.lit(0)).alias("base"))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a written corpus: doc_id, start (ids before it), n_tokens, ids (little-endian unsigned 32-bit integers)."""
    blocks = spark.read.parquet(path)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches):
        for batch in batches:
            for k in range(len(batch)):
                part, first, size, width = (batch.column(c)[k].as_py() for c in ("part", "first", "n_ids", "width"))
                ends = batch.column("ends")[k].values.to_numpy()
                begins = np.append(0, ends[:-1])
                for low in range(0, len(ends), 10_000):
                    some = slice(low, low + 10_000)
                    start, stop = int(begins[some][0]), int(ends[some][-1])
                    ids = unpack(batch.column("packed")[k].as_buffer(), width, start, stop)
                    bounds = np.append(begins[some], stop) - start
                    yield pa.RecordBatch.from_arrays([
                        batch.column("doc_ids")[k].values[some], pa.array(np.full(len(bounds) - 1, part), pa.int32()), pa.array(first + begins[some]),
                        pa.array((ends - begins)[some]),
                        pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids)]).cast(pa.binary()),
                    ], ["doc_id", "part", "at", "n_tokens", "ids"])

    found = blocks.mapInArrow(run, f"doc_id {kind}, part int, at bigint, n_tokens bigint, ids binary")
    return found.join(F.broadcast(_part_starts(blocks)), "part").select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids")


def ids_between(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """The ids from place ``start`` up to ``stop`` of a written corpus, read from the blocks that hold them."""
    blocks = spark.read.parquet(path)
    place = F.col("base") + F.col("first")
    held = blocks.join(_part_starts(blocks), "part").where((place < stop) & (place + F.col("n_ids") > start)).select(
        place.alias("place"), "n_ids", "width", "packed").orderBy("place").collect()
    found = [unpack(b.packed, b.width, max(start - b.place, 0), min(stop - b.place, b.n_ids)) for b in held]
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def token_id_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, number and checksum of each document's ids, read back from a newly written corpus.

    The vocabulary is byte_bpe_50k.json in the folder of TOKENIZER_DIR; id 2 ends each document.
    """
    path = f"{shared_folder(spark)}/token-ids-{uuid.uuid4().hex}"
    write_ids(spark.read.parquet(f"{base_dir}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    return read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
