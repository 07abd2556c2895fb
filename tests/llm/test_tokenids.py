import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm.tokenids import ids_between, pack, read_ids, token_id_report, unpack, write_ids

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up parts of texts: white space of all kinds, contractions, digits and control strings.
PARTS = ["a", " ", "  ", "\n", " ", "　", "é", "b's", "'s", "12", " x", "\t", "<|endoftext|>", "😀", "...", "\x1c", "\x85", "ß ", "the ", "-"]


def plain_ids(texts):
    """Each text encoded alone by the library, with the end id."""
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return [e.ids + [2] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packing(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001, dtype=np.uint64).astype(np.uint32)
    packed = pack(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    for start, stop in [(0, 1001), (0, 0), (3, 4), (500, 1001), (7, 993)]:
        assert np.array_equal(unpack(packed, width, start, stop), ids[start:stop])


def test_written_corpus(spark, scratch_dir):
    rng = random.Random(4)
    rows = [(i - 50, "".join(rng.choices(PARTS, k=rng.randrange(40)))) for i in range(400)]
    rows += [(None, "no id"), (1000, None), (1001, ""), (1002, "long text " * 60_000), (1003, "x" * 50_000), (7, "b"), (7, "a"), (7, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.lit("clash")).repartition(5)
    write_ids(docs, f"{scratch_dir}/ids", VOCABULARY, 2, block_ids=1000)
    in_order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    found = sorted(read_ids(spark, f"{scratch_dir}/ids").collect(), key=lambda r: r.start)
    expected = plain_ids([text for _, text in in_order])
    assert [r.doc_id for r in found] == [doc for doc, _ in in_order]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == expected
    flat = [i for ids in expected for i in ids]
    assert [r.start for r in found] == np.cumsum([0] + [len(ids) for ids in expected])[:-1].tolist()
    for start, stop in [(0, 5), (990, 2010), (len(flat) - 3, len(flat)), (5, 5)]:
        assert ids_between(spark, f"{scratch_dir}/ids", start, stop).tolist() == flat[start:stop]


def test_empty_table(spark, scratch_dir):
    write_ids(spark.createDataFrame([], "doc_id long, text string"), f"{scratch_dir}/ids", VOCABULARY, 2)
    assert read_ids(spark, f"{scratch_dir}/ids").count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_report(spark, tables):
    base = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").orderBy("doc_id", "text").collect()
    start = 0
    for row, doc, ids in zip(token_id_report(spark, base).orderBy("start").collect(), docs, plain_ids([d.text for d in docs]), strict=True):
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
