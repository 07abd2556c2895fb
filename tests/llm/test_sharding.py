from collections import Counter, defaultdict
from zlib import crc32

import pytest

from cartwheel.llm.sharding import shard
from tests.llm.texts import texts


def test_even_counts_and_links_together(spark):
    rows = list(enumerate(texts(8, 300))) + [(1000 + i, f"pair {i // 2}") for i in range(200)] + [(2000 + i, "many copies") for i in range(250)]
    out = shard(spark.createDataFrame([*rows, rows[0], (None, None)], "doc_id long, text string")).collect()
    assert len(out) == len(rows) + 2
    text, slots, spread = dict(rows) | {None: None}, defaultdict(list), defaultdict(set)
    for r in out:
        data = (text[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, crc32(data))
        slots[r.shard].append(r.slot)
        spread[text[r.doc_id]].add(r.shard)
    counts = [len(v) for v in slots.values()]
    assert len(counts) == 16 and max(counts) - min(counts) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert len(spread["many copies"]) <= 8
    copies = Counter(t for t in text.values() if t)
    apart = sum(len(spread[t]) > 1 for t, n in copies.items() if n == 2)
    assert apart <= 0.05 * sum(n == 2 for n in copies.values())


@pytest.mark.parametrize("copies, most_apart", [([2] * 800, 0), ([2, 3, 5, 7] * 100 + [400], 15)])
def test_links_meet_in_full_shards(spark, copies, most_apart):
    names = [f"text {i}" for i, n in enumerate(copies) for _ in range(n)]
    names = sorted(names, key=lambda t: crc32(t.encode()))
    out = shard(spark.createDataFrame(list(enumerate(names)), "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in out) == list(range(len(names)))
    counts, spread = Counter(r.shard for r in out), defaultdict(set)
    for r in out:
        spread[names[r.doc_id]].add(r.shard)
    assert len(counts) == 16 and max(counts.values()) - min(counts.values()) <= 1
    assert sum(len(s) > 1 for s in spread.values()) <= most_apart


def test_few_rows(spark):
    assert shard(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    out = shard(spark.createDataFrame([(1, "a"), (2, "a"), (3, "a")], "doc_id long, text string")).collect()
    assert sorted(r.slot for r in out) == [0, 0, 0]
