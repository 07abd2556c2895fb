import re
from collections import defaultdict

import pytest

from cartwheel.llm.mixing import mix
from tests.llm.texts import texts

SOURCES = ["b", "a", "B", "", None, "é"]


def plain_targets(sizes):
    """Share by weight, stop at three times the size, share what is left again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while left > 1e-6 and free:
        total, share = sum(weight[s] for s in free), left
        left = 0
        for s in list(free):
            target[s] += share * weight[s] / total
            if target[s] >= 3 * sizes[s]:
                left += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                free.discard(s)
    return target


def test_targets_and_copies(spark):
    rows = [(i, SOURCES[i % 6] if i % 5 else "a", t) for i, t in enumerate(texts(3, 900))]
    frame = spark.createDataFrame([*rows, rows[7], rows[7], (None, "tiny", "one two")], "doc_id long, source string, text string")
    out, sizes, taken = mix(frame).collect(), defaultdict(int), defaultdict(int)
    assert len(out) == len(rows) + 3
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, _, t in rows}
    for r in out:
        assert r.doc_id is None or r.size == words[r.doc_id]
        assert 0 <= r.copies <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
    expected, largest = plain_targets(sizes), max(r.size for r in out)
    for r in out:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
        assert abs(taken[r.source] - r.target) <= 2 * largest
    assert sorted(out, key=str) == sorted(mix(frame.repartition(5)).collect(), key=str)


def test_empty_and_wordless(spark):
    assert mix(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
    out = mix(spark.createDataFrame([(1, "a", None), (2, None, " ")], "doc_id long, source string, text string")).collect()
    assert [(r.target, r.copies) for r in out] == [(0, 0), (0, 0)]
