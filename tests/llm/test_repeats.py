import random
from collections import Counter

import pytest

from cartwheel.llm.repeats import without_repeats
from tests.llm.texts import texts


def expected(docs, length):
    data = [(d, (t or "").encode()) for d, t in docs]
    seen = Counter(t[i:i + length] for _, t in data for i in range(len(t) - length + 1))
    out = []
    for doc, text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = len(bytes(gone).replace(b"\0", b" ").split())
        out.append((doc, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [20, 200])
def test_matches_all_windows(spark, length):
    rng = random.Random(length)
    docs = list(enumerate(texts(31, 60, 120)[:-1])) + [(200, "ab" * 300), (None, "ba" * 99), (None, None)]
    passage = "".join(rng.choices("abcdefgh é", k=450))
    for i in range(40):
        a, b = sorted(rng.choices(range(450), k=2))
        docs.append((300 + i // 2, "".join(rng.choices("xyz", k=rng.randrange(300))) + passage[a:b] + "".join(rng.choices("xyz", k=50))))
    out = without_repeats(spark.createDataFrame(docs, "doc_id long, text string"), length).collect()
    assert sorted([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out], key=str) == expected(docs, length)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_frequent_passages_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr("cartwheel.llm.repeats.FREQUENT", 3)
    rng = random.Random(5)
    passage = "".join(rng.choices("abcdefgh", k=90))
    docs = [(i, f"{rng.random()}" * 2 + passage[rng.randrange(40):] + f"{rng.random()}") for i in range(30)]
    long = "".join(rng.choices("abcdefghijklmnop", k=(1 << 20) + 500))
    docs += [(30, long), (31, long[(1 << 20) - 60:][:100] + "-" + long[50:90])]
    out = without_repeats(spark.createDataFrame(docs, "doc_id long, text string"), 30).collect()
    assert sorted([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out], key=str) == expected(docs, 30)
