import random
import re

import pytest

from cartwheel.llm import similarity
from cartwheel.llm.similarity import similar_sets
from tests.llm.texts import texts


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(docs):
    sets = [shingles(t) for _, t in docs]
    label = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {k: min((d for (d, _), x in zip(docs, label) if x == k and d is not None), default=None) for k in label}
    return sorted(((d, len(s), least[k] if s else d) for (d, _), s, k in zip(docs, sets, label)), key=str)


def edited(rng, text, rate):
    return " ".join("new" if rng.random() < rate else w for w in text.split(" "))


@pytest.mark.parametrize("block", [1000, 7])
def test_components_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similarity, "BLOCK_SETS", block)  # 7: groups meet in many blocks
    rng = random.Random(block)
    docs = texts(21, 80, 40)
    base = [" ".join(f"w{rng.randrange(500)}" for _ in range(n)) for n in (60, 150, 300)]
    common = " ".join(f"c{i}" for i in range(30))
    docs += [edited(rng, t, rate) for t in base for rate in (0.005, 0.02, 0.03, 0.04) for _ in range(12)]
    docs += [f"{i} {common} {' '.join(f'w{rng.randrange(500)}' for _ in range(12))}" for i in range(40)]
    rows = [(rng.randrange(10_000), t) for t in docs] + [(None, docs[0]), (None, "only here")]
    out = similar_sets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted([(r.doc_id, r.n_shingles, r.component_id) for r in out], key=str) == expected(rows)


def test_short_texts_with_words_added(spark):
    rng = random.Random(5)
    docs = []
    for words, added in [(8, 1), (13, 2)] * 80:
        text = [f"w{rng.randrange(10_000)}" for _ in range(words + added)]
        docs += [" ".join(text[:words]), " ".join(text)]
    rows = list(enumerate(docs))
    out = similar_sets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted([(r.doc_id, r.n_shingles, r.component_id) for r in out], key=str) == expected(rows)
    assert all(r.component_id == r.doc_id // 2 * 2 for r in out)


def test_empty_table(spark):
    assert similar_sets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
