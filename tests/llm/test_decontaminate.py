import re

import pytest

from cartwheel.llm.decontaminate import contamination
from tests.llm.texts import texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, span):
    out = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            needle = words(passage)
            size = min(span, len(needle))
            windows = {tuple(needle[i:i + size]) for i in range(len(needle) - size + 1)} if needle else set()
            for i in range(len(own)):
                if size and tuple(own[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
        out.append((doc, len(own), len(hit), sorted(found)))
    return sorted(out, key=str)


@pytest.mark.parametrize("least", [0, 10])
def test_matches_a_plain_search(spark, least):
    items = [(i, t) for i, t in enumerate(texts(5, 12, 25)[:12]) if len(words(t)) >= least] + [(77, None)]
    docs = [(i % 50, t) for i, t in enumerate(texts(6, 60, 70))]
    docs += [(100, "zz " + items[0][1] + " zz"), (None, items[0][1])]
    found = contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect()], key=str) == expected(docs, items, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    assert contamination(none, items).count() == 0
    assert contamination(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), items).first().n_hit == 0
