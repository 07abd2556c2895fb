"""Keyword tokenisation against a brute-force walk, plus its laws."""

import pyarrow as pa
from cartwheel.plans import traffic
from tests import brute


def test_tokens_match_brute_force(spark, sf001):
    toks = traffic.keyword_tokenize(spark, sf001).collect()
    words = {r.word for r in traffic.segment_words(spark, sf001).collect()}
    texts = {r.topic_offset: r.item for r in traffic.search_rows(spark, sf001).collect()}
    got = {}
    for r in toks:
        got.setdefault(r.topic_offset, []).append((r.position, r.keyword))
    for off, text in texts.items():
        assert [k for _, k in sorted(got.get(off, []))] == brute.tokenize(text, words), text
