import random

import tiktoken

from cartwheel.llm.tokens import PATTERN, CountedText, count_tokens
from tests.llm.texts import texts

# A made-up vocabulary: single bytes and some pairs.
RANKS = {bytes([i]): i for i in range(256)} | {pair: 256 + i for i, pair in enumerate([b" t", b"he", b" the", b"ab", b"  ", b" o", b"NG"])}


def test_counts_follow_edits(spark):
    rng, rows = random.Random(2), []
    for i, text in enumerate(texts(12, 150, 900)):
        size, edits = len(text or ""), []
        cuts = sorted(rng.choices(range(size + 1), k=6))
        for start, stop in zip(cuts[::2], cuts[1::2]):
            edits.append((start, stop if rng.random() < 0.5 else start, rng.choice(["", " ", "x", "  the ", "\n"])))
        rows.append((i, text, rng.choice([edits, edits, edits[:1], None])))
    out = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:long,stop:long,new:string>>"), RANKS).collect()
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})
    for (_, text, edits), r in zip(rows, sorted(out)):
        text = text or ""
        assert r.n_tokens == len(plain.encode_ordinary(text))
        for start, stop, new in reversed(edits or []):
            text = text[:start] + new + text[stop:]
        assert (r.edited_text, r.edited_tokens) == (text, len(plain.encode_ordinary(text)))


def test_an_edit_encodes_little():
    tree = CountedText("word and " * 20_000, len)
    tree.replace(50_000, 50_003, "new")
    assert tree.encoded < 2000 and tree.tokens == 180_000
