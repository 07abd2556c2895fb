import itertools
import random

import numpy as np
import pytest

from cartwheel.llm.language import best_paths, identify, language_report, learn


def test_paths_are_the_best_of_all():
    rng = np.random.default_rng(3)
    counts = np.array([3, 0, 6, 1, 5])
    scores = rng.normal(0, 3, (counts.sum(), 3)).astype(np.float32)
    path, at = best_paths(scores, counts, 2.0), 0
    for n in counts:
        own = scores[at:at + n]
        value = lambda p: sum(own[i, k] for i, k in enumerate(p)) - 2.0 * sum(a != b for a, b in zip(p, p[1:]))
        assert value(path[at:at + n]) == pytest.approx(max(map(value, itertools.product(range(3), repeat=int(n)))), abs=1e-4)
        at += n


def test_mixed_text_and_odd_rows(spark):
    rng = random.Random(1)  # made-up languages: syllables of their own, one in Cyrillic
    word = {"aa": lambda: "".join(rng.choices(["ka", "lo", "mi"], k=3)), "bb": lambda: "".join(rng.choices(["str", "che", "und"], k=3)),
            "ru": lambda: "".join(rng.choices(["да", "не", "то"], k=3))}
    said = lambda lang, n: " ".join(word[lang]() for _ in range(n))
    model = learn(spark.createDataFrame([(said(lang, 30), lang) for lang in word for _ in range(20)] + [(None, "aa"), ("x", None)], "text string, lang string"))
    first = said("aa", 20) + ". "
    rows = [(1, first + said("bb", 30)), (2, said("ru", 5)), (3, None), (4, "12 !? …😀"), (5, ""), (6, said("aa", 5000)), (None, said("bb", 3))]
    out = {r.doc_id: r for r in identify(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert {k: r.lang_pred for k, r in out.items()} == {1: "bb", 2: "ru", 3: "und", 4: "und", 5: "und", 6: "aa", None: "bb"}
    assert [tuple(s) for s in out[1].spans] == [(0, "aa"), (len(first), "bb")] and out[1].score == pytest.approx(0.6)
    assert out[3].score == 0 and out[3].spans == []


def test_held_out_accuracy(spark, sf001):
    docs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    out = [r for r in language_report(spark, sf001).collect() if r.held_out]
    assert sum(docs[r.doc_id] == r.lang_pred for r in out) >= 0.97 * len(out) > 100


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert identify(none, learn(none)).count() == 0
    assert identify(spark.createDataFrame([(1, "a")], "doc_id long, text string"), learn(none)).first().lang_pred == "und"
