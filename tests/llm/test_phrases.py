import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartwheel.llm.phrases import collocations

ORDER = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def brute_force(rows, min_count, limit):
    """All phrases counted one by one in plain Python."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], a)
        best = []
        for p, a in candidates.items():
            if 100 * inside[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:limit], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


# A small budget makes prefixes of frequent words longer, down to whole suffixes.
@pytest.mark.parametrize("budget", [1 << 18, 40])
def test_equals_brute_force(spark, budget):
    rng = random.Random(budget)
    vocabulary = ["the", "The", "of", "é", "É", "x" * 40, "in", "fact", "new", "york", "city", "😀", *(f"w{i}" for i in range(60))]
    weights = [12, 5, 9, 4, 2, 2, 6, 5, 4, 4, 3, 2, *[1] * 60]
    rows = []
    for i in range(300):
        text = "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n"]) for w in rng.choices(vocabulary, weights, k=rng.randrange(120)))
        rows.append((text + rng.choice(["", " New York City"]) * rng.randrange(4), rng.choice(["en", "fr", None, "und"])))
    rows += [(None, "en"), ("", "xx"), (". , !", "yy"), ("one", "zz"), ("ha " * 5000, "en"), *[("same words here again", "fr")] * 50]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("n", F.lit("clash")).withColumn("id", F.lit("clash"))
    found = collocations(docs.repartition(7), min_count=8, limit=60, budget=budget).select(*ORDER).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 8, 60)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
