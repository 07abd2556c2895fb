"""Made-up texts for tests: few words, so that runs repeat, and odd rows."""

import random

WORDS = ["ab", "Cd", "é", "x1", "the", "of", "LONG" * 9, "q"]


def text(rng: random.Random, most: int = 60) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", "\n", ", ", " ", "--"]) for _ in range(rng.randrange(most)))


def texts(seed: int, count: int, most: int = 60) -> list:
    rng = random.Random(seed)
    out = [text(rng, most) for _ in range(count)]
    for i in range(0, count, 4):  # documents that quote others
        out[i] += out[(i * 7 + 3) % count]
    return [*out, None, "", " ", "!?", "ab", out[0], out[0], "ab " * 3000]
