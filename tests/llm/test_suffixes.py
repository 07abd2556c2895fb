import random

import numpy as np
import pytest

from cartwheel.llm.suffixes import suffix_array


@pytest.mark.parametrize("letters", [1, 2, 3, 200])
def test_orders_all_suffixes(letters):
    rng = random.Random(letters)
    for size in [*range(12)] * 20 + [300, 1000]:
        text = [rng.randrange(letters) for _ in range(size)]
        text += text[:size // 2] * rng.randrange(3)
        assert suffix_array(np.array(text, int)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
