"""Plain-Python statements of a few jobs, used as brute-force checks on small inputs."""

from __future__ import annotations

import re
import unicodedata

HAN = re.compile(r"[㐀-䶿一-鿿豈-﫿\U00020000-\U0002ffff]")


def is_han(ch: str) -> bool:
    return bool(HAN.fullmatch(ch))


def tokenize(text: str, words: set[str]) -> list[str]:
    """Greedy longest-match tokenisation of one text, as the job defines it."""
    t = unicodedata.normalize("NFKC", text).lower()
    longest = max((len(w) for w in words), default=1)
    out, i = [], 0
    while i < len(t):
        ch = t[i]
        if ch.isascii() and ch.isalnum():
            j = i
            while j < len(t) and t[j].isascii() and t[j].isalnum():
                j += 1
            out.append(t[i:j])
            i = j
        elif is_han(ch):
            j = i
            while j < len(t) and is_han(t[j]):
                j += 1
            run, p = t[i:j], 0
            while p < len(run):
                size = 1
                for n in range(min(longest, len(run) - p), 1, -1):
                    if run[p:p + n] in words:
                        size = n
                        break
                out.append(run[p:p + size])
                p += size
            i = j
        else:
            i += 1
    return out


def upsert_replay(changes):
    """Replay (seq, op, key, after) in seq order with upsert rules; returns {key: (cells, last_seq)}."""
    state, last = {}, {}
    for seq, op, key, after in sorted(changes):
        last[key] = seq
        if op == "d":
            state.pop(key, None)
            continue
        row = state.setdefault(key, {})
        for c, v in (after or {}).items():
            if v is not None and v != "":
                row[c] = v
    return {k: (v, last[k]) for k, v in state.items()}
