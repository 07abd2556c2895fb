"""Suffix arrays in linear time, by grouping suffixes on their Lyndon prefixes.

The longest Lyndon prefix of a suffix reaches to the next smaller suffix.
Suffixes begin in groups by their first symbol.  Taking the groups in
descending order, each one lengthens the prefixes of the suffixes that come
right before its members, and so splits their groups.  Once every group is
final, one ascending pass puts the members of each in order.  Nothing is
renamed and no smaller text is sorted on the way.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` (whole numbers from 0) in ascending order; a suffix comes before its extensions."""
    symbols = np.append(np.asarray(text, np.int64) + 1, 0)  # the end is the least symbol
    count = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    ranked = symbols[by_symbol]
    order, place = by_symbol.tolist(), np.empty(count, np.int64)
    place[by_symbol] = np.arange(count)
    place = place.tolist()
    starts = np.searchsorted(ranked, symbols)
    group = starts.tolist()  # of a suffix: the first place of its group
    size = np.bincount(starts, minlength=count).tolist()  # of a group, by its first place
    smaller = [-1] * count  # the nearest suffix before it that is smaller

    def raise_members(members: list[int]) -> None:
        """Split ``members`` of one group off as a group right above the rest of it."""
        old = group[members[0]]
        rest = size[old] - len(members)
        if not rest:
            return
        size[old], at = rest, old + rest
        size[at] = len(members)
        for offset, member in enumerate(members):
            # Members change places with those that hold the upper end.
            here, there = place[member], at + offset
            other = order[there]
            order[here], order[there] = other, member
            place[other], place[member] = here, there
            group[member] = at

    end = count
    while end > 0:
        start = group[order[end - 1]]
        if end - start == 1:
            before = order[start] - 1
            while before >= 0 and group[before] >= start:
                before = smaller[before]
            smaller[order[start]] = before
            if before >= 0 and size[group[before]] > 1:
                raise_members([before])
        else:
            followers = []
            for suffix in sorted(order[start:end]):
                before = suffix - 1
                while before >= 0 and group[before] >= start:
                    before = smaller[before]
                smaller[suffix] = before
                if before >= 0:
                    followers.append(before)
            different = set(followers)
            if len(different) == len(followers) and len({group[before] for before in followers}) == 1:
                raise_members(followers)
            else:
                # The more repeats of this group's prefix follow, the greater the suffix.
                split = defaultdict(list)
                for before, repeats in Counter(followers).items():
                    split[-repeats, group[before]].append(before)
                for _, members in sorted(split.items()):
                    raise_members(members)
        end = start

    out, free, placed = [count - 1] * count, list(range(count)), [False] * count
    placed[-1] = True
    for at in range(count):
        suffix = out[at] - 1
        while suffix >= 0 and not placed[suffix]:
            first = group[suffix]
            out[free[first]] = suffix
            free[first] += 1
            placed[suffix] = True
            suffix = smaller[suffix]
    return np.array(out[1:], np.int64)
