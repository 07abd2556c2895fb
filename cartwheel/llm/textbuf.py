"""Texts of an Arrow column as flat UTF-8 buffers: words, word hashes and shingles in numpy.

Work runs over slices of a few megabytes, so that the intermediate arrays
of a task stay small however many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
HASH_BYTES = 1 << 20
PRIME = 0x9E3779B97F4A7C15
STEP = 0xD6E8FEB86659FD93

# Bytes that belong to words: all but ASCII white space.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
# Bytes that belong to words: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``limit`` bytes: first row, end row, their bytes, and each text's offsets in them. Null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base², ... modulo 2⁶⁴."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Words:
    """The words of a slice: where each starts and ends, its text's number, and how many each text has."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, member: np.ndarray):
        inside = member[data]
        before, after = np.empty_like(inside), np.empty_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        bounds = offsets[:-1][np.diff(offsets) > 0]
        before[bounds] = False
        after[bounds - 1] = False  # also clears the last byte of the slice
        self.data = data
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, A-Z taken as a-z."""
        out = np.empty(len(self.starts), np.uint64)
        letters = mix(LOWER.astype(np.uint64) + np.uint64(1))
        up = down = np.empty(0, np.uint64)
        word = 0
        while word < len(out):
            low = self.starts[word]
            end = max(word + 1, int(np.searchsorted(self.ends, low + HASH_BYTES, "right")))
            size = int(self.ends[end - 1] - low)
            if size > len(up):
                up, down = powers(PRIME, size), powers(pow(PRIME, -1, 1 << 64), size)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(letters[self.data[low:low + size]] * up[:size], out=sums[1:])
            starts = self.starts[word:end] - low
            out[word:end] = mix((sums[self.ends[word:end] - low] - sums[starts]) * down[starts])
            word = end
        return out


def runs(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``length`` consecutive words of one text: the number of its first word, and its hash."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    sums = np.full(count, length, np.uint64)
    for k in range(length):
        sums = sums * np.uint64(STEP) + hashes[k:k + count]
    at = np.flatnonzero(words.text[:count] == words.text[length - 1:])
    return at, mix(sums[at])


def short_runs(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts with some words, but fewer than ``length``: the text's first word, and the hash of all its words as one run."""
    texts = np.flatnonzero((words.counts > 0) & (words.counts < length))
    sizes, firsts = words.counts[texts], words.first[texts]
    sums = sizes.astype(np.uint64)
    for k in range(int(sizes.max(initial=0))):
        more = sizes > k
        sums[more] = sums[more] * np.uint64(STEP) + hashes[firsts[more] + k]
    return firsts, mix(sums)
