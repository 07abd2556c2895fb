"""Document fingerprints: 128-bit SimHash, and block tables that find all fingerprints within a Hamming radius."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.textbuf import SPACED, Words, mix, runs, short_runs, slices

BITS = 128
TERM_WORDS = 2
TERMS_AT_ONCE = 1 << 15
FINGERPRINT = "struct<high:bigint,low:bigint>"


def simhash(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of two 64-bit halves for each text.

    Terms are pairs of neighbouring words, or the only word.  Each votes
    with its length in letters for the bits of its hash and against the
    others; a bit is set where the votes for it prevail.
    """
    words = Words(data, offsets, SPACED)
    hashes = words.hashes()
    pairs, alone = runs(words, hashes, TERM_WORDS), short_runs(words, hashes, TERM_WORDS)
    first = np.concatenate([pairs[0], alone[0]])
    order = np.argsort(first, kind="stable")
    first, terms = first[order], np.concatenate([pairs[1], alone[1]])[order]
    last = np.concatenate([pairs[0] + TERM_WORDS - 1, alone[0]])[order]
    weights = np.minimum(words.ends[last] - words.starts[first], 64).astype(np.int32)
    text = words.text[first]
    votes = np.zeros((len(offsets) - 1, BITS), np.int64)
    for low in range(0, len(terms), TERMS_AT_ONCE):
        part = slice(low, low + TERMS_AT_ONCE)
        both = np.stack([terms[part], mix(terms[part] ^ np.uint64(BITS))], axis=1)
        bits = np.unpackbits(both.view(np.uint8), axis=1, bitorder="little")
        changes = np.flatnonzero(np.diff(text[part], prepend=-1))
        weight = weights[part]
        votes[text[part][changes]] += 2 * np.add.reduceat(bits * weight[:, None], changes, axis=0) - np.add.reduceat(weight, changes)[:, None]
    return np.packbits(votes > 0, axis=1, bitorder="little").view(np.int64)


def add_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each text column by its fingerprint, under the name that ``columns`` gives; other columns stay.

    Equal texts have equal fingerprints; a text that is null or has no
    words has no bit set.
    """
    kept = [c for c in rows.columns if c not in columns]

    def convert(batches):
        for batch in batches:
            made = []
            for source in columns:
                halves = [simhash(data, offsets) for _, _, data, offsets in slices(batch.column(source))] or [np.zeros((0, 2), np.int64)]
                high, low = np.concatenate(halves).T
                made.append(pa.StructArray.from_arrays([pa.array(high), pa.array(low)], ["high", "low"]))
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *made], [*kept, *columns.values()])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*kept).schema]
    return rows.mapInArrow(convert, ", ".join([*fields, *(f"`{name}` {FINGERPRINT}" for name in columns.values())]))


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(fingerprint[half]), 16, "0") for half in ("high", "low"))))


def distance(a: Column, b: Column) -> Column:
    """Bits in which two fingerprints differ."""
    return F.bit_count(a["high"].bitwiseXOR(b["high"])) + F.bit_count(a["low"].bitwiseXOR(b["low"]))


def likeness(a: Column, b: Column) -> Column:
    """Share of bits that two fingerprints have in common."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def near_fingerprints(queries: DataFrame, index: DataFrame, radius: int = 3, blocks: int | None = None) -> DataFrame:
    """All pairs of different fingerprints (query, match, distance) that differ in ``radius`` bits at most.

    Fingerprints are cut into ``blocks`` blocks (radius + 1 unless given).
    Two within the radius agree in all blocks but ``radius`` of them, so
    each table holds one choice of the others as its key.  More blocks
    make longer keys and more tables.  Repeated fingerprints count once,
    so that copies make no pairs.
    """
    blocks = blocks or radius + 1
    edges = [round(i * BITS / 4 / blocks) for i in range(blocks + 1)]

    def tables(frame: DataFrame, name: str) -> DataFrame:
        text = as_hex(F.col(name))
        keys = [F.concat(F.lit(f"{number}:"), *(F.substring(text, edges[b] + 1, edges[b + 1] - edges[b]) for b in chosen))
                for number, chosen in enumerate(combinations(range(blocks), blocks - radius))]
        return frame.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct().withColumn("key", F.explode(F.array(*keys)))

    apart = distance(F.col("query"), F.col("match"))
    return tables(queries, "query").join(tables(index, "match"), "key").where(apart.between(1, radius)).select(
        "query", "match", apart.cast("int").alias("distance")).distinct()
