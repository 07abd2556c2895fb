"""Language identification of mixed text.

Each word's script leaves some candidate languages, its byte triples score
them, and the Viterbi path over a text's words, with a penalty for each
switch, labels spans of one language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.samples import labelled_sample
from cartwheel.llm.textbuf import LOWER, SLICE_BYTES, Words, slices

SAMPLE_DOCS = 2000
SWITCH_PENALTY = 8.0
TRIPLE_BITS = 16
PATHS_AT_ONCE = 3000  # texts of one batch whose paths are found together
UNKNOWN = "und"

LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# First code points of ranges, and the script of each: 0 none in particular, 1 Latin, 2 Greek, 3 Cyrillic, 4 Armenian,
# 5 Hebrew, 6 Arabic, 7 Indic and South-East Asian, 8 Georgian, 9 Hangul, 10 Kana, 11 Han.
SCRIPTS = np.array([
    (0x00, 0), (0x41, 1), (0x5B, 0), (0x61, 1), (0x7B, 0), (0xC0, 1), (0x250, 0), (0x370, 2), (0x400, 3), (0x530, 4), (0x590, 5), (0x600, 6),
    (0x900, 7), (0x10A0, 8), (0x1100, 9), (0x1200, 0), (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x3040, 10), (0x3100, 0), (0x3400, 11), (0xA000, 0),
    (0xAC00, 9), (0xD7B0, 0), (0xF900, 11), (0xFB00, 0), (0x20000, 11), (0x32000, 0)])


@dataclass
class LanguageModel:
    languages: list[str]
    triples: np.ndarray  # log probability of each hashed byte triple in each language
    candidates: np.ndarray  # for each script, the languages written in it


def word_scripts(words: Words) -> np.ndarray:
    """The script of each word's first character."""
    data = np.concatenate([words.data, np.zeros(3, np.uint8)]).astype(np.int32)
    first, *more = (data[words.starts + k] for k in range(4))
    a, b, c = (m & 0x3F for m in more)
    point = np.select(
        [first < 0x80, first < 0xE0, first < 0xF0],
        [first, (first & 0x1F) << 6 | a, (first & 0x0F) << 12 | a << 6 | b], (first & 0x07) << 18 | a << 12 | b << 6 | c)
    return SCRIPTS[np.searchsorted(SCRIPTS[:, 0], point, "right") - 1, 1]


def word_triples(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the byte triples around each letter, word edges as 0, and where each word's begin."""
    sizes = words.ends - words.starts
    begins = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(words.starts - begins, sizes)
    letters = LOWER[words.data[at]].astype(np.uint32)
    before, after = np.zeros_like(letters), np.zeros_like(letters)
    before[1:], after[:-1] = letters[:-1], letters[1:]
    before[begins], after[begins + sizes - 1] = 0, 0
    return ((before << 16 | letters << 8 | after) * np.uint32(2654435761)) >> np.uint32(32 - TRIPLE_BITS), begins


def learn(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Fit on about ``sample_docs`` texts of each language of ``labelled`` (text, lang); the rest has no part in it."""
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    sample = labelled_sample(rows, "lang", sample_docs).toArrow()
    languages = sorted(set(sample.column("lang").to_pylist()))
    counts = np.full((1 << TRIPLE_BITS, len(languages)), 0.1)
    scripts = np.zeros((int(SCRIPTS[:, 1].max()) + 1, len(languages)))
    for k, language in enumerate(languages):
        texts = sample.filter(pc.equal(sample.column("lang"), language)).column("text")
        for chunk in texts.chunks:
            for _, _, data, offsets in slices(chunk):
                words = Words(data, offsets, LETTERS)
                if len(words.starts):
                    counts[:, k] += np.bincount(word_triples(words)[0], minlength=len(counts))
                    scripts[:, k] += np.bincount(word_scripts(words), minlength=len(scripts))
    candidates = scripts > 0.01 * scripts.sum(axis=0)
    candidates[0] = True
    candidates[~candidates.any(axis=1)] = True
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), candidates)


def best_paths(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word, for many texts at once: ``counts`` words of each text in turn have ``scores``."""
    first = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    first, sizes = first[order], counts[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), "left")  # texts with more words than that
    value = np.zeros((len(counts), scores.shape[1]), np.float32)
    switched = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    for t in range(steps):
        n = active[t]
        at, now = first[:n] + t, value[:n]
        best = now.max(axis=1, keepdims=True)
        source[at] = now.argmax(axis=1)
        switched[at] = now < best - penalty
        value[:n] = np.maximum(now, best - penalty) - best + scores[at]
    path = np.zeros(len(scores), np.int16)
    state = value.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at, now = first[:n] + t, state[:n]
        path[at] = now
        state[:n] = np.where(switched[at, now], source[at], now)
    return path


def identify(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Language of each text of ``docs`` (doc_id, text).

    Returns per row: doc_id, text_hash, lang_pred (that of most words;
    ``und`` for a text that is null or has no letter), score (its share of
    the words) and spans: array<struct<start,lang>>, where each language
    begins, in code points.
    """
    # Broadcasts name classes instead of shipping them, so the fields go alone.
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.triples, model.candidates))

    def parts(batches):
        for batch in batches:
            for low in range(0, max(1, len(batch)), PATHS_AT_ONCE):
                yield batch.slice(low, PATHS_AT_ONCE)

    def run(batches):
        languages, known_triples, candidates = shared.value
        count = len(languages)
        for batch in parts(batches):
            scores, counts, places = [], [], []
            for row, end, data, offsets in slices(batch.column("text"), max(1, SLICE_BYTES // max(4, count))):
                words = Words(data, offsets, LETTERS)
                counts.append(words.counts)
                points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)])
                places.append(points[words.starts] - points[offsets[:-1]][words.text])
                if len(words.starts) and count:
                    triples, begins = word_triples(words)
                    own = np.add.reduceat(known_triples[triples], begins, axis=0)
                    own[~candidates[word_scripts(words)]] = -1e6
                    scores.append(own - own.max(axis=1, keepdims=True))
            counts, places = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (counts, places))
            scores = np.concatenate(scores) if scores else np.empty((0, count), np.float32)
            path = best_paths(scores, counts, penalty) if count else np.empty(0, np.int16)
            text = np.repeat(np.arange(len(counts)), counts)
            votes = np.bincount(text * count + path, minlength=len(counts) * count).reshape(len(counts), count) if count else np.zeros((len(counts), 1), int)
            known = (counts > 0) & (count > 0) & lettered(batch.column("text"))
            winner = [languages[k] if ok else UNKNOWN for k, ok in zip(votes.argmax(axis=1), known)]
            begins = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0)) if count else np.empty(0, np.int64)
            begins = begins[known[text[begins]]]
            spans = pa.StructArray.from_arrays(
                [pa.array(places[begins], pa.int64()), pa.array([languages[k] for k in path[begins]], pa.string())], ["start", "lang"])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_hash"), pa.array(winner, pa.string()),
                pa.array(np.where(known, votes.max(axis=1) / np.maximum(counts, 1), 0.0)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(text[begins], np.arange(len(counts) + 1)), pa.int32()), spans),
            ], ["doc_id", "text_hash", "lang_pred", "score", "spans"])

    def lettered(texts):
        """Texts with a letter of any script."""
        found = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
        return found.to_numpy(zero_copy_only=False)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, f"doc_id {kind}, text_hash bigint, lang_pred string, score double, spans array<struct<start:bigint,lang:string>>")


def held_out(folds: int, fold: int):
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_report(spark, base_dir: str) -> DataFrame:
    """Languages of all documents, learned from four fifths of them."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return identify(docs, learn(docs.where(~held_out(5, 0)))).select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
