"""Quality classifier: a byte-level convolutional network in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.language import held_out
from cartwheel.llm.samples import labelled_sample
from cartwheel.llm.textbuf import slices

WIDTH = 6
FILTERS = 12
CHUNK = 256
SAMPLE_DOCS = 1000
SLICE = 1 << 20


@dataclass
class QualityModel:
    filters: np.ndarray  # (WIDTH, 256, FILTERS): what each byte adds at each place of a filter
    bias: np.ndarray
    weights: np.ndarray  # of the mean and the greatest response of each filter over the chunks
    intercept: float


def responses(filters: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Each filter's response to every ``WIDTH`` consecutive bytes."""
    count = len(data) - WIDTH + 1
    out = filters[0][data[:count]]
    for k in range(1, WIDTH):
        out += filters[k][data[k:k + count]]
    return out


def padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts with ``WIDTH`` zero bytes behind each, so that none is empty; where chunks begin, each text's first chunk,
    and the places where a filter would read on into the next text.

    A chunk holds the filter places of CHUNK bytes, and so overlaps the next by WIDTH - 1 bytes.
    """
    sizes = np.diff(offsets) + WIDTH
    begins = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()) + WIDTH - 1, np.uint8)
    out[np.arange(len(data)) + np.repeat(begins - offsets[:-1], np.diff(offsets))] = data
    chunks = -(-sizes // CHUNK)
    first = np.cumsum(chunks) - chunks
    places = np.repeat(begins, chunks) + (np.arange(chunks.sum()) - np.repeat(first, chunks)) * CHUNK
    return out, places, first, ((begins + sizes)[:, None] - np.arange(WIDTH - 1, 0, -1)).ravel()


def pooled(most: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean and greatest of the chunks' pooled responses for each text."""
    counts = np.diff(np.append(first, len(most)))
    return np.concatenate([np.add.reduceat(most, first, axis=0) / counts[:, None], np.maximum.reduceat(most, first, axis=0)], axis=1)


def predict(model: QualityModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability that each text is good, from all of its bytes."""
    out, places, first, crossing = padded(data, offsets)
    most = np.empty((len(places), FILTERS), np.float32)
    low = 0
    while low < len(places):
        high = min(len(places), low + SLICE // CHUNK)
        end = places[high] if high < len(places) else len(out) - WIDTH + 1
        answer = responses(model.filters, out[places[low]:end + WIDTH - 1])
        answer[crossing[slice(*np.searchsorted(crossing, [places[low], end]))] - places[low]] = -np.inf
        most[low:high] = np.maximum.reduceat(answer, places[low:high] - places[low], axis=0)
        low = high
    features = pooled(np.maximum(most + model.bias, 0), first)
    return 1 / (1 + np.exp(-np.clip(features @ model.weights + model.intercept, -30, 30)))


def fit(texts: list[bytes], labels: np.ndarray, epochs: int = 8, rate: float = 0.02, seed: int = 5) -> QualityModel:
    """Train by Adam on the log loss, both labels with equal weight."""
    rng = np.random.default_rng(seed)
    shape = [(WIDTH, 256, FILTERS), (FILTERS,), (2 * FILTERS,), (1,)]
    params = [rng.normal(0, 0.3, shape[0]).astype(np.float32), np.zeros(shape[1], np.float32), rng.normal(0, 0.1, shape[2]), np.zeros(1)]
    mean, square, step = [np.zeros(s) for s in shape], [np.zeros(s) for s in shape], 0
    share = labels.mean() if len(labels) else 0.5
    balance = np.where(labels == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 48)) if len(texts) else []:
            data = np.frombuffer(b"".join(texts[i] for i in chosen), np.uint8)
            out, places, first, crossing = padded(data, np.cumsum([0, *(len(texts[i]) for i in chosen)]))
            answer = responses(params[0], out)
            answer[crossing] = -np.inf
            most = np.maximum.reduceat(answer, places, axis=0)
            active = np.maximum(most + params[1], 0)
            features = pooled(active, first)
            error = (1 / (1 + np.exp(-np.clip(features @ params[2] + params[3], -30, 30))) - labels[chosen]) * balance[chosen] / len(chosen)
            counts = np.diff(np.append(first, len(places)))
            owner = np.repeat(np.arange(len(chosen)), counts)
            back = np.outer(error, params[2])
            greatest = active == features[owner, FILTERS:]
            change = (back[owner, :FILTERS] / counts[owner, None] + back[owner, FILTERS:] * greatest) * (active > 0)
            # The gradient reaches the bytes under the first greatest response of each chunk.
            size = np.diff(np.append(places, len(answer)))
            hits = np.flatnonzero((answer == np.repeat(most, size, axis=0)).ravel())
            chunk, column = np.repeat(np.arange(len(places)), size)[hits // FILTERS], hits % FILTERS
            _, once = np.unique(chunk * FILTERS + column, return_index=True)
            at, chunk, column = hits[once] // FILTERS, chunk[once], column[once]
            slope = np.stack([np.bincount(out[at + k].astype(int) * FILTERS + column, change[chunk, column], 256 * FILTERS).reshape(256, FILTERS) for k in range(WIDTH)])
            step += 1
            for k, gradient in enumerate([slope, change.sum(axis=0), features.T @ error, error.sum(keepdims=True)]):
                mean[k] += 0.1 * (gradient - mean[k])
                square[k] += 0.01 * (gradient ** 2 - square[k])
                params[k] -= (rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(params[k].dtype)
    return QualityModel(params[0], params[1], params[2], float(params[3][0]))


def learn(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Fit on about ``sample_docs`` whole texts of each label; null texts and labels are left out."""
    # Drawn before texts are joined: only the few labels of the sample are sent round, and no text is shuffled.
    known = labels.select("doc_id", "quality").where("quality in (0, 1)").distinct()
    drawn = F.broadcast(labelled_sample(known, "quality", sample_docs, "doc_id"))
    sample = docs.select("doc_id", "text").where("text is not null").join(drawn, "doc_id").orderBy(F.xxhash64("text"), "quality").toArrow()
    return fit([t.encode() for t in sample.column("text").to_pylist()], sample.column("quality").to_numpy())


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score of each whole text of ``docs`` (doc_id, text), null as empty: doc_id, text_hash, score (0 to 1, higher is better)."""
    # Broadcasts name classes instead of shipping them, so the fields go alone.
    shared = docs.sparkSession.sparkContext.broadcast((model.filters, model.bias, model.weights, model.intercept))

    def run(batches):
        model = QualityModel(*shared.value)
        for batch in batches:
            scores = [predict(model, data, offsets) for _, _, data, offsets in slices(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["doc_id", "text_hash", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, f"doc_id {kind}, text_hash bigint, score double")


def quality_report(spark, base_dir: str) -> DataFrame:
    """Scores of all documents, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    model = learn(docs, labels.where(~held_out(3, 1)))
    return score(docs, model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
