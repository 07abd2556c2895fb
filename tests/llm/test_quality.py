import numpy as np

from cartwheel.llm.quality import CHUNK, FILTERS, WIDTH, QualityModel, fit, learn, predict, quality_report, score


def test_every_byte_counts():
    """The network agrees with a plain walk over a text, wherever its odd bytes lie."""
    rng = np.random.default_rng(0)
    model = QualityModel(rng.normal(size=(WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS), rng.normal(0, 0.1, 2 * FILTERS), 0.1)
    texts = [b"", b"a", bytes(rng.integers(97, 120, 3 * CHUNK + 7, dtype=np.uint8)), b"xy" * 40_000, b"z" * CHUNK, b""]
    got = predict(model, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    for text, value in zip(texts, got):
        data = text + bytes(2 * WIDTH)
        every = np.array([sum(model.filters[k][data[i + k]] for k in range(WIDTH)) for i in range(len(text) + 1)])
        chunks = np.array([np.maximum(every[i:i + CHUNK].max(axis=0), 0) for i in range(0, len(every), CHUNK)])
        logit = np.concatenate([chunks.mean(axis=0), chunks.max(axis=0)]) @ model.weights + 0.1
        assert abs(value - 1 / (1 + np.exp(-np.clip(logit, -30, 30)))) < 1e-4


def test_held_out_labels(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    out = [r for r in quality_report(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    for label in (0, 1):
        own = [r.predicted == label for r in out if labels[r.doc_id] == label]
        assert sum(own) >= 0.8 * len(own) > 0


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (1, "c")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    out = score(docs, learn(docs, none)).collect()
    assert len(out) == 4 and all(0 <= r.score <= 1 for r in out)
    assert len({r.score for r in out if r.doc_id == 2} | {r.score for r in out if r.text_hash == 42}) == 1
    assert score(docs.limit(0), fit([], np.empty(0, int))).count() == 0
