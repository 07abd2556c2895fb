import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_what_they_should(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").first().text
    # Made-up rows: no letters, a copy, a benchmark passage, repeated and null ids.
    clean = " ".join(f"word{i}" for i in range(80))
    rows = [(900_001, "12 34"), (900_002, None), (900_003, clean), (900_004, clean), (900_005, clean + " end"), (900_006, "so " + item), (900_003, clean), (None, "only this one here")]
    docs = docs.unionByName(spark.createDataFrame([(i, t, "en", None, 1) for i, t in rows], docs.schema))
    planted = lambda frame: sorted((r.doc_id for r in frame.where("doc_id is null or doc_id > 900000").collect()), key=str)
    for (name, stage), left in zip(pipeline.STAGES[:3], (
            [900_003, 900_003, 900_004, 900_005, 900_006, None], [900_003, 900_006, None], [900_003, None])):
        docs = stage(spark, docs, sf0001).checkpoint()
        assert planted(docs) == left, name
    mixed = pipeline.mix_to_targets(spark, docs, sf0001)
    assert mixed.columns == docs.columns and 0 < mixed.count() < 3 * docs.count()


def test_run(spark, sf0001):
    out = pipeline.run(spark, sf0001)
    counts = [r["count"] for r in out.groupBy("shard").count().collect()]
    assert len(counts) == 16 and max(counts) - min(counts) <= 1
