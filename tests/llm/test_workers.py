"""Workers that have no copy of this package run every operator: functions ship by value."""

import os
import subprocess
import sys

import cartwheel

# Runs in another folder, where only the driver finds the package. The texts are made up.
SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()

def found(batches):
    import importlib.util
    import pyarrow as pa
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"n": [int(importlib.util.find_spec("cartwheel") is not None)]})

assert not any(r.n for r in spark.range(4).mapInArrow(found, "n bigint").collect()), "a worker finds the package"

from cartwheel.llm import language, quality, repeats
rows = [(i, ("the cat and the dog " if i % 2 else "der Hund und die Katze ") * 20 + str(i), "en" if i % 2 else "de", "a") for i in range(40)]
docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
assert {r.lang_pred for r in language.identify(docs, language.learn(docs)).collect()} == {"en", "de"}
assert quality.score(docs, quality.learn(docs, labels)).count() == 40
assert all(r.n_removed for r in repeats.without_repeats(docs).collect())

import os
from cartwheel.llm import phrases, repair, tokenids
assert phrases.collocations(docs, min_count=5).count() > 0
turns = spark.createDataFrame([(1, 0, "user", "a."), (1, 1, "user", "b.")], "conv_id long, turn long, role string, text string")
assert [r.audit for r in repair.repair(turns)[0].collect()] == ["KR"]
tokenids.write_ids(docs, "ids", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
assert tokenids.read_ids(spark, "ids").count() == 40

import corpus_pipeline
docs.write.parquet("tables/documents.parquet")
spark.createDataFrame([("b", "some words that no document has")], "item_id string, text string").write.parquet("tables/benchmark.parquet")
assert corpus_pipeline.run(spark, "tables").count() > 0
"""


def test_operators_ship_by_value(tmp_path):
    script = tmp_path / "run.py"
    script.write_text(SCRIPT)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    root = os.path.dirname(os.path.dirname(cartwheel.__file__))
    done = subprocess.run([sys.executable, script, root], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
