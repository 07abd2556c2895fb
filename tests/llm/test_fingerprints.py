import random

from pyspark.sql import functions as F

from cartwheel.llm.fingerprints import add_fingerprints, as_hex, likeness, near_fingerprints
from tests.llm.texts import texts


def test_equal_and_similar_texts(spark):
    rng = random.Random(4)
    long = [" ".join(f"w{rng.randrange(3000)}" for _ in range(400)) for _ in range(60)]
    rows = [(i, t, t[:len(t) // 2] + long[i - 1][len(t) // 2:]) for i, t in enumerate(long)] + [(100 + i, t, t) for i, t in enumerate(texts(2, 50))]
    out = add_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, edited string"), {"text": "a", "edited": "b"}).withColumn(
        "near", likeness(F.col("a"), F.col("b"))).withColumn("hex", as_hex(F.col("a"))).collect()
    assert all(r.near == 1 for r in out if r.doc_id >= 100)
    half = [r.near for r in out if r.doc_id < 100]  # an angle of 60 degrees: two thirds of the bits agree
    assert abs(sum(half) / len(half) - 2 / 3) < 0.03
    assert len({r.hex for r in out if r.doc_id < 100}) == 60 and all(len(r.hex) == 32 for r in out)


def test_tables_find_all_within_the_radius(spark):
    rng, rows = random.Random(1), []
    for _ in range(40):
        base = rng.getrandbits(128)
        rows += [base ^ sum(1 << b for b in rng.sample(range(128), k)) for k in (0, 1, 2, 3, 4, 5)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    frame = spark.createDataFrame([((signed(r >> 64), signed(r & (1 << 64) - 1)),) for r in rows] + [(None,)], "fingerprint struct<high:long,low:long>")
    expected = sum(1 <= (a ^ b).bit_count() <= 3 for a in set(rows) for b in set(rows))
    assert near_fingerprints(frame, frame).count() == expected
    assert near_fingerprints(frame, frame, blocks=5).count() == expected
