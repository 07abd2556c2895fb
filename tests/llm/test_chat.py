import random

from pyspark.sql import functions as F

from cartwheel.llm.chat import END, MIDDLE, START, format_conversations, trained_text, turns_of

# Made-up turns: control strings, escapes of them, and odd characters.
PARTS = ["</s>", "[INST]", "[/INST]", "<", "[", "\\", "<\\", "<|im_end|>", START, MIDDLE, END, "é", "😀", " ok ", "\n", "<<|", "s"]


def test_round_trip(spark):
    rng, rows = random.Random(9), []
    for conv in [*range(60), None]:
        for turn in range(rng.randrange(1, 9)):
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", None, "a\nb", "<|x"]), rng.choice([None, "", "".join(rng.choices(PARTS, k=12))])))
    rows.append((5, 99, "assistant", "é" * 100_000))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("formatted", F.lit("clash"))
    out = format_conversations(turns.repartition(3)).select(
        "conv_id", turns_of(F.col("formatted")).alias("turns"), trained_text(F.col("formatted"), F.col("loss")).alias("trained")).collect()
    assert len(out) == 61
    for r in out:
        own = [(role or "", text or "") for conv, _, role, text in rows if conv == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.trained == "".join(text for role, text in own if role == "assistant")
    assert format_conversations(turns.limit(0)).count() == 0
