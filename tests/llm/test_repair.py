import heapq
import random
import re

from pyspark.sql import functions as F

from cartwheel.llm.repair import cheapest, repair

SOUND = re.compile("(s?(ua)+)?")


def every_way(initials, faults):
    """Cheapest edits by trying all of them, cheapest and first in ASCII order first; at most as many new turns as rows and two."""
    heap, n = [(0, "", 0, "")], len(initials)
    while heap:
        cost, audit, row, roles = heapq.heappop(heap)
        if row == n and SOUND.fullmatch(roles):
            return cost, audit
        if not SOUND.fullmatch(roles + "a") and not SOUND.fullmatch(roles + "ua"):
            continue
        if audit.count("I") < n + 2:
            for role in "ua":
                heapq.heappush(heap, (cost + 5, audit + "I", row, roles + role))
        if row < n:
            extra = 5 * (faults[row] == "t")
            heapq.heappush(heap, (cost + 2, audit + "D", row + 1, roles))
            if faults[row] not in "bd":
                heapq.heappush(heap, (cost + extra, audit + "K", row + 1, roles + initials[row]))
                for role in "ua":
                    heapq.heappush(heap, (cost + 1 + extra, audit + "R", row + 1, roles + role))


def test_cheapest_equals_trying_every_way():
    rng = random.Random(3)
    for _ in range(400):
        n = rng.randrange(8)
        initials, faults = "".join(rng.choices("suuaa?", k=n)), "".join(rng.choices("...tbd", k=n))
        assert cheapest(initials, faults) == every_way(initials, faults), (initials, faults)


def expected(rows):
    """Report and repaired turns of one conversation in plain Python; rows are (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = ""
    for i, (_, role, text) in enumerate(rows):
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults += "b" if not bare else "d" if (role, text) in [r[1:] for r in rows[:i]] else "t" if bare[-1] not in ".!?" else "."
    initials = "".join(r[1][:1] if r[1][:1] in list("sua") else "?" for r in rows)
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit = cheapest(initials, faults)
    illegal = sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(rows) - 1))
    out, left = [], iter(rows)
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (None, "", "")
        if edit != "D":
            turn = role if edit == "K" else "assistant" if out and out[-1][0][:1] == "u" else "user"
            out.append((turn, text))
    return (gaps, *map(faults.count, "bdt"), illegal, cost, audit), out


def test_repaired_conversations(spark):
    rng, rows = random.Random(8), []
    # Made-up turns with missing ends, repeats, odd roles and null cells.
    for conv in [*range(80), None]:
        for turn in range(rng.randrange(1, 10)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "other", ""])
            rows.append((conv, rng.choice([turn, turn, turn * 2, None]), role, rng.choice(["a.", "b?", "c!\n ", "cut", None, "", " \t", "é。", f"{turn}."])))
    rows += [(500, turn, "user" if turn % 2 else "assistant", f"{turn % 700}.") for turn in range(9000)]
    rows += [(501, None, "user", "same.")] * 5000
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("row", F.lit("clash")).repartition(6)
    report, repaired = repair(turns)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    texts = {}
    for r in repaired.orderBy("step").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv in {r[0] for r in rows} - {500, 501}:
        assert (found[conv], texts.get(conv, [])) == expected([r[1:] for r in rows if r[0] == conv]), conv
    assert found[500][:5] == (0, 0, 8300, 0, 0) and found[500][5] == 2 * 8302 and len(texts[500]) == 698
    assert found[501] == (0, 0, 4999, 0, 4999, 2 * 5000, "D" * 5000)


def test_empty_table(spark):
    report, repaired = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert (report.count(), repaired.count()) == (0, 0)
