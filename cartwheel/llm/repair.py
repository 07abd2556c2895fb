"""Repair of conversations whose turns are blank, repeated, cut off or out of turn.

A sound conversation is a system turn, which may be missing, and then pairs
of a user's and an assistant's turn; it may also be empty.  The cheapest
edits to such a one are found by parsing: the cell of a span of turns holds,
for each place in the pattern before and after it, the least cost and its
edits, with turns inserted where that helps.  Neighbouring spans combine into
one of twice the length until one span is left.  The pattern is regular, so
every split of a span gives the same cell, and one split is enough.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.storage import settled
from cartwheel.operators.joins import null_safe_join

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
SPACE = r"\x20\x09-\x0D"
SEGMENT_BITS = 12  # rows of one conversation are collected in segments of 4096

# Places in the pattern: 0 at the start, 1 after the system turn, 2 after a user's, 3 after an assistant's turn.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)
SPOKEN = [(p, q) for (p, initial), q in NEXT.items() if initial != "s"]  # what new roles and new turns can do


def combine(left: dict, right: dict) -> dict:
    """The cell of two neighbouring spans. Of equal costs the first edits in ASCII order stay."""
    out = {}
    for (p, q), (cost, audit) in left.items():
        for (start, r), (more, rest) in right.items():
            if q == start:
                found = (cost + more, audit + rest)
                if (p, r) not in out or found < out[p, r]:
                    out[p, r] = found
    return out


STAY = {(p, p): (0, "") for p in range(4)}
ONE = STAY | {step: (INSERT, "I") for step in SPOKEN}
INSERTED = combine(ONE, ONE)  # two new turns reach every place that can be reached


def turn_cell(initial: str, fault: str) -> dict:
    """What can become of one turn: ``fault`` is b (blank), d (duplicate), t (cut off) or another letter (none)."""
    edits = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in "bd":
        extra = CUT_OFF if fault == "t" else 0
        edits |= {step: (REROLE + extra, "R") for step in SPOKEN}
        edits |= {(p, q): (KEEP + extra, "K") for (p, i), q in NEXT.items() if i == initial}
    return combine(combine(INSERTED, edits), INSERTED)


CELLS = {(initial, fault): turn_cell(initial, fault) for initial in "sua?" for fault in "bdt."}


def cheapest(initials: str, faults: str) -> tuple[int, str]:
    """Cost and edits (K keep, R new role, D delete, I insert) that repair turns with these initials of roles and these faults."""
    spans = [CELLS[turn] for turn in zip(initials, faults)] or [STAY]
    while len(spans) > 1:
        spans = [combine(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return min(spans[0][0, end] for end in ENDS if (0, end) in spans[0])


def steps(initials: str, audit: str):
    """Turns of the repaired conversation: the row that each comes from (none for new ones), and its role if that is new."""
    row, place = 0, 0
    for edit in audit:
        if edit in "RI":
            role = "assistant" if place == 2 else "user"
            yield (row if edit == "R" else None), role
            place = NEXT[place, role[0]]
        elif edit == "K":
            yield row, None
            place = NEXT[place, initials[row]]
        row += edit != "I"


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation of ``turns`` (conv_id, turn, role, text), and the turns of the repaired ones.

    Turns stand in order of ``turn`` (null first), ties by role and text.
    Each has one fault at most: blank, duplicate (role and text as in an
    earlier turn of the conversation) or truncated (no ``.!?`` at the end).
    Roles count by their first letters.  Null roles and texts are empty; rows
    without conv_id make one conversation; other columns are ignored.

    Report: conv_id, gaps (numbers missing among the turns), blank,
    duplicate, truncated, illegal (neighbours that may not follow each
    other), cost and audit (the edits).  Turns: conv_id, step, role, text.
    """
    keys = ["conv_id", "turn", "role", "text"]
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Ids grow with the order of rows, and without gaps inside a partition.
    rows = settled(clean.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id()))

    said = rows.select("conv_id", "turn", "row", F.xxhash64("role", "text").alias("said"), F.substring("role", 1, 1).alias("initial"),
                       F.when(~F.col("text").rlike(f"[^{SPACE}]"), "b").when(~F.col("text").rlike(f"[.!?][{SPACE}]*\\z"), "t").otherwise(".").alias("fault"))
    firsts = said.groupBy("conv_id", "said").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    marked = said.join(firsts, "row", "left").select(
        "conv_id", "row", F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("?").alias("initial"),
        F.when((F.col("fault") != "b") & F.col("first").isNull(), "d").otherwise(F.col("fault")).alias("fault"))

    letters = lambda name: F.array_join(F.transform("all", lambda one: one[name]), "")
    segments = marked.groupBy("conv_id", F.shiftright("row", SEGMENT_BITS).alias("segment")).agg(
        F.array_sort(F.collect_list(F.struct("row", "initial", "fault"))).alias("all")).select(
        "conv_id", F.struct(F.col("all")[0]["row"].alias("row"), letters("initial").alias("initials"), letters("fault").alias("faults")).alias("segment"))
    whole = segments.groupBy("conv_id").agg(F.array_sort(F.collect_list("segment")).alias("all")).select(
        "conv_id", F.col("all.row").alias("rows"), F.transform("all", lambda one: F.length(one["initials"])).alias("sizes"),
        letters("initials").alias("initials"), letters("faults").alias("faults"))
    kind = turns.schema["conv_id"].dataType.simpleString()

    def parse(batches):
        known = {}
        for batch in batches:
            out = []
            for turn in zip(batch.column("initials").to_pylist(), batch.column("faults").to_pylist()):
                found = known.get(turn) or cheapest(*turn)
                if len(turn[0]) < 12:  # short ones are often alike
                    known[turn] = found
                initials, faults = turn
                illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
                out.append((*map(faults.count, "bdt"), illegal, *found))
            columns = zip(*out) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv_id", "rows", "sizes", "initials")), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 5 + [pa.string()]))],
                ["conv_id", "rows", "sizes", "initials", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    parsed = settled(whole.mapInArrow(parse, f"""conv_id {kind}, rows array<bigint>, sizes array<int>, initials string, blank bigint, duplicate bigint,
        truncated bigint, illegal bigint, cost bigint, audit string"""))

    def expand(batches):
        for batch in batches:
            for k, (begins, sizes, initials, audit) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("rows", "sizes", "initials", "audit")))):
                ids = [first + i for first, size in zip(begins, sizes) for i in range(size)]
                found = [(ids[row] if row is not None else None, role) for row, role in steps(initials, audit)]
                if found:
                    origin, role = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("conv_id").take(pa.array([k] * len(found))), pa.array(range(len(found)), pa.int64()), pa.array(origin, pa.int64()), pa.array(role, pa.string())],
                        ["conv_id", "step", "row", "new_role"])

    kept = parsed.mapInArrow(expand, f"conv_id {kind}, step bigint, row bigint, new_role string")
    repaired = kept.join(rows.select("row", "role", "text"), "row", "left").select(
        "conv_id", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gaps = rows.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = null_safe_join(parsed.drop("rows", "sizes", "initials"), gaps, ["conv_id"], "inner")
    return report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), repaired
