"""Sharding by balanced label propagation: linked documents move together, and shards stay even."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.ranking import bucket, running_total
from cartwheel.llm.storage import settled

SHARDS = 16
ROUNDS = 12


def _of(shard: Column, values: list[int]) -> Column:
    return F.element_at(F.array(*(F.lit(v).cast("long") for v in values)), (shard + 1).cast("int"))


def propagate(cells: DataFrame, quotas: list[int], rounds: int = ROUNDS) -> DataFrame:
    """Move linked documents towards their neighbours' shards.

    ``cells`` (link, shard, n) counts the documents of a link in a shard;
    no shard holds more than its quota.  In each round a link's documents
    ask for the shard with room that holds most of them.  Those in smaller
    cells may go; those in a full shard too, if the whole link has room
    there.  A shard accepts as many as it has room for.
    """
    for _ in range(rounds):
        loads = {r.shard: r.n for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = [quota - loads.get(shard, 0) for shard, quota in enumerate(quotas)]
        rank = F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")
        wanted = cells.groupBy("link").agg(
            F.sum("n").alias("total"), F.max(F.when(_of(F.col("shard"), room) > 0, rank)).alias("best")).where("best is not null")
        asking = cells.join(wanted, "link").where(
            (F.col("shard") != F.col("best.shard"))
            & ((rank < F.col("best")) | (F.col("total") <= _of(F.col("best.shard"), room)))
        ).select("link", "shard", "n", F.col("best.shard").alias("to"), bucket(1024, "link").alias("_part"))
        queued = running_total(asking, ["to"], ["_part"], ["link", "shard"], F.col("n"), "_ahead")
        moves = settled(queued.select("link", "shard", "to", F.least("n", _of(F.col("to"), room) - F.col("_ahead")).alias("n")).where("n > 0"))
        if moves.isEmpty():
            break
        cells = settled(
            cells.unionByName(moves.select("link", "shard", (-F.col("n")).alias("n"))).unionByName(moves.select("link", F.col("to").alias("shard"), "n"))
            .groupBy("link", "shard").agg(F.sum("n").alias("n")).where("n > 0"))
    return cells


def gather(cells: DataFrame, quotas: list[int]) -> DataFrame:
    """Bring together the links that are still apart, also where every shard is full.

    Their documents give up their places and take the room anew, the largest
    links first, each in one shard if any has room for all of it.  Otherwise
    it spreads over the emptiest shards and fills all but the last of them,
    so fewer links than there are shards stay apart.
    """
    apart = settled(cells.groupBy("link").agg(F.sum("n").alias("total"), F.count("*").alias("cells")).where("cells > 1").select(
        "link", "total", bucket(1024, "link").alias("_part")))
    sizes = apart.groupBy("total").agg(F.count("*").alias("links")).orderBy(F.desc("total")).collect()
    if not sizes:
        return cells
    whole = cells.join(apart, "link", "left_anti")
    loads = {r.shard: r.n for r in whole.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    room = [quota - loads.get(shard, 0) for shard, quota in enumerate(quotas)]
    places = []  # the links of a size, numbered from first to before end, have n documents in the shard
    for total, links in sizes:
        first = 0
        for shard in sorted(range(len(room)), key=lambda s: -room[s]):
            fit = min(links - first, room[shard] // total)
            if fit:
                places.append((total, first, first + fit, shard, total))
                room[shard] -= fit * total
                first += fit
        for link in range(first, links):
            left = total
            for shard in sorted(range(len(room)), key=lambda s: -room[s]):
                part = min(left, room[shard])
                if part:
                    places.append((total, link, link + 1, shard, part))
                    room[shard] -= part
                    left -= part
    placed = running_total(apart, ["total"], ["_part"], ["link"], F.lit(1), "_link").join(
        F.broadcast(cells.sparkSession.createDataFrame(places, "total long, first long, end long, shard int, n long")), "total").where(
        "_link >= first and _link < end")
    return settled(whole.select("link", "shard", "n").unionByName(placed.select("link", "shard", "n")))


def shard(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Put documents into shards of equal counts, equal texts together where they fit.

    ``docs`` has doc_id and text.  Documents of equal text are linked; a
    null text has no links.  Dealt out in turn at first, linked documents
    move by label propagation, and those still apart then change places;
    the others fill each shard to its quota, so counts differ by one at
    most.  A link larger than a quota spreads over as few shards as have
    room.  Returns per row: doc_id,
    size (UTF-8 bytes plus 1), text_crc32 (null: of no bytes), shard, slot
    (gapless from 0 in each shard).
    """
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.md5(F.col("text").cast("binary")).alias("link"))
    rows = rows.withColumn("_all", F.lit(0)).withColumn("_part", bucket(4096, "doc_id", "text_crc32"))
    rows = settled(running_total(rows, ["_all"], ["_part"], ["doc_id", "text_crc32", "size"], F.lit(1), "_place"))
    count = rows.count()
    quotas = [count // shards + (s < count % shards) for s in range(shards)]

    linked = rows.where("link is not null").groupBy("link").agg(F.count("*").alias("total")).where("total > 1").select("link")
    dealt = settled(
        rows.join(linked, "link").groupBy("link", F.pmod("_place", F.lit(shards)).cast("int").alias("shard")).agg(F.count("*").alias("n")))
    cells = gather(propagate(dealt, quotas, rounds), quotas)
    loads = {r.shard: r.n for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}

    # A link's documents fill its cells in turn; the unlinked ones fill what is left of the quotas.
    plan = cells.groupBy("link").agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("cells"))
    planned = rows.join(plan, "link", "left")
    members = running_total(
        planned.where("cells is not null").withColumn("_sub", F.col("_part") % 64), ["link"], ["_sub"], ["_part", "_place"], F.lit(1), "_member").drop("_sub")
    taken = F.aggregate(
        "cells", F.struct(F.lit(0).cast("long").alias("end"), F.lit(-1).alias("shard")),
        lambda found, cell: F.when(found["end"] > F.col("_member"), found).otherwise(
            F.struct((found["end"] + cell["n"]).alias("end"), cell["shard"].alias("shard"))))
    single = running_total(planned.where("cells is null"), ["_all"], ["_part"], ["_place"], F.lit(1), "_member")
    ends, end = [], 0
    for s, quota in enumerate(quotas):
        end += quota - loads.get(s, 0)
        ends.append(end)
    filled = sum((F.when(F.col("_member") >= e, 1).otherwise(0) for e in ends), F.lit(0))
    placed = members.withColumn("shard", taken["shard"]).unionByName(single.withColumn("shard", filled))
    slotted = running_total(placed, ["shard"], ["_part"], ["_place"], F.lit(1), "slot")
    return slotted.select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"))


def shard_report(spark, base_dir: str) -> DataFrame:
    """Shards of all documents under the law that their row counts are at most one apart."""
    return shard(spark.read.parquet(f"{base_dir}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
