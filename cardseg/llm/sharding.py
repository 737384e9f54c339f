"""Deal documents to shards of nearly equal size, and keep them there when shards are added.

Every document belongs to one of a few thousand virtual slots for good, by a hash of its
id. A slot map says which shard holds each slot. It is planned from the bytes per slot, so
shards come out even, and a new version of it is stored at each change. Rebalancing edits
the map: a few slots move, all others keep their shard, and no document is hashed anew.

The map is as long as the number of slots, whatever the corpus: it is the only thing that
passes through Spark's driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardseg.llm.workspace import Workspace
from cardseg.plans.tables import PublishedTable
from cardseg.sources.tables import read_table

SLOTS = 4096
# What a stored document takes beside its text: its 64-bit offset.
ROW_BYTES = 8
MAP_SCHEMA = "slot INT, shard INT, bytes LONG, docs LONG"


class Slot(NamedTuple):
    """One line of a slot map: the shard that holds the slot, and what the slot held when last measured."""

    slot: int
    shard: int
    bytes: int
    docs: int


def virtual_slot(id_col: Column, text: Column, slots: int = SLOTS) -> Column:
    """The slot of a document: a hash of its id, or of its text where it has no id."""
    return F.pmod(F.coalesce(F.when(id_col.isNotNull(), F.xxhash64(id_col)), F.xxhash64(text)), F.lit(slots)).cast("int")


def plan_slots(
    measured: Sequence[tuple[int, int, int]], shards: int, held: Sequence[Slot] = (), tolerance: float = 0.01
) -> list[Slot]:
    """A slot map over ``shards`` shards for the slots ``measured`` as (slot, bytes, docs).

    Slots that ``held``, the map so far, places in a shard still in use stay there, and
    other slots are dealt by size, each to the emptiest shard. Only if a shard then exceeds
    the mean by more than ``tolerance`` do slots move, from shards above the mean to those
    below it. So added shards take slots, and full ones don't.
    """
    sizes = {slot: (size, docs) for slot, size, docs in measured}
    placed = {h.slot: h.shard for h in held if h.shard < shards and h.slot in sizes}
    load = [0] * shards
    for slot, shard in placed.items():
        load[shard] += sizes[slot][0]
    by_load = [(load[s], s) for s in range(shards)]
    heapq.heapify(by_load)

    def emptiest() -> int:
        while by_load[0][0] != load[by_load[0][1]]:  # an entry from before a change
            heapq.heappop(by_load)
        return by_load[0][1]

    def put(slot: int, shard: int) -> None:
        for changed, size in ((placed.get(slot), -sizes[slot][0]), (shard, sizes[slot][0])):
            if changed is not None:
                load[changed] += size
                heapq.heappush(by_load, (load[changed], changed))
        placed[slot] = shard

    by_size = sorted(sizes, key=lambda slot: (-sizes[slot][0], slot))
    for slot in by_size:
        if slot not in placed:
            put(slot, emptiest())
    mean = sum(load) / shards
    if max(load) > mean * (1 + tolerance):
        takers = {s for s in range(shards) if load[s] < mean}
        for slot in by_size:
            to = emptiest()
            if to in takers and load[placed[slot]] > mean and load[to] + sizes[slot][0] <= mean:
                put(slot, to)
    return [Slot(slot, placed[slot], *sizes[slot]) for slot in sorted(sizes)]


def measured_slots(docs: DataFrame) -> list[tuple[int, int, int]]:
    """(slot, bytes, docs) of every slot that ``docs`` (columns ``slot`` and ``size``) fill."""
    per_slot = docs.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("docs"))
    return sorted((r["slot"], r["bytes"], r["docs"]) for r in per_slot.collect())  # one row per slot


def shard_documents(
    docs: DataFrame,
    shards: int,
    slot_maps: PublishedTable,
    slots: int = SLOTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``size``, ``virtual_slot``, ``shard`` and ``place``.

    ``size`` is the text's UTF-8 bytes and 8 for its offset, ``place`` the document's
    position in its shard, from 0 without gaps. The newest map of ``slot_maps`` is edited
    for today's sizes and the wanted number of shards, and published as its next version.

    A null text counts as empty. Rows without an id are placed by their text. Rows that
    share an id share a slot, so a new version of a document is found where the old one is; one
    id that holds a large part of all bytes makes its shard larger than the others, as a single
    text of that size does. Ties in place go by text hash. An empty table gives an empty
    table and an empty map. Input columns named like the added ones are replaced.
    """
    added = ("size", "virtual_slot", "shard", "place")
    spark = docs.sparkSession
    # Own names for the input columns, which may be called like those made here.
    names = {c: f"in_{i}" for i, c in enumerate(docs.columns)}
    doc_id, text = F.col(names[id_col]), F.col(names[text_col])
    sized = docs.toDF(*names.values()).select(
        "*",
        (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        virtual_slot(doc_id, text, slots).alias("slot"),
        F.xxhash64(text).alias("text_hash"),
    )
    held = slot_maps.read()
    before = [] if held is None else [Slot(*r) for r in held.select("slot", "shard", "bytes", "docs").collect()]
    plan = plan_slots(measured_slots(sized), shards, before)
    slot_maps.publish(spark.createDataFrame(plan, MAP_SCHEMA).coalesce(1))
    # A document's place: the documents in earlier slots of its shard, then its rank in its slot.
    filled = [0] * shards
    starts = []
    for slot in plan:
        starts.append((slot.slot, slot.shard, filled[slot.shard]))
        filled[slot.shard] += slot.docs
    placed = F.broadcast(spark.createDataFrame(starts, "slot INT, shard INT, start LONG"))  # one row per slot
    within = Window.partitionBy("slot").orderBy(doc_id, "text_hash")
    return (
        sized.withColumn("rank", F.row_number().over(within))
        .join(placed, "slot")
        .select(
            *[F.col(own).alias(c) for c, own in names.items() if c not in added],
            "size",
            F.col("slot").alias("virtual_slot"),
            "shard",
            (F.col("start") + F.col("rank") - 1).alias("place"),
        )
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the result of :func:`shard_documents` to ``folder``, a subfolder per shard.

    Each shard is written by as many tasks as its size asks for; ``place`` gives the order.
    """
    sharded.repartition("shard", "virtual_slot").write.partitionBy("shard").parquet(folder)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of 24, its size and its place there."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.crc32(text).alias("text_crc32"))
    maps = PublishedTable(spark, f"{Workspace(spark, 'sharding').root}/slot_maps")
    sharded = shard_documents(docs, 24, maps)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
