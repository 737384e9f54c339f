"""Shards: even sizes, gapless places, and few moves when shards are added."""

import zlib
from collections import Counter

import pytest

from cardseg.llm.sharding import plan_slots, shard_documents, sharded_documents, write_shards
from cardseg.plans.tables import PublishedTable


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_document_has_its_place(spark, data_root, folder):
    rows = sharded_documents(spark, f"{data_root}/{folder}").collect()
    texts = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    encoded = [(r["doc_id"], (r["text"] or "").encode()) for r in texts]
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter(
        (i, len(t) + 8, zlib.crc32(t)) for i, t in encoded
    )
    loads = Counter()
    for r in rows:
        loads[r["shard"]] += r["size"]
    assert set(loads) == set(range(24))
    largest = max(r["size"] for r in rows)
    assert max(loads.values()) - min(loads.values()) <= largest
    for shard in loads:
        places = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert places == list(range(len(places)))


def test_adding_shards_moves_slots_only_into_them():
    measured = [(slot, 1000 + slot * 37 % 500, 10) for slot in range(4096)]
    before = plan_slots(measured, 24)
    after = plan_slots(measured, 25, before)
    moved = [(a.shard, b.shard) for a, b in zip(before, after) if a.shard != b.shard]
    assert {to for _, to in moved} == {24} and len(moved) <= 4096 / 25 + 25
    # The first plan is even; an edited one stays within the tolerance of 1 % above the mean.
    mean = {id(plan): sum(s.bytes for s in plan) / shards for plan, shards in ((before, 24), (after, 25))}
    for plan, tolerance in ((before, 0.002), (after, 0.01)):
        loads = Counter()
        for slot in plan:
            loads[slot.shard] += slot.bytes
        assert max(loads.values()) <= (1 + tolerance) * mean[id(plan)]
    # Nothing moves while sizes stay even, and a removed shard's slots are dealt to the others.
    assert [s.shard for s in plan_slots(measured, 25, after)] == [s.shard for s in after]
    fewer = plan_slots(measured, 24, after)
    assert all(a.shard == b.shard for a, b in zip(after, fewer) if a.shard < 24)
    assert {s.shard for s in fewer} == set(range(24))


def test_odd_rows_and_map_versions(spark, tmp_path):
    rows = [(i, f"text {i}" * (i % 7), "a") for i in range(500)]
    rows += [(None, None, "b"), (None, "no id", "b"), (3, "newer text", "c"), (4, "x" * 200_000, "c"), (5, "text 5" * 5, "a")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, size STRING")
    maps = PublishedTable(spark, f"{tmp_path}/maps")
    first = shard_documents(docs, 4, maps, slots=64)
    assert first.columns == ["doc_id", "text", "size", "virtual_slot", "shard", "place"]
    before = first.collect()
    assert Counter((r["doc_id"], r["text"]) for r in before) == Counter(r[:2] for r in rows)
    assert len({r["shard"] for r in before if r["doc_id"] == 3}) == 1
    version = maps.latest()
    after = shard_documents(docs, 5, maps, slots=64).collect()
    assert maps.latest() > version
    held = {r["virtual_slot"]: r["shard"] for r in before}
    assert all(r["shard"] in (4, held[r["virtual_slot"]]) or r["size"] < 200_000 for r in after)
    write_shards(first, f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards").count() == len(rows)
    assert shard_documents(docs.limit(0), 4, PublishedTable(spark, f"{tmp_path}/none")).count() == 0
