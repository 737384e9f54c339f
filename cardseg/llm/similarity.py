"""Exact Jaccard links between texts, from MinHash candidates.

Shared by the operators that look for near copies. They differ in how they choose
colliding texts; from there on the steps are the same:

1. texts that share a bucket are compared by their MinHash signatures, and the
   similar ones are tied into loose groups;
2. within each loose group, the shingle sets themselves are compared, every pair once.

No pair is ever a row: a task gives one row per text, with its number of links and one
text it is linked to. A bucket or group that is too large for a task is cut into blocks,
and each two blocks meet in a task of their own, so none of its pairs is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardseg.llm.components import components
from cardseg.llm.words import Words, mix, shingles, split_words
from cardseg.llm.workspace import Workspace

# Texts, and bytes of text, of one block.
BLOCK_TEXTS = 1024
BLOCK_BYTES = 4 << 20
# How far a signature may fall below the wanted similarity: over 5 standard errors of 128 values.
SLACK = 0.2


def text_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each text's word sequence; 0 for texts without words."""
    place = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(words.bounds[:-1], np.diff(words.bounds)).astype(np.uint64)
    keys = []
    for salt in (0x243F6A8885A308D3, 0x13198A2E03707344):
        placed = mix(words.hashes + (place + np.uint64(1)) * np.uint64(salt))
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(placed, dtype=np.uint64)])
        keys.append((sums[words.bounds[1:]] - sums[words.bounds[:-1]]).view(np.int64))
    return keys[0], keys[1]


def signatures(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """MinHash signatures (texts x size, 32-bit) of shingle sets; texts without shingles get zeros."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    result = np.zeros((len(bounds) - 1, size), dtype=np.uint32)
    filled = np.flatnonzero(np.diff(bounds))
    if not len(filled):
        return result
    rng = np.random.default_rng(20_260_701)
    factors = rng.integers(0, 1 << 31, size, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, size, dtype=np.uint32)
    starts = bounds[:-1][filled]
    for i in range(size):
        turned = values * factors[i]
        turned ^= turned >> np.uint32(15)
        result[filled, i] = np.minimum.reduceat(turned * factors[-1 - i] + shifts[i], starts)
    return result


def sketched(
    docs: DataFrame, n: int, size: int, buckets: Callable[[np.ndarray], np.ndarray], id_col: str, text_col: str, min_words: int = 1
) -> DataFrame:
    """(id, k1, k2, n_bytes, buckets, sketch) of every text of at least ``min_words`` words.

    ``k1`` and ``k2`` identify the word sequence, ``buckets`` are 64-bit names of the
    buckets that ``buckets`` derives from the signatures, ``sketch`` is one byte of each
    signature value. Shorter texts have null buckets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                words = split_words(batch.column("text"))
                k1, k2 = text_keys(words)
                signature = signatures(*shingles(words, n), size)
                named = buckets(signature)
                short = np.diff(words.bounds) < min_words
                offsets = np.arange(len(named) + 1, dtype=np.int32) * named.shape[1]
                sketch = [row.tobytes() for row in signature.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        pa.array(k1),
                        pa.array(k2),
                        pa.array(np.diff(words.offsets)),
                        pa.ListArray.from_arrays(offsets, pa.array(named.ravel()), mask=pa.array(short)),
                        pa.array(sketch, pa.binary(), mask=short),
                    ],
                    names=["id", "k1", "k2", "n_bytes", "buckets", "sketch"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, k1 LONG, k2 LONG, n_bytes LONG, buckets ARRAY<LONG>, sketch BINARY"
    )


def slices(batch: pa.RecordBatch, text_col: str = "text", most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes of text each, to bound memory."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def in_blocks(members: DataFrame, group: str, n_bytes: str | None = None) -> DataFrame:
    """``members`` of groups of at least two, dealt to (group, left, right) block pairs, sorted.

    Small groups are one block (0, 0). In a larger one, every member joins its block's
    pair with each other block. ``block`` tells a member's own block.
    """
    weight = F.sum(n_bytes) if n_bytes else F.lit(0)
    sizes = members.groupBy(group).agg(F.count("*").alias("held"), weight.alias("weight")).where("held > 1")
    blocks = F.ceil(F.greatest(F.col("held") / BLOCK_TEXTS, F.col("weight") / BLOCK_BYTES)).cast("int")
    dealt = members.join(sizes.select(group, blocks.alias("blocks")), group)
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    key = [group, "left", "right"]
    return (
        dealt.select(
            *members.columns, "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")
        )
        .repartition(*key)
        .sortWithinPartitions(*key)
    )


def _whole_groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups of a sorted partition, with the groups' bounds."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = _starts(pa.Table.from_batches([batch]), key)
        if rest and all(rest[-1].column(k)[-1] == batch.column(k)[0] for k in key):
            cut = starts[1] if len(starts) > 1 else None
        else:
            cut = 0
        if cut is None:
            rest.append(batch)
            continue
        done = rest + ([batch.slice(0, cut)] if cut else [])
        if len(starts) > 1 and starts[-1] > cut:
            done.append(batch.slice(cut, starts[-1] - cut))
            cut = starts[-1]
        if done:
            table = pa.Table.from_batches(done)
            yield table, np.append(_starts(table, key), table.num_rows)
        rest = [batch.slice(cut)]
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, np.append(_starts(table, key), table.num_rows)


def _starts(table: pa.Table, key: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for k in key:
        values = table.column(k).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _tied(alike: Callable[[int, np.ndarray], np.ndarray], count: int) -> np.ndarray:
    """The first member each member is tied to, directly or over others."""
    root = np.full(count, -1)
    for first in range(count):
        if root[first] >= 0:
            continue
        root[first] = first
        reached = [first]
        while reached:
            open_ones = np.flatnonzero(root < 0)
            if not len(open_ones):
                return root
            found = open_ones[alike(reached.pop(), open_ones)]
            root[found] = first
            reached.extend(found.tolist())
    return root


def _loose_edges(members: DataFrame, threshold: float) -> DataFrame:
    """Edges (a, b) that tie members (bucket, id, sketch) with similar signatures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _whole_groups(batches, ["bucket", "left", "right"]):
            ids = table.column("id").to_numpy()
            sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
            least = threshold * sketch.shape[1]
            a, b = [], []
            # Most buckets hold two texts: all of these at once.
            twos = bounds[:-1][np.diff(bounds) == 2]
            twos = twos[(sketch[twos] == sketch[twos + 1]).sum(1) >= least]
            a.append(ids[twos]), b.append(ids[twos + 1])
            for start, end in zip(bounds[:-1], bounds[1:]):
                if end - start > 2:
                    own = sketch[start:end]
                    root = _tied(lambda i, rest: (own[rest] == own[i]).sum(1) >= least, end - start)
                    tied = np.flatnonzero(root != np.arange(end - start))
                    a.append(ids[start:end][tied]), b.append(ids[start:end][root[tied]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return in_blocks(members, "bucket").select("bucket", "left", "right", "id", "sketch").mapInArrow(run, "a LONG, b LONG")


def jaccard(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Exact Jaccard similarity of every two shingle sets."""
    count = len(bounds) - 1
    owner = np.repeat(np.arange(count), np.diff(bounds))
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    once = np.ones(len(hashes), dtype=bool)
    once[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[once], owner[once]
    sizes = np.bincount(owner, minlength=count)
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = hashes[1:] != hashes[:-1]
    number = np.cumsum(first) - 1
    shared = np.bincount(number)[number] > 1  # what one text alone has adds to no overlap
    owner, number = owner[shared], np.cumsum(first & shared)[shared] - 1
    overlap = np.zeros((count, count), dtype=np.float64)
    most = int(number[-1]) + 1 if len(number) else 0
    width = max(1, min(most, (1 << 22) // count))
    for at in range(0, most, width):
        a, b = np.searchsorted(number, [at, at + width])
        held = np.zeros((count, width), dtype=np.float32)
        held[owner[a:b], number[a:b] - at] = 1
        overlap += held @ held.T
    union = sizes[:, None] + sizes[None, :] - overlap
    return np.divide(overlap, union, out=np.zeros_like(overlap), where=union > 0)


def _verified(members: DataFrame, n: int, threshold: float) -> DataFrame:
    """(id, linked_to, n_links) of members (loose, id, text), one row per member and block pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _whole_groups(batches, ["loose", "left", "right"]):
            ids, block = table.column("id").to_numpy(), table.column("block").to_numpy()
            left, right = table.column("left").to_numpy(), table.column("right").to_numpy()
            linked, links = ids.copy(), np.zeros(len(ids), dtype=np.int64)
            for start, end in zip(bounds[:-1], bounds[1:]):
                similar = jaccard(*shingles(split_words(table.column("text").slice(start, end - start)), n)) >= threshold
                np.fill_diagonal(similar, False)
                if left[start] != right[start]:  # pairs within a block have a task of their own
                    own = block[start:end]
                    similar &= own[:, None] != own[None, :]
                root = _tied(lambda i, rest: similar[i, rest], end - start)
                linked[start:end] = ids[start:end][root]
                links[start:end] = similar.sum(1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(linked), pa.array(links)], names=["id", "linked_to", "n_links"]
            )

    dealt = in_blocks(members, "loose", "n_bytes").select("loose", "left", "right", "block", "id", "text")
    return dealt.mapInArrow(run, "id LONG, linked_to LONG, n_links LONG")


def linked_texts(
    texts: DataFrame, sketches: DataFrame, n: int, threshold: float, work: Workspace, repeated: bool = False
) -> DataFrame:
    """(id, class, n_links) of every text that is linked to another one.

    ``sketches`` are as from :func:`sketched`, one row per id; ``texts`` has (id, text) and may
    have more ids, and with ``repeated`` several rows per id. Two texts are linked if the Jaccard similarity of their shingles is at
    least ``threshold``; a class holds all that are linked, also over others, and is named by
    its smallest id.
    """
    named = sketches.select("id", F.explode("buckets").alias("bucket"))
    crowded = named.groupBy("bucket").agg(F.count("*").alias("held")).where("held > 1").select("bucket")
    members = named.join(crowded, "bucket", "left_semi").join(sketches.select("id", "sketch"), "id")
    loose = components(_loose_edges(members, threshold - SLACK), work, "loose")
    sized = loose.select(F.col("node").alias("id"), F.col("component").alias("loose")).join(
        sketches.select("id", "n_bytes"), "id"
    )
    members = sized.join(texts, "id")
    found = work.table("verified", _verified(members.dropDuplicates(["id"]) if repeated else members, n, threshold))
    classes = components(found.select(F.col("id").alias("a"), F.col("linked_to").alias("b")), work, "classes")
    return (
        found.groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
        .where("n_links > 0")
        .join(classes.select(F.col("node").alias("id"), F.col("component").alias("class")), "id")
        .select("id", "class", "n_links")
    )
