"""Token ids as flat binary files that a trainer can memory-map.

A token set is a folder of parts. Each part holds documents in ascending id order:

* ``<part>.tokens``: the token ids of all its documents, one after the other, as
  little-endian unsigned integers of 2 bytes, or 4 if the vocabulary needs them;
* ``<part>.offsets``: 64-bit offsets (in tokens) of its documents, plus the end;
* ``<part>.ids``: the documents' 64-bit ids;

and the table ``parts`` names the parts in order, with each one's first position in
the whole set: the prefix sum of the sizes before it. A task writes its part under a
name of its own attempt, so a repeated or speculative attempt never spoils a part that
the table names.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardseg.llm.workspace import send_package
from cardseg.session import new_run_dir
from cardseg.sources.tables import read_table

PARTS_SCHEMA = (
    "part INT, name STRING, width INT, docs LONG, null_ids LONG, tokens LONG, first_doc LONG, first_token LONG"
)
# Bytes of text or tokens handled at once.
GROUP_CHARS = 1 << 21


# Pieces whose ids a worker remembers while it runs a task, about 200 MB, and from one task to
# the next, when other jobs need the memory.
KNOWN_PIECES = 1_000_000
KEPT_PIECES = 100_000


class Encoder:
    """Token ids of whole texts, encoding each distinct piece of text only once.

    Valid for word-level tokenizers: those that drop white space, and join a letter only with
    letters, marks and apostrophes after it. There, the ids of a text are those of its pieces,
    in order. Texts repeat their words so often that this is many times faster than encoding
    every occurrence.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_str(definition)
        self.lowers = '"Lowercase"' in definition  # then the case of A-Z makes no new piece
        # Special tokens in a text are found as they are written, so they must stay in one piece.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        inner = "".join(re.escape(c) for c in sorted({c for t in self.special for c in t if not c.isalnum()}))
        self.after_letter = rf"([^\PL{self._marked_letters()}])([^\pL\pM\s'{inner}])"
        self.known: dict[str, int] = {}
        self._forget()

    def _marked_letters(self) -> str:
        """Letters that the tokenizer turns into a letter and a mark; it joins the mark with punctuation after it."""
        normalizer = self.tokenizer.normalizer
        letters = [c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c)[0] == "L"]
        turned = letters if normalizer is None else map(normalizer.normalize_str, letters)
        return "".join(c for c, t in zip(letters, turned) if t and unicodedata.category(t[-1])[0] != "L")

    def _forget(self) -> None:
        self.known.clear()
        self.ids = np.empty(1 << 16, dtype=np.uint32)  # of all known pieces, one after the other
        self.ends = np.zeros(1, dtype=np.int64)

    def trim(self) -> None:
        """Keep the pieces that came first, which are the most frequent ones, and free the others."""
        kept = min(len(self.known), KEPT_PIECES)
        self.known = dict(islice(self.known.items(), kept))
        self.ends = self.ends[: kept + 1].copy()
        self.ids = self.ids[: max(1 << 16, int(self.ends[-1]))].copy()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and the number of ids per text."""
        texts = pc.replace_substring_regex(texts, self.after_letter, r"\1 \2")
        if self.lowers:
            lower = pc.ascii_lower(texts)
            for special in self.special:
                lower = pc.if_else(pc.match_substring(lower, special, ignore_case=True), texts, lower)
            texts = lower
        pieces = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = pieces.flatten().dictionary_encode()
        places = self._places(coded.dictionary.to_pylist())
        order = places[coded.indices.to_numpy()]
        firsts, sizes = self.ends[order], self.ends[order + 1] - self.ends[order]
        # The end of a text is one more id, after its pieces.
        text_ends = np.asarray(pieces.offsets)[1:] - pieces.offsets[0].as_py()
        n_ids = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.ids[np.repeat(firsts - n_ids[:-1], sizes) + np.arange(n_ids[-1])]
        flat = np.insert(flat, n_ids[text_ends], end_id)
        return flat, np.diff(n_ids[text_ends], prepend=0) + 1

    def _places(self, pieces: list[str]) -> np.ndarray:
        """The numbers of ``pieces`` among the known ones, after encoding the new ones."""
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > KNOWN_PIECES:
            self._forget()
            new = pieces
        for at in range(0, len(new), 4096):
            part = new[at : at + 4096]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            ends = self.ends[-1] + np.cumsum([len(x) for x in found])
            if ends[-1] > len(self.ids):
                self.ids = np.resize(self.ids, 2 * int(ends[-1]))
            self.ids[self.ends[-1] : ends[-1]] = list(chain.from_iterable(found))
            self.known.update(zip(part, range(len(self.ends) - 1, len(self.ends) - 1 + len(part))))
            self.ends = np.concatenate([self.ends, ends])
        return np.fromiter(map(self.known.__getitem__, pieces), dtype=np.int64, count=len(pieces))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """Built once in each Python worker."""
    return Encoder(definition)


def _groups(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in runs of about ``GROUP_CHARS`` bytes; a longer text is a run of its own."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + GROUP_CHARS, "right")))
        yield texts.slice(at, stop - at)
        at = stop


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise ``docs`` and write them to ``folder``; the table of parts.

    The tokenizer must be a word-level one (see :class:`Encoder`). Each
    text is encoded whole, without special tokens, and followed by ``end_id``. A null
    or empty text is ``end_id`` alone. Documents are ordered by id, null ids first (read
    back as null), rows of equal id by text. Other columns are ignored. An empty table
    gives a set without parts.
    """
    spark = docs.sparkSession
    send_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())  # a vocabulary file, a few MB
    width = 2 if max(Tokenizer.from_file(tokenizer_file).get_vocab_size() - 1, end_id) < 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        store.create_dir(root)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        encoder = _encoder(definition.value)
        docs = null_ids = tokens = 0
        streams = {}
        for batch in batches:
            if not streams:
                streams = {x: store.open_output_stream(f"{root}/{name}.{x}") for x in ("tokens", "offsets", "ids")}
            ids = batch.column("id")
            null_ids += ids.null_count
            streams["ids"].write(ids.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            for group in _groups(batch.column("text").fill_null("")):
                ids, sizes = encoder.encode(group, end_id)
                streams["tokens"].write(ids.astype(f"<u{width}").tobytes())
                streams["offsets"].write((tokens + np.cumsum(sizes) - sizes).astype("<i8").tobytes())
                tokens += len(ids)
                docs += len(group)
        if streams:
            streams["offsets"].write(np.array([tokens], dtype="<i8").tobytes())
            for stream in streams.values():
                stream.close()
            row = {"part": part, "name": name, "width": width, "docs": docs, "null_ids": null_ids, "tokens": tokens}
            encoder.trim()
            yield pa.RecordBatch.from_pylist([row], schema=written)

    written = pa.schema([("part", pa.int32()), ("name", pa.string()), ("width", pa.int32())])
    for name in ("docs", "null_ids", "tokens"):
        written = written.append(pa.field(name, pa.int64()))
    parts = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange(F.col("id").asc_nulls_first())
        .sortWithinPartitions(F.col("id").asc_nulls_first(), "text")
        .mapInArrow(write, ", ".join(PARTS_SCHEMA.split(", ")[:6]))
        .collect()  # one row per part
    )
    parts.sort(key=lambda r: r["part"])
    bases = zip(*(accumulate([r[c] for r in parts], initial=0) for c in ("docs", "tokens")))
    rows = [(*r, *base) for r, base in zip(parts, bases)]
    spark.createDataFrame(rows, PARTS_SCHEMA).coalesce(1).write.parquet(f"{folder}/parts")
    return spark.read.schema(PARTS_SCHEMA).parquet(f"{folder}/parts")


def map_file(folder: str, name: str, dtype: str) -> np.ndarray:
    """A file of the set as an array: memory-mapped on a local or mounted disk, else read."""
    store, root = pafs.FileSystem.from_uri(folder)
    path = f"{root}/{name}"
    if store.get_file_info(path).size == 0:
        return np.empty(0, dtype=dtype)
    if isinstance(store, pafs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with store.open_input_stream(path) as stream:
        return np.frombuffer(stream.read(), dtype=dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token set: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` counts the tokens of all documents before; ``token_ids`` are little-endian
    unsigned 32-bit integers, whatever width the files use. Each part is read by one task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                tokens = map_file(folder, f"{part['name']}.tokens", f"<u{part['width']}")
                offsets = map_file(folder, f"{part['name']}.offsets", "<i8")
                ids = map_file(folder, f"{part['name']}.ids", "<i8")
                at = 0
                while at < part["docs"]:
                    stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + GROUP_CHARS, "right")) - 1)
                    stop = min(stop, part["docs"])
                    wide = tokens[offsets[at] : offsets[stop]].astype("<u4")
                    bounds = ((offsets[at : stop + 1] - offsets[at]) * 4).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids[at:stop], mask=np.arange(at, stop) < part["null_ids"]),
                            pa.array(offsets[at:stop] + part["first_token"]),
                            pa.array(np.diff(offsets[at : stop + 1])),
                            pa.LargeBinaryArray.from_buffers(
                                pa.large_binary(), stop - at, [None, pa.py_buffer(bounds), pa.py_buffer(wide)]
                            ).cast(pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "token_ids"],
                    )
                    at = stop

    send_package(spark)
    parts = spark.read.schema(PARTS_SCHEMA).parquet(f"{folder}/parts")
    return parts.repartition(max(1, parts.count())).mapInArrow(
        read, "doc_id LONG, start LONG, n_tokens LONG, token_ids BINARY"
    )


def tokenized(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as a new token set and describe each document from what the files hold.

    The vocabulary file lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "token_files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(docs, folder, vocabulary, end_id=2)
    read = read_token_files(spark, folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and check sum of every document in a newly written token set."""
    return tokenized(read_table(spark, data_dir, "documents"))
