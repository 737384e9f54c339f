"""Token files read back against the tokenizer's own output."""

import os
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cardseg.llm.token_files import Encoder, map_file, read_token_files, tokenized_documents, write_token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded(texts):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


def test_round_trip_with_odd_rows(spark, tmp_path):
    long = "many words here. " * 50_000
    docs = [(3, "b", "x"), (None, "none", "x"), (1, None, None), (2, "", "x"), (3, "a", "x"), (-5, long, "x"), (3, "b", "x")]
    folder = f"file://{tmp_path}/set"
    write_token_files(spark.createDataFrame(docs, "doc_id LONG, text STRING, start STRING"), folder, VOCABULARY, end_id=2)
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    order = [(None, "none"), (-5, long), (1, None), (2, ""), (3, "a"), (3, "b"), (3, "b")]
    assert [r["doc_id"] for r in rows] == [i for i, _ in order]
    want = encoded([t for _, t in order])
    assert [np.frombuffer(r["token_ids"], "<u4").tolist() for r in rows] == want
    assert [r["start"] for r in rows] == np.cumsum([0, *map(len, want)]).tolist()[:-1]
    parts = sorted(spark.read.parquet(f"{folder}/parts").collect(), key=lambda r: r["part"])
    flat = np.concatenate([map_file(folder, f"{p['name']}.tokens", "<u2") for p in parts])
    assert flat.tolist() == sum(want, [])


def test_pieces_give_the_ids_of_whole_texts():
    texts = ["a1b2", "c\u0301a\u0300! \u00c0", "it'll, don't", "e.g.\u00a0x", "\u01c4 \u0130stanbul STRASSE", "x's,'s y--z", "  a\n\n b\tc "]
    texts += ["A<|endoftext|>b <|ENDOFTEXT|>", "a\u200db", "\u0915\u093f!", "\x1c x\x1cy", "", "\u0391\u03a3 \u03b1\u03c2"]
    with open(VOCABULARY, encoding="utf-8") as f:
        ids, sizes = Encoder(f.read()).encode(pa.array(texts), 2)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == encoded(texts)


def test_letters_that_become_letter_and_mark_before_punctuation():
    changed = [c for c in map(chr, range(0x30000)) if c.isalpha() and unicodedata.normalize("NFC", c).lower() != c]
    texts = ["CUMHUR\u0130YET\u0130, x", "\u09df. \u095c! \ufb2a?", *[f"a{c}, {c}1 {c}.b" for c in changed]]
    with open(VOCABULARY, encoding="utf-8") as f:
        ids, sizes = Encoder(f.read()).encode(pa.array(texts), 2)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == encoded(texts)


def test_empty_table(spark, tmp_path):
    folder = f"file://{tmp_path}/set"
    write_token_files(spark.createDataFrame([], "doc_id LONG, text STRING"), folder, VOCABULARY, end_id=2)
    assert read_token_files(spark, folder).count() == 0


def test_documents_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()
    want, start = [], 0
    for doc, ids in zip(docs, encoded([d["text"] for d in docs])):
        want.append((doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, tokenized_documents(spark, sf0001).collect())) == want
