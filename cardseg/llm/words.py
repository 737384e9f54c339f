"""Words of many texts at once, as arrays.

A word is a run of ASCII letters and digits and of all non-ASCII characters, unless the
caller names other characters; A-Z count as a-z. The functions take an Arrow column of
texts (as Spark hands it to a task) and work on its bytes with numpy: no Python object is
made per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at once: intermediate arrays stay in the processor's cache.
BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 3
_MASK = (1 << 64) - 1


class Words(NamedTuple):
    """Words in text order: a 64-bit hash each, and where in ``data`` they start and end."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # the words of text i are bounds[i] to bounds[i + 1]
    data: np.ndarray  # the texts' UTF-8 bytes, one after the other
    offsets: np.ndarray  # the bytes of text i are offsets[i] to offsets[i + 1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a one-to-one mapping)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


EACH_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def byte_values(word: np.ndarray) -> np.ndarray:
    """A random value per byte that ``word`` marks, equal for both cases of a letter; 0 for separators."""
    values = EACH_BYTE.copy()
    byte = np.arange(256)
    capitals = (byte >= ord("A")) & (byte <= ord("Z"))
    values[capitals] = values[byte[capitals] + 32]
    return np.where(word, values, np.uint64(0))


def word_bytes(digits: bool = True) -> np.ndarray:
    """Which bytes make words: ASCII letters, all of non-ASCII characters and, if wanted, digits."""
    byte = np.arange(256)
    letters = ((byte | 32) >= ord("a")) & ((byte | 32) <= ord("z")) & (byte < 128)
    return letters | (byte >= 128) | (digits & (byte >= ord("0")) & (byte <= ord("9")))


_VALUES = byte_values(word_bytes())


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK * 2)
            inverse = pow(_BASE, -1, 1 << 64)
            for name, base in (("up", _BASE), ("down", inverse)):
                steps = np.full(size, np.uint64(base))
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and each text's offsets in it; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array | pa.ChunkedArray, byte_value: np.ndarray = _VALUES) -> Words:
    """All words of ``texts``, made of the bytes that have a ``byte_value``."""
    data, offsets = text_bytes(texts)
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at = 0
    while at < len(data):
        stop = min(at + BLOCK, len(data))
        while stop < len(data) and byte_value[data[stop]]:  # a block ends before a separator
            following = np.flatnonzero(byte_value[data[stop : stop + BLOCK]] == 0)
            stop = stop + int(following[0]) if len(following) else min(stop + BLOCK, len(data))
        parts.append(_block_words(byte_value[data[at:stop]], at, offsets))
        at = stop
    hashes, starts, ends = (
        (np.concatenate(x) for x in zip(*parts))
        if parts
        else (np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))
    )
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def _block_words(values: np.ndarray, at: int, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = np.zeros(len(values) + 2, dtype=bool)
    inside[1:-1] = values != 0
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    # A text's end also ends its last word.
    cuts = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, at + len(values), "left")] - at
    opens[cuts] = inside[1:-1][cuts]
    closes[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return run_hashes(values, starts, ends), starts + at, ends + at


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the ``values`` from each start to its end."""
    up, down = _Powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def rolled(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` hashes in a row."""
    runs = np.zeros(max(len(hashes) - n + 1, 0), dtype=np.uint64)
    for i in range(n):
        runs = runs * np.uint64(_BASE) + hashes[i : i + len(runs)]
    return runs


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words and each text's bounds in them.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    bounds = words.bounds
    counts = np.diff(bounds)
    per_text = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(per_text)])
    hashes, runs = words.hashes, rolled(words.hashes, n)
    first = np.repeat(bounds[:-1] - out_bounds[:-1], per_text) + np.arange(out_bounds[-1])
    result = np.empty(out_bounds[-1], dtype=np.uint64)
    short = np.repeat(counts < n, per_text)
    result[~short] = runs[first[~short]]
    for i in np.flatnonzero((counts < n) & (counts > 0)):
        value = 0
        for h in hashes[bounds[i] : bounds[i + 1]].tolist():
            value = (value * _BASE + h) & _MASK
        result[out_bounds[i]] = value ^ int(counts[i])
    return mix(result), out_bounds
