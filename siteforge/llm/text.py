"""Byte-level helpers for Arrow batches of documents: bounded pieces, word positions and shingle hashes.

Texts are handled as UTF-8 bytes, so the cost per byte is that of a few numpy passes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = b" \t\n\x0b\x0c\r"
#: Lower-cases A-Z and leaves every other byte alone, so the bytes of longer code points stay as they are.
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

_ODD = np.uint64(0x9E3779B97F4A7C15)
_NOT_BLANK = np.array([b not in BLANKS for b in range(256)])


def pieces(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a piece hold at most ``max_bytes``, or are one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def beside(docs: DataFrame, text_col: str) -> Column:
    """All columns but the text as one struct, so that their names cannot clash with an operator's own."""
    return F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != text_col)).alias("row")


def as_bytes(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8; null counts as empty."""
    return pc.fill_null(column, "").cast(pa.large_binary()).to_pylist()


def word_symbols(texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """The words of every text, split at blanks; a number for each word that only the same word of the same text shares; and the place
    of every text's first word among all words."""
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    codes = pa.array(chain.from_iterable(words), pa.large_binary()).dictionary_encode()
    numbers = codes.indices.to_numpy().astype(np.int64) + np.repeat(np.arange(len(texts)), sizes) * (len(codes.dictionary) + 1)
    return words, numbers, np.concatenate(([0], np.cumsum(sizes)))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PrefixHashes:
    """Polynomial prefix hashes modulo 2**64 of a byte string: the hash of any substring takes two look-ups."""

    _symbols = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    _powers = _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        cls = type(self)
        if len(cls._powers) < len(data) + 1:
            base = 0xD1342543DE82EF95
            for name, factor in (("_powers", base), ("_inverse", pow(base, -1, 1 << 64))):
                steps = np.full(len(data) + 1, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._symbols[data] * self._powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self._inverse[starts])


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its runs of ``size`` words; words are split at blanks and
    A-Z counts as a-z. A text of fewer words has one run, a text without words none."""
    joined = np.frombuffer(b"\n".join(texts).translate(LOWER) + b"\n", np.uint8)
    inside = _NOT_BLANK[joined]
    turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        turns = np.concatenate(([0], turns))
    words = PrefixHashes(joined).of(turns[::2], turns[1::2])
    starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    first = np.searchsorted(turns[::2], starts)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs = runs * _ODD + words[k : k + len(runs)]
    runs = mix(runs)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        else:
            whole = np.full(int(b > a), b - a, np.uint64)
            for word in words[a:b]:
                whole = mix(whole * _ODD + word)
            sets.append(whole)
    return sets


def _digest_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group, digest = None, None
    for batch in batches:
        for of, line in zip(batch.column("id").to_pylist(), as_bytes(batch.column("line"))):
            if digest is None or of != group:
                if digest is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([group], batch.schema.field("id").type), pa.array([digest.hexdigest()])], ["id", "sha256"])
                group, digest = of, hashlib.sha256(line)
            else:
                digest.update(b"\n" + line)
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([group], batch.schema.field("id").type), pa.array([digest.hexdigest()])], ["id", "sha256"])


def digest_groups(lines: DataFrame) -> DataFrame:
    """``id`` and the SHA-256 of its ``line`` values by ``place``, joined by line ends. Lines are read one after the other, so a large group takes
    no more memory than a small one."""
    placed = lines.select("id", "place", "line").repartition("id").sortWithinPartitions("id", "place").select("id", "line")
    return placed.mapInArrow(_digest_groups, f"id {placed.schema['id'].dataType.simpleString()}, sha256 string")
