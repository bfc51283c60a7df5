"""Reversible removal of lines that many documents share.

A ``LineIndex`` keeps an exact table of how many documents hold each line. Lines at or above the threshold are also in sharded
cuckoo filters, which unlike Bloom filters can forget a line again. Adding documents raises counts, removing documents lowers
them, and only lines that cross the threshold touch the filters. A document's lines are first looked up in the filters; the
few hits are confirmed in the table.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteforge.llm.store import stored
from siteforge.llm.text import BLANKS, LOWER, as_bytes, beside, pieces
from siteforge.session import ship_package

#: Keys that a filter shard is planned for, buckets of a shard and entries of a bucket.
SHARD_KEYS, BUCKETS, SLOTS = 100_000, 1 << 15, 4
#: Filters are sent to all tasks up to this size; beyond it lines are looked up in the exact table alone.
MAX_FILTER_BYTES = 64 << 20


def line_keys(text: bytes) -> list[bytes | None]:
    """A 16-byte key per line of a text, equal for lines that differ in outer blanks or ASCII case only; None for blank lines."""
    lines = (line.strip(BLANKS) for line in text.translate(LOWER).split(b"\n"))
    return [hashlib.md5(line, usedforsecurity=False).digest() if line else None for line in lines]


class CuckooFilter:
    """A set of 16-byte keys that may hold a few keys too many, never one too few. Keys can be removed again."""

    def __init__(self, data: bytes | None = None, overflow: bytes = b""):
        self.table = np.frombuffer(data, np.uint16).reshape(BUCKETS, SLOTS).copy() if data else np.zeros((BUCKETS, SLOTS), np.uint16)
        #: Pairs of a bucket and a print that found no room.
        self.overflow = Counter(map(tuple, np.frombuffer(overflow, np.uint16).reshape(-1, 2).tolist()))

    @staticmethod
    def places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First bucket, second bucket and non-zero print of keys given as rows of 8 16-bit numbers."""
        prints = np.maximum(keys[:, 1], 1)
        first = keys[:, 0] % np.uint16(BUCKETS)
        return first, first ^ CuckooFilter._step(prints), prints

    @staticmethod
    def _step(prints):
        return ((prints.astype(np.uint32) * np.uint32(0x5BD1E995)) >> np.uint32(17)).astype(np.uint16) % np.uint16(BUCKETS)

    def add(self, keys: np.ndarray) -> None:
        for first, second, mark in zip(*(x.tolist() for x in self.places(keys))):
            place = first if (self.table[first] == 0).any() else second
            for turn in range(500):
                free = np.flatnonzero(self.table[place] == 0)
                if len(free):
                    self.table[place, free[0]] = mark
                    break
                self.table[place, turn % SLOTS], mark = mark, int(self.table[place, turn % SLOTS])
                place ^= int(self._step(np.array([mark]))[0])
            else:
                self.overflow[min(place, place ^ int(self._step(np.array([mark]))[0])), mark] += 1

    def remove(self, keys: np.ndarray) -> None:
        for first, second, mark in zip(*(x.tolist() for x in self.places(keys))):
            for place in (first, second):
                held = np.flatnonzero(self.table[place] == mark)
                if len(held):
                    self.table[place, held[0]] = 0
                    break
            else:
                self.overflow[min(first, second), mark] -= 1

    def holds(self, keys: np.ndarray) -> np.ndarray:
        first, second, prints = self.places(keys)
        found = ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)
        for low, mark in +self.overflow:
            found |= (np.minimum(first, second) == low) & (prints == mark)
        return found

    def packed(self) -> tuple[bytes, bytes]:
        return self.table.tobytes(), np.array(list(self.overflow.elements()), np.uint16).tobytes()


def _as_rows(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint16).reshape(-1, 8)


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text", 16 << 20):
        counts = Counter(key for text in as_bytes(piece.column("text")) for key in set(line_keys(text)) if key)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["key", "docs"])


def _update_filter(old: pa.Table, changes: pa.Table) -> pa.Table:
    held = old.to_pylist()
    shard = held[0]["shard"] if held else changes.column("shard")[0].as_py()
    cuckoo = CuckooFilter(held[0]["data"], held[0]["overflow"]) if held else CuckooFilter()
    for enters, apply in ((False, cuckoo.remove), (True, cuckoo.add)):
        apply(_as_rows(changes.filter(pc.equal(changes.column("enters"), enters)).column("key").to_pylist()))
    data, overflow = cuckoo.packed()
    return pa.table({"shard": pa.array([shard], pa.int32()), "data": pa.array([data], pa.binary()), "overflow": pa.array([overflow], pa.binary())})


def _suspects(filters, shards: int):
    """Look every line up in the filters (all of them pass without any) and return each document's hits."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuckoos = {shard: CuckooFilter(data, overflow) for shard, data, overflow in filters.value} if filters else None
        for piece in pieces(batches, "text", 8 << 20):
            rows = [(row, place, key) for row, text in enumerate(as_bytes(piece.column("text"))) for place, key in enumerate(line_keys(text)) if key]
            if rows and cuckoos is not None:
                keys = _as_rows([key for _, _, key in rows])
                shard, found = keys[:, 7] % shards, np.zeros(len(rows), bool)
                for s, cuckoo in cuckoos.items():
                    own = np.flatnonzero(shard == s)
                    found[own] = cuckoo.holds(keys[own])
                rows = [rows[k] for k in np.flatnonzero(found)]
            owners = pa.array([row for row, _, _ in rows], pa.int64())
            yield pa.RecordBatch.from_arrays([piece.column("id").take(owners), piece.column("print").take(owners), pa.array([p for _, p, _ in rows], pa.int32()),
                                              pa.array([k for _, _, k in rows], pa.binary())], ["id", "print", "place", "key"])

    return look_up


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, dropped = [], [], []
        for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
            lines, gone = (text or "").split("\n"), set(places or ())
            counts.append(len(lines))
            dropped.append(len(gone))
            texts.append("\n".join(line for k, line in enumerate(lines) if k not in gone) if gone else text)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
                                         ["row", "kept_text", "n_lines", "n_dropped"])


class LineIndex:
    """Counts of the documents that hold each line, open to additions and removals.

    A line counts once per document row. Lines are compared without outer ASCII blanks and with A-Z as a-z; blank lines are not
    counted. ``min_docs`` is the number of documents from which on a line is dropped.
    """

    def __init__(self, spark: SparkSession, min_docs: int = 10):
        ship_package(spark)
        self.spark, self.min_docs, self.shards = spark, min_docs, 1
        self.counts = spark.createDataFrame([], "key binary, docs long")
        self.filters = spark.createDataFrame([], "shard int, data binary, overflow binary")

    def add(self, docs: DataFrame, text_col: str = "text") -> LineIndex:
        return self._change(docs, text_col, 1)

    def remove(self, docs: DataFrame, text_col: str = "text") -> LineIndex:
        """Take back documents that were added; their lines count as if the documents had never come."""
        return self._change(docs, text_col, -1)

    def _change(self, docs: DataFrame, text_col: str, sign: int) -> LineIndex:
        found = docs.select(F.col(text_col).alias("text")).mapInArrow(_count_lines, "key binary, docs long")
        both = self.counts.select("key", "docs", F.lit(0).alias("change")).unionByName(found.select("key", F.lit(0).alias("docs"), (F.col("docs") * sign).alias("change")))
        merged = both.groupBy("key").agg(F.sum("docs").alias("was"), F.sum("change").alias("change")).select("key", "was", (F.col("was") + F.col("change")).alias("docs"))
        merged = stored(merged.where("docs > 0 or was > 0"), "line-counts")
        common = merged.where(F.col("docs") >= self.min_docs)
        shards = 1
        while shards * SHARD_KEYS < common.count():
            shards *= 2
        shard = F.pmod(F.conv(F.hex(F.concat(F.substring("key", 16, 1), F.substring("key", 15, 1))), 16, 10).cast("int"), F.lit(shards)).alias("shard")
        if shards == self.shards:
            crossed = (F.col("docs") >= self.min_docs) != (F.col("was") >= self.min_docs)
            changes, old = merged.where(crossed), self.filters
        else:
            changes, old = common, self.filters.limit(0)
        changes = changes.select(shard, "key", (F.col("docs") >= self.min_docs).alias("enters"))
        self.filters = stored(old.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(_update_filter, self.filters.schema), "line-filters")
        self.counts, self.shards = merged.where("docs > 0").select("key", "docs"), shards
        return self

    def clean(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Drop every line that at least ``min_docs`` counted documents hold.

        Returns one row per input row: ``row`` (a struct of its other columns, so that no name can clash), ``kept_text``, ``n_lines`` before
        dropping and ``n_dropped``. Null and empty texts have one empty line and stay as they are.
        """
        small = self.shards * BUCKETS * SLOTS * 2 <= MAX_FILTER_BYTES
        filters = self.spark.sparkContext.broadcast([tuple(r) for r in self.filters.collect()]) if small else None
        rows = docs.select(beside(docs, text_col), F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("print"))
        id_type = rows.schema["id"].dataType.simpleString()
        hits = rows.select("id", "print", "text").mapInArrow(_suspects(filters, self.shards), f"id {id_type}, print long, place int, key binary")
        gone = hits.join(self.counts.where(F.col("docs") >= self.min_docs).select("key"), "key")
        # A document's own lines bound the list; equal rows share one.
        gone = gone.groupBy(F.col("id").alias("of_id"), F.col("print").alias("of_print")).agg(F.collect_set("place").alias("places"))
        marked = rows.join(gone, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("print") == F.col("of_print")), "left").select("row", "text", "places")
        schema = f"row {rows.schema['row'].dataType.simpleString()}, kept_text string, n_lines long, n_dropped long"
        return marked.mapInArrow(_drop_lines, schema)
