"""Benchmark decontamination: find runs of benchmark words in documents with Wu-Manber multi-pattern search.

Every window of 13 consecutive words of a benchmark item is a pattern. The search looks at the last bytes of the place where a
pattern could end: a shift table tells how far the next possible end is, and where it is none, a table of patterns by that
suffix gives the few strings to compare directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteforge.llm.text import as_bytes, pieces
from siteforge.session import ship_package

#: Benchmark text that one search holds; a larger benchmark is searched in several passes.
PASS_BYTES = 8 << 20
#: Lower-cases A-Z; digits, letters and every byte of a non-ASCII character belong to words, all else is a blank.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


class WuManber:
    """Finds all occurrences of many byte strings. Strings of similar length share tables, so that a few short ones
    don't cut the shifts of the others."""

    def __init__(self, patterns: set[bytes]):
        classes: dict[int, list[bytes]] = {}
        for pattern in patterns:
            classes.setdefault(min(len(pattern), 64).bit_length(), []).append(pattern)
        self.tables = []
        for group in classes.values():
            shortest = min(map(len, group))
            block = min(8, shortest)
            shift, ending = {}, {}
            for pattern in group:
                for end in range(block, shortest + 1):
                    part = pattern[end - block : end]
                    shift[part] = min(shortest - end, shift.get(part, shortest))
                ending.setdefault(pattern[shortest - block : shortest], []).append(pattern)
            self.tables.append((shortest, block, shift, ending))

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        for shortest, block, shift, ending in self.tables:
            end, most = shortest, shortest - block + 1
            while end <= len(text):
                part = text[end - block : end]
                step = shift.get(part, most)
                if not step:
                    start = end - shortest
                    for pattern in ending[part]:
                        if text.startswith(pattern, start):
                            yield start, pattern
                    step = 1
                end += step


def benchmark_windows(items: Iterator[tuple[str, bytes]], size: int) -> dict[bytes, set[str]]:
    """Every window of ``size`` words, between blanks, with the items that hold it. A shorter item is one window."""
    windows: dict[bytes, set[str]] = {}
    for item, text in items:
        words = words_of(text)
        for k in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(b" " + b" ".join(words[k : k + size]) + b" ", set()).add(item)
    return windows


def _search(windows, extend: bool):
    """One pass over the documents; ``extend`` adds to the hits of an earlier pass."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = windows.value
        matcher = WuManber(set(known))
        for piece in pieces(batches, "text", 16 << 20):
            counts, hits, items = [], [], []
            for row, text in enumerate(as_bytes(piece.column("text"))):
                words = words_of(text)
                plain, found, named = b" " + b" ".join(words) + b" ", set(), set()
                spaces = None
                for start, window in matcher.find(plain):
                    if spaces is None:
                        spaces = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
                    first = int(np.searchsorted(spaces, start))
                    found.update(range(first, first + window.count(b" ") - 1))
                    named |= known[window]
                if extend:
                    found.update(piece.column("hits")[row].as_py())
                    named.update(piece.column("items")[row].as_py())
                counts.append(len(words))
                hits.append(sorted(found))
                items.append(sorted(named))
            yield pa.RecordBatch.from_arrays([piece.column("row"), piece.column("text"), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                                              pa.array(items, pa.list_(pa.string()))], ["row", "text", "n_words", "hits", "items"])

    return search


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13, min_percent: int = 5, text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """Mark documents that repeat benchmark text.

    Returns one row per input row: ``row`` (a struct of all its columns, so that no name can clash), ``n_words``, ``hits`` (places of words inside
    benchmark windows), ``items`` (their items' ids as sorted strings) and ``contaminated``: some word is hit and hits make up at least
    ``min_percent`` percent of the words. Null and empty texts, on either side, have no words and match nothing. Items with a null id
    count under the name ``null``; items that share an id count as one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("null")).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    passes = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES))
    found = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    schema = f"row {found.schema['row'].dataType.simpleString()}, text string, n_words long, hits array<int>, items array<string>"
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        windows = spark.sparkContext.broadcast(benchmark_windows(((r.item, r.text.encode()) for r in part), size))
        found = found.mapInArrow(_search(windows, k > 0), schema)
    hit = F.size("hits")
    return found.select("row", "n_words", "hits", "items", ((hit > 0) & (100 * hit >= min_percent * F.col("n_words"))).alias("contaminated"))
