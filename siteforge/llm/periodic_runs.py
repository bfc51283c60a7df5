"""Stretches of words that repeat with a period, found by asking where blocks of words occur again nearby.

The suffixes of a text are sorted by prefix doubling. A block of 1, 2, 4, ... words that begins at a multiple of its length is then one range
of the suffix array. The places near a block where it occurs again form an arithmetic progression; its step is the distance to the
next occurrence, and a candidate for a period. A wavelet tree over the suffix array gives the next occurrence after or before a
block. In a run of at least four periods, each block that is at least as long as the period, but under twice as long, leads to that
period. Neighbouring blocks with one period are joined, and the words beside them show where the run begins and ends.

All texts of a batch are searched at once. The same word of another text is another symbol, so no match leaves its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteforge.llm.text import as_bytes, beside, pieces, word_symbols
from siteforge.session import ship_package

#: A run has this many periods and this many words at least.
PERIODS, WORDS = 4, 6
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repeated_blocks(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple]]:
    """The suffix array of the places whose symbol occurs often enough for a run, and for every block length up to ``longest`` the
    aligned blocks that occur again: their places and their ranges in that array."""
    _, number, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    at = np.flatnonzero(counts[number] >= PERIODS)
    slots, suffixes, base = np.arange(len(at)), np.empty(len(at), np.int64), len(at) + 1
    key = number[at] * base + 1
    lower = np.full(len(symbols) + longest + 1, -1)
    blocks, length = [], 1
    while len(at) and length <= longest:
        order = np.argsort(key, kind="stable")
        lower[at] = -1
        at, key = at[order], key[order]
        suffixes[slots] = at
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(first, len(key)))
        low, size = np.repeat(slots[first], sizes), np.repeat(sizes, sizes)
        # A block whose second half has no range any more is in no run.
        whole = key % base > 0
        again = whole & (size > 1) & (at % length == 0)
        blocks.append((length, at[again], low[again], (low + size)[again]))
        # In a run with a longer period than this length, each block of this length occurs three times.
        often = whole & (size > 2)
        at, slots, low = at[often], slots[often], low[often]
        lower[at] = low
        key = low * base + 1 + lower[at + length]
        length *= 2
    return suffixes, blocks


def _levels(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The levels of a wavelet tree, top down: a bit, and how many values before each place have it unset. A level is made when it is asked
    for, so that the tree takes no more memory than two levels."""
    for bit in reversed(range(int(values.max(initial=0)).bit_length())):
        unset = values >> bit & 1 == 0
        yield bit, np.concatenate(([0], np.cumsum(unset)))
        values = np.concatenate((values[unset], values[~unset]))


def neighbours(values: np.ndarray, low: np.ndarray, high: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each query the next smaller and the next larger value than ``x`` in ``values[low:high]``, which holds ``x`` once; -1 for none."""
    smaller, a, b = np.zeros_like(x), low, high
    for bit, zeros in _levels(values):
        a0, b0, one = zeros[a], zeros[b], x >> bit & 1 == 1
        smaller = smaller + np.where(one, b0 - a0, 0)
        a, b = np.where(one, zeros[-1] + a - a0, a0), np.where(one, zeros[-1] + b - b0, b0)
    wanted = np.concatenate((smaller - 1, smaller + 1))
    a, b = np.tile(low, 2), np.tile(high, 2)
    there = (wanted >= 0) & (wanted < b - a)
    rank, a, b = wanted[there], a[there], b[there]
    value = np.zeros_like(rank)
    for bit, zeros in _levels(values):
        a0, b0 = zeros[a], zeros[b]
        one = rank >= b0 - a0
        rank, value = np.where(one, rank - (b0 - a0), rank), value | one.astype(np.int64) << bit
        a, b = np.where(one, zeros[-1] + a - a0, a0), np.where(one, zeros[-1] + b - b0, b0)
    found = np.full(len(wanted), -1)
    found[there] = value
    return found[: len(x)], found[len(x) :]


def _extend(symbols: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Move both ends of stretches outwards while their period holds, by less than ``most`` words."""
    steps = np.arange(most)
    padded = np.concatenate((np.full(most, -1), symbols, np.full(most, -2)))
    left = (start + most - 1)[:, None] - steps
    right = (end + most)[:, None] + steps
    held = [padded[left] == padded[left + period[:, None]], padded[right] == padded[right - period[:, None]]]
    before, after = (np.where(h.all(axis=1), most, h.argmin(axis=1)) for h in held)
    return start - before, end + after


def find_runs(symbols: np.ndarray, longest: int) -> np.ndarray:
    """``start``, ``length`` and ``period`` of every run, one to a row, by start and period. No text has more than ``longest`` symbols."""
    suffixes, blocks = repeated_blocks(symbols, longest // 2)
    if not blocks:
        return np.zeros((0, 3), np.int64)
    sizes = [len(at) for _, at, _, _ in blocks]
    before, after = neighbours(suffixes, *(np.concatenate([b[i] for b in blocks]) for i in (2, 3, 1)))
    runs, ends = [], np.cumsum(sizes)
    for (length, at, _, _), stop, n in zip(blocks, ends, sizes):
        before_it, after_it = before[stop - n : stop], after[stop - n : stop]
        start = np.concatenate((np.where(before_it < 0, at, before_it), at))
        period = np.concatenate((np.where(before_it < 0, 0, at - before_it), np.where(after_it < 0, 0, after_it - at)))
        fits = (2 * period > length) & (period <= length)
        start, period = start[fits], period[fits]
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        new = np.append(True, (np.diff(period) != 0) | (np.diff(start) > length))[: len(start)]
        first = np.flatnonzero(new)
        start, period, end = start[first], period[first], start[np.append(first[1:], len(start))[: len(first)] - 1] + length + period[first]
        least = np.maximum(WORDS, PERIODS * period)
        likely = end - start + 2 * (length - 1) >= least
        start, end, period, least = (x[likely] for x in (start, end, period, least))
        start, end = _extend(symbols, start, end, period, length)
        runs.append(np.stack((start, end - start, period), axis=1)[end - start >= least])
    runs = np.concatenate(runs)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text", 1 << 19):
        words, symbols, first = word_symbols(as_bytes(piece.column("text")))
        runs = find_runs(symbols, int(np.diff(first).max(initial=0)))
        start, length, period = runs.T
        cover = np.zeros(len(symbols) + 1, np.int64)
        np.add.at(cover, start + period, 1)
        np.add.at(cover, start + length, -1)
        kept = np.cumsum(cover)[:-1] == 0
        owner = np.searchsorted(first, start, "right") - 1
        offsets = np.searchsorted(owner, np.arange(len(words) + 1))
        listed = pa.StructArray.from_arrays([pa.array(start - first[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"])
        texts = [b" ".join(compress(w, kept[a : a + len(w)].tolist()) if y > x else w) for w, a, x, y in zip(words, first.tolist(), offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [piece.column("row"), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), listed).cast(_RUNS), pa.array(texts, pa.binary()).cast(pa.string())],
            ["row", "n_words", "runs", "collapsed"])


def collapse_periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Find every run of words that repeats with a period, and reduce it to its first period.

    A run has at least four periods and six words, and no word beside it continues it; its period is the smallest one. Words are split at
    blanks. Returns one row per input row: ``row`` (a struct of its other columns, so that no name can clash), ``n_words``, ``runs`` (``start``,
    ``length``, ``period`` in words, by start and period) and ``collapsed`` (the words left, joined by one blank). Null and empty texts have no
    words and no runs. Every text is judged by itself, so repeated rows all return. A task holds a piece of 512 KB or one longer text.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(beside(docs, text_col), F.col(f"`{text_col}`").alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(_collapse, schema)
