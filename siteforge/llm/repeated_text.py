"""Removal of long byte strings that occur more than once, by a hash-compared suffix sort.

Only suffixes that can matter are sorted. Every 400-byte window has an anchor: the smallest hash of a short string inside it. Equal
windows have equal anchors, so a suffix whose anchor is unique in the corpus repeats nothing. Neighbouring windows with one anchor
form a stretch; stretches that are equal as a whole are settled by counting. The others go, with their text, to tasks that
merge-sort their suffixes. Suffixes are compared by the hash of their first 400 bytes, taken from prefix hashes; for neighbours that
agree, a binary search over the same hashes finds the whole common extension, which is then compared byte by byte.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteforge.llm.store import stored
from siteforge.llm.text import PrefixHashes, as_bytes, beside, pieces
from siteforge.session import ship_package

#: Bytes of an anchor, window starts that are hashed at a time, and text that a sorting task gets.
ANCHOR, PART, TASK_BYTES = 32, 4 << 20, 8 << 20
#: An anchor with more different stretches than this does not go to one task.
MOST_STRETCHES = 20_000
_LOW = np.uint64(0xFFFFFFFF)


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts that share an anchor: first start, number of starts, hash of the anchor, hash of all their text."""
    hashes = PrefixHashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    anchors = hashes.of(at, at + ANCHOR)
    # The place in the low half makes the leftmost of equal anchors the smallest.
    least, width, wanted = anchors & ~_LOW | at.astype(np.uint64), 1, length - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & _LOW).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    after = np.concatenate((first[1:], [len(place)]))
    return first, after - first, anchors[place[first]], hashes.of(first, after - 1 + length)


def _find_stretches(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            rows, found = [], []
            for row, text in enumerate(as_bytes(piece.column("text"))):
                data = np.frombuffer(text, np.uint8)
                for start in range(0, len(data) - length + 1, PART):
                    first, n, anchor, content = stretches(data[start : start + PART + length - 1], length)
                    found.append(np.stack([first + start, n, anchor.view(np.int64), content.view(np.int64)]))
                    rows.append(np.full(len(first), row))
            if rows:
                owner, columns = pa.array(np.concatenate(rows)), np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([piece.column("id").take(owner), piece.column("print").take(owner), *map(pa.array, columns)],
                                                 ["id", "print", "start", "n", "anchor", "content"])

    return find


def _cut(length: int):
    """The text of the listed stretches of each document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", 8 << 20):
            rows = [(s["anchor"], s["content"], s["copies"], text[s["start"] : s["start"] + s["n"] - 1 + length])
                    for text, listed in zip(as_bytes(piece.column("text")), piece.column("stretches").to_pylist()) for s in listed]
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                             ["anchor", "content", "copies", "text"])

    return cut


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common, up to ``most``, in a logarithmic number of comparisons."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def repeated_suffixes(text: bytes, starts: np.ndarray, length: int, hashes: type[PrefixHashes] = PrefixHashes) -> np.ndarray:
    """Which of the rising ``starts`` have a first ``length`` bytes that another start has too."""
    prefix = hashes(np.frombuffer(text, np.uint8))
    heads = prefix.of(starts, starts + length)
    order = np.argsort(heads, kind="stable")
    same = np.flatnonzero(heads[order[1:]] == heads[order[:-1]])
    pairs = np.stack([order[same + 1], order[same]])
    repeated = np.zeros(len(starts), bool)
    repeated[pairs.ravel()] = True
    # Pairs that continue the pair one byte before lie in its extension; only the first of such a row is compared.
    pairs = starts[pairs[:, np.argsort(pairs[0])]]
    new = np.concatenate(([True], (np.diff(pairs, axis=1) != 1).any(axis=0)))[: pairs.shape[1]]
    a, b = pairs[:, new]
    rows = np.diff(np.concatenate((np.flatnonzero(new), [pairs.shape[1]])))
    ends = common_extension(prefix, a, b, np.minimum(rows - 1 + length, len(text) - np.maximum(a, b)))
    if any(n < row - 1 + length or text[x : x + n] != text[y : y + n] for x, y, n, row in zip(a.tolist(), b.tolist(), ends.tolist(), rows.tolist())):
        # Two different strings had one hash: count the strings themselves.
        counts = Counter(text[s : s + length] for s in starts.tolist())
        repeated = np.array([counts[text[s : s + length]] > 1 for s in starts.tolist()])
    return repeated


def _runs(hits: np.ndarray) -> list[dict]:
    """First and last place of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hits.astype(np.int8), [0]))))
    return [{"first": a, "last": b - 1} for a, b in edges.reshape(-1, 2).tolist()]


_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def _sort_suffixes(length: int):
    def sort(stretches: pa.Table) -> pa.Table:
        texts = stretches.column("text").to_pylist()
        ends = np.cumsum([len(t) for t in texts])
        counts = np.array([len(t) - length + 1 for t in texts])
        first = np.concatenate(([0], np.cumsum(counts)))
        starts = np.arange(first[-1]) + np.repeat(ends - [len(t) for t in texts] - first[:-1], counts)
        hits = repeated_suffixes(b"".join(texts), starts, length)
        spans = pa.array([_runs(hits[a:b]) for a, b in zip(first[:-1], first[1:])], _SPANS)
        return pa.table({"anchor": stretches.column("anchor"), "content": stretches.column("content"), "spans": spans}).filter(pc.equal(stretches.column("copies"), 1))

    return sort


def _heads(length: int):
    """The hash of every window of a stretch, for anchors whose stretches are too many for one task."""

    def head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", 1 << 20):
            for anchor, content, text in zip(*(piece.column(c).to_pylist() for c in ("anchor", "content", "text"))):
                at = np.arange(len(text) - length + 1)
                heads = PrefixHashes(np.frombuffer(text, np.uint8)).of(at, at + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), anchor)), pa.array(np.full(len(at), content)), pa.array(at), pa.array(heads)],
                                                 ["anchor", "content", "place", "head"])

    return head


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", 8 << 20):
            kept, sizes, removed, runs = [], [], [], []
            for text, spans in zip(as_bytes(piece.column("text")), piece.column("spans").to_pylist()):
                parts, end, n = [], 0, 0
                for first, last in sorted((s["first"], s["last"] + length) for s in spans or ()):
                    if first > end or not n:
                        parts.append(text[end:first])
                        n += 1
                    end = max(end, last)
                kept.append(b"".join(parts) + text[end:])
                sizes.append(len(text))
                removed.append(len(text) - len(kept[-1]))
                runs.append(n)
            yield pa.RecordBatch.from_arrays([piece.column("row"), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs))],
                                             ["row", "kept", "n_bytes", "n_removed", "n_spans"])

    return remove


def _of_row() -> Column:
    return F.col("id").eqNullSafe(F.col("of_id")) & (F.col("print") == F.col("of_print"))


def _texts(rows: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``content``, ``copies`` and ``text`` of the chosen stretches, cut from their documents."""
    held = chosen.groupBy(F.col("id").alias("of_id"), F.col("print").alias("of_print")).agg(F.collect_list(F.struct("start", "n", "anchor", "content", "copies")).alias("stretches"))
    return rows.join(held, _of_row()).select("text", "stretches").mapInArrow(_cut(length), "anchor long, content long, copies long, text binary")


def _count_heads(texts: DataFrame, length: int) -> DataFrame:
    """The repeated windows of stretches whose anchor has too many of them for one task, by counting window hashes."""
    heads = stored(texts.mapInArrow(_heads(length), "anchor long, content long, place long, head long"), "window-hashes")
    common = heads.groupBy("anchor", "head").agg(F.count("*").alias("uses")).where("uses > 1")
    return (heads.join(common, ["anchor", "head"]).groupBy("anchor", "content")
            .agg(F.collect_list(F.struct(F.col("place").alias("first"), F.col("place").alias("last"))).alias("spans")))


def remove_repeated_text(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts elsewhere, in any document or the same.

    Returns one row per input row: ``row`` (a struct of its other columns, so that no name can clash), ``kept`` (the remaining bytes, which may cut a
    character), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs). Repeats are judged on the input. All copies go, also those in
    repeated rows. Null and empty texts have no bytes; texts shorter than ``length`` stay as they are.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(beside(docs, text_col), F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("print"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.select("id", "print", "text").mapInArrow(_find_stretches(length), f"id {id_type}, print long, start long, n long, anchor long, content long")
    found = stored(found, "stretches")

    contents = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("id", "print", "start", "n")).alias("holder"))
    anchors = found.groupBy("anchor").agg(F.count("*").alias("uses")).where("uses > 1")
    contents = stored(contents.join(anchors, "anchor"), "repeated-anchors")
    equal = contents.where("copies > 1").select("anchor", "content", F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("holder.n") - 1).alias("last"))).alias("spans"))

    # One copy of each stretch is compared with the others of its anchor. Tasks take whole anchors.
    anchors = contents.groupBy("anchor").agg(F.count("*").alias("stretches")).where("stretches > 1")
    compared = stored(contents.join(anchors, "anchor").select("anchor", "content", "copies", "holder.*", (F.col("stretches") > most_stretches).alias("crowded")), "compared")
    tasks = 1 + (compared.agg(F.sum(F.col("n") + length)).first()[0] or 0) // TASK_BYTES
    schema = "anchor long, content long, spans array<struct<first: long, last: long>>"
    dealt = _texts(rows, compared.where("not crowded"), length).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)))
    spans = equal.unionByName(dealt.applyInArrow(_sort_suffixes(length), schema))
    if not compared.where("crowded").isEmpty():
        spans = spans.unionByName(_count_heads(_texts(rows, compared.where("crowded"), length), length))

    span = lambda s: F.struct((F.col("start") + s["first"]).alias("first"), (F.col("start") + s["last"]).alias("last"))
    hits = found.join(spans, ["anchor", "content"]).select("id", "print", F.explode(F.transform("spans", span)).alias("span"))
    hits = hits.groupBy(F.col("id").alias("of_id"), F.col("print").alias("of_print")).agg(F.collect_list("span").alias("spans"))
    marked = rows.join(hits, _of_row(), "left").select("row", "text", "spans")
    return marked.mapInArrow(_remove(length), f"row {rows.schema['row'].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long")
