"""Exact top-k search by inner product, pruned with segment statistics.

A vector is cut into equal segments, of which only the mean and the deviation are kept. Two vectors with means m, n and
deviations s, t in a segment of length L are at least ``L * ((m - n)**2 + (s - t)**2)`` apart (squared) there, which bounds
their inner product from above. Few long segments are tried first, then more and shorter ones; the queries and vectors that can
still make a best-k pair are compared exactly, by matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from siteforge.session import ship_package

#: Rows of a block of queries and of a block of candidates; a task compares one of each.
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 16384
QUERIES_AT_ONCE = 512
#: Numbers of segments, coarse to fine.
LEVELS = (2, 8)
#: Below this largest size of a product's sum, double arithmetic on whole numbers is exact.
_EXACT = 2.0**53
_LONG = 2**63


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations per segment, scaled so that the inner product of two such rows bounds that of the vectors."""
    size = -(-vectors.shape[1] // segments)
    padded = np.pad(vectors, ((0, 0), (0, size * segments - vectors.shape[1]))).reshape(len(vectors), segments, size)
    return np.concatenate([padded.mean(axis=2), padded.std(axis=2)], axis=1) * size**0.5


def _matrix(column: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * scale)


def best_of_block(ids: np.ndarray, queries: np.ndarray, other_ids: np.ndarray, others: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The ``k`` best (query id, vector id, score) per query; ties go to the smaller vector id. Rows hold whole numbers."""
    order = np.argsort(other_ids, kind="stable")
    other_ids, others = other_ids[order], others[order]
    largest = np.abs(queries).max(initial=0) * np.abs(others).max(initial=0) * max(1, queries.shape[1])
    if largest >= _EXACT:
        return _best_of_large(ids, queries, other_ids, others, k)
    levels = [(segment_statistics(queries, s), segment_statistics(others, s)) for s in LEVELS]
    found = []
    for at in range(0, len(ids), QUERIES_AT_ONCE):
        rows = slice(at, at + QUERIES_AT_ONCE)
        found += _scan(ids[rows], queries[rows], other_ids, others, [(a[rows], b) for a, b in levels], k)
    return found


def _scan(ids, queries, other_ids, others, levels, k):
    scores, best = np.full((len(ids), k), -np.inf), np.zeros((len(ids), k), np.int64)
    start, step = 0, max(64, 2 * k)
    while start < len(others):
        # Vectors come by rising id, so a later one must beat the k-th score: a tie loses.
        q, v = np.arange(len(ids)), np.arange(start, min(start + step, len(others)))
        start, step = start + step, min(2 * step, 4096)
        for left, right in levels:
            possible = left[q] @ right[v].T > scores[q, -1:] + 0.5
            q, v = q[possible.any(axis=1)], v[possible.any(axis=0)]
        exact = queries[q] @ others[v].T
        row, column = np.nonzero(exact > scores[q, -1:])
        new = ids[q[row]] != other_ids[v[column]]
        row, column = row[new], column[new]
        touched, place = np.unique(row, return_inverse=True)
        if len(touched):
            mine = q[touched]
            owner = np.concatenate([np.repeat(np.arange(len(mine)), k), place])
            score = np.concatenate([scores[mine].ravel(), exact[row, column]])
            other = np.concatenate([best[mine].ravel(), other_ids[v[column]]])
            order = np.lexsort((other, -score, owner))
            firsts = order[np.searchsorted(owner[order], np.arange(len(mine)))[:, None] + np.arange(k)]
            scores[mine], best[mine] = score[firsts], other[firsts]
    hits = np.isfinite(scores)
    return list(zip(np.repeat(ids, hits.sum(axis=1)).tolist(), best[hits].tolist(), scores[hits].astype(np.int64).tolist()))


def _best_of_large(ids, queries, other_ids, others, k):
    """The same for numbers whose products leave the exact range of doubles: Python's own integers, clipped to a long."""
    found = []
    vectors = [(i, [int(x) for x in row]) for i, row in zip(other_ids.tolist(), others)]
    for i, row in zip(ids.tolist(), queries):
        row = [int(x) for x in row]
        scored = ((-max(-_LONG, min(_LONG - 1, sum(map(int.__mul__, row, other)))), j) for j, other in vectors if j != i)
        found += [(i, j, -score) for score, j in sorted(scored)[:k]]
    return found


def _search(k: int, scale: int):
    def search(queries: pa.Table, others: pa.Table) -> pa.Table:
        rows = []
        if queries.num_rows and others.num_rows:
            width = max(pc.max(pc.list_value_length(t.column("vector"))).as_py() for t in (queries, others))
            sides = [(t.column("id").to_numpy(), _matrix(t.column("vector"), width, scale)) for t in (queries, others)]
            rows = best_of_block(*sides[0], *sides[1], k)
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3, ["query_id", "vec_id", "score"])

    return search


def top_inner_products(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20, scale: int = 64) -> DataFrame:
    """For every row of ``vectors`` where ``is_query`` holds, the ``k`` other rows with the largest inner product.

    Components count as ``floor(scale * x)``, so scores are whole and exact. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id, and a query with fewer than ``k`` other rows gets all of them. Rows with a null id, a null vector
    or a null or non-finite component take no part. A shorter vector counts as followed by zeros. Exact repeats of a row
    count once; rows that share an id are never each other's result. Scores beyond a long are clipped to it.
    """
    ship_package(vectors.sparkSession)
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
            .where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))))
    n = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asks")).first()
    blocks = {"i": -(-n["asks"] // QUERY_BLOCK) or 1, "j": -(-n["all"] // CANDIDATE_BLOCK) or 1}
    dealt = lambda name: F.pmod(F.xxhash64("id", F.lit(name)), F.lit(blocks[name])).cast("int")
    each = lambda name: F.explode(F.sequence(F.lit(0), F.lit(blocks[name] - 1)))
    queries = rows.where("asks").withColumns({"i": dealt("i"), "j": each("j")}).drop("asks")
    others = rows.withColumns({"j": dealt("j"), "i": each("i")}).drop("asks")
    found = queries.groupBy("i", "j").cogroup(others.groupBy("i", "j")).applyInArrow(_search(k, scale), "query_id long, vec_id long, score long")
    # Every block returns at most k rows a query, so a query's window stays small.
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
