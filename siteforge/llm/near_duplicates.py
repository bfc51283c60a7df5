"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Every text becomes 128 minima over its word shingles. Documents that agree in all four minima of one of 32 bands are
candidates. Of each minimum only two bits are kept and packed; bit counts over them estimate the similarity, corrected for
chance agreement, and weed out candidates before the full sets are compared.

No step lists the pairs of a group. A band's bucket first links its members to its smallest one. What that leaves apart is
then compared in blocks of bounded size, and each block returns only links that join two components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteforge.llm.components import connected_components
from siteforge.llm.store import stored
from siteforge.llm.text import as_bytes, mix, pieces, shingle_sets
from siteforge.session import ship_package

BANDS, ROWS = 32, 4
MINIMA = BANDS * ROWS
#: Documents of a block; a task compares two blocks at a time.
BLOCK = 512
_FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_ADDED = mix(np.arange(1000, MINIMA + 1000, dtype=np.uint64))


def minima_of(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each set under each of the hash functions: one row per function, one column per set."""
    values, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    return np.array([np.minimum.reduceat(values * f + c, starts) for f, c in zip(_FACTORS, _ADDED)])


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and set; keys of different bands differ."""
    bands = minima.reshape(BANDS, ROWS, -1)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64)[:, None], bands[:, 0].shape)
    for row in range(ROWS):
        keys = mix(keys + bands[:, row]) * _FACTORS[row]
    return keys


def packed_bits(minima: np.ndarray) -> np.ndarray:
    """The two lowest bits of every (scattered) minimum, packed into four 64-bit words per set: low bits, then high."""
    low = np.ascontiguousarray(mix(minima).T)
    planes = [np.packbits((low >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64) for bit in (0, 1)]
    return np.concatenate(planes, axis=1)


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            sets = shingle_sets(as_bytes(piece.column("text")), size)
            full = [k for k, s in enumerate(sets) if len(s)]
            bands, bits = [None] * len(sets), [None] * len(sets)
            if full:
                minima = minima_of([sets[k] for k in full])
                keys, packed = band_keys(minima).T.view(np.int64), packed_bits(minima)
                for row, k in enumerate(full):
                    bands[k], bits[k] = keys[row], packed[row]
            # Sums over scattered members identify a set whatever the order of its members.
            prints = [[int(mix(s + np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for s in sets] for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(map(len, sets), pa.int64()), pa.array(prints[0], pa.int64()), pa.array(prints[1], pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                ["id", "n_shingles", "print_1", "print_2", "bands", "bits"])

    return sign


def estimated_similarity(left: str, right: str):
    """Column: the similarity that two packed signatures suggest. Two bits agree by chance in a quarter of the minima."""
    unequal = sum(
        F.bit_count(F.col(left)[k].bitwiseXOR(F.col(right)[k]).bitwiseOR(F.col(left)[k + 2].bitwiseXOR(F.col(right)[k + 2])))
        for k in (0, 1))
    return (F.lit(1) - unequal / MINIMA - 0.25) / 0.75


def _confirm(size: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(pieces(batches, "text_a"), "text_b"):
            near = []
            for a, b in zip(*(shingle_sets(as_bytes(piece.column(c)), size) for c in ("text_a", "text_b"))):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                near.append(100 * shared >= percent * (len(a) + len(b) - shared) > 0)
            yield piece.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return confirm


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left with every right set, by products of presence matrices."""
    sides = []
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for sets in (left, right):
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        values = np.concatenate(sets)
        at = np.searchsorted(common, values)
        hit = at < len(common)
        hit[hit] = common[at[hit]] == values[hit]
        order = np.argsort(at[hit], kind="stable")
        sides.append((owner[hit][order], at[hit][order]))
    counts, width = np.zeros((len(left), len(right)), np.int64), 4096
    for start in range(0, len(common), width):
        parts = []
        for (owner, at), n in zip(sides, (len(left), len(right))):
            a, b = np.searchsorted(at, (start, start + width))
            part = np.zeros((n, min(width, len(common) - start)), np.float32)
            part[owner[a:b], at[a:b] - start] = 1
            parts.append(part)
        counts += np.rint(parts[0] @ parts[1].T).astype(np.int64)
    return counts


def _compare_blocks(size: int, percent: int):
    def compare(block: pa.Table) -> pa.Table:
        sides = []
        for apart in (True, False):
            rows = block.filter(pc.equal(block.column("apart"), apart))
            sets = [s for piece in pieces(iter(rows.to_batches()), "text") for s in shingle_sets(as_bytes(piece.column("text")), size)]
            sides.append((rows.column("node").to_pylist(), rows.column("component").to_pylist(), sets))
        (ids, components, sets), (other_ids, other_components, other_sets) = sides
        found = []
        if ids and other_ids:
            shared = shared_counts(sets, other_sets)
            union = np.array([len(s) for s in sets])[:, None] + np.array([len(s) for s in other_sets]) - shared
            joined = {}

            def top(c):
                while joined.get(c, c) != c:
                    c = joined[c]
                return c

            for x, y in zip(*np.nonzero(100 * shared >= percent * union)):
                p, q = top(components[x]), top(other_components[y])
                if p != q:
                    joined[max(p, q)] = min(p, q)
                    found.append((ids[x], other_ids[y]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return compare


def _links_left(members: DataFrame, links: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between members of a bucket that are still in different components; ``links`` are those to the bucket's hub."""
    labels = connected_components(links)
    hubs = labels.select(F.col("v").alias("hub"), F.col("component").alias("hub_component"))
    rows = (members.where("n > 2").join(labels.withColumnRenamed("v", "node"), "node", "left").join(hubs, "hub", "left")
            .select("bucket", "print", "node", "hub", F.coalesce("component", "node").alias("component"),
                    F.coalesce("hub_component", "hub").alias("hub_component"))
            .where("node <> hub").withColumn("apart", F.expr("component <> hub_component")))
    rows = stored(rows, "bucket-members")
    # Buckets of different bands often hold the same members; one of them is enough.
    mixed = (rows.groupBy("bucket", "print").agg(F.count("*").alias("others"), F.count_if("apart").alias("strays"),
                                                 F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").groupBy("print", "others").agg(F.min_by(F.struct("bucket", "strays"), "bucket").alias("one"))
             .select("one.*", "others"))
    blocks = lambda column: F.ceil(F.col(column) / BLOCK).cast("int")
    rows = rows.join(mixed, "bucket")
    dealt = lambda salt, column: F.pmod(F.xxhash64("node", F.lit(salt)), blocks(column)).cast("int")
    strays = rows.where("apart").withColumns({"i": dealt(1, "strays"), "j": F.explode(F.sequence(F.lit(0), blocks("others") - 1))})
    others = rows.withColumns({"apart": F.lit(False), "j": dealt(2, "others"), "i": F.explode(F.sequence(F.lit(0), blocks("strays") - 1))})
    columns = ["bucket", "i", "j", "node", "component", "apart"]
    compared = strays.select(columns).unionByName(others.select(columns)).join(texts, "node")
    return compared.groupBy("bucket", "i", "j").applyInArrow(_compare_blocks(size, percent), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id`` (long), ``n_shingles``, ``component_id`` (the smallest id reachable over such links) and
    ``kept`` (true for the document that stands for its group). Words are split at ASCII blanks and A-Z counts as a-z. A text
    with fewer words is one shingle; null, empty and blank texts have none and are linked with nothing. Equal texts are linked.
    Other columns are ignored, so their names cannot clash. Rows that share an id count as one document; rows without
    an id take the group of their text's copies, or a null one. A pair at exactly the threshold is missed by all bands with a
    probability of 5 in a million.
    """
    spark: SparkSession = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(docs.mapInArrow(_signatures(size), "id long, n_shingles long, print_1 long, print_2 long, bands array<long>, bits array<long>"), "signatures")

    # Copies share one set: only the copy with the smallest id goes on as a node.
    nodes = signed.where("n_shingles > 0").groupBy("print_1", "print_2").agg(F.min("id").alias("node"))
    first = signed.join(nodes.select(F.col("node").alias("id")).distinct(), "id", "left_semi").withColumnRenamed("id", "node")
    spread = first.select("node", F.explode("bands").alias("bucket"))
    buckets = (spread.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("print"))
               .where("n > 1"))
    members = stored(spread.join(buckets, "bucket"), "buckets")

    near = docs.join(members.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
    texts = stored(near.withColumnRenamed("id", "node"), "candidate-texts")
    side = lambda x: first.select(F.col("node").alias(x), F.col("bits").alias(f"bits_{x}"))
    margin = 5 * (0.8125 * 0.1875 / MINIMA) ** 0.5 / 0.75
    stars = (members.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
             .join(side("a"), "a").join(side("b"), "b").where(estimated_similarity("bits_a", "bits_b") >= percent / 100 - margin))
    text = lambda x: texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}"))
    confirmed = stars.select("a", "b").join(text("b"), "b").join(text("a"), "a").select("a", "b", "text_a", "text_b")
    links = stored(confirmed.mapInArrow(_confirm(size, percent), "a long, b long"), "near-links")
    links = links.unionByName(_links_left(members, links, texts, size, percent))

    labels = connected_components(links).withColumnRenamed("v", "node")
    return (signed.select("id", "n_shingles", "print_1", "print_2").join(nodes, ["print_1", "print_2"], "left").join(labels, "node", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "node", "id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id")))
