import random
import re

import numpy as np

from siteforge.llm import near_duplicates as nd
from siteforge.llm.components import connected_components
from siteforge.llm.text import shingle_sets
from tests.llm.rows import documents, prose


def brute_force(texts, percent=75):
    sets = []
    for text in texts:
        words = re.findall(r"[^ \t\n\x0b\x0c\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and group[i] > group[j] and 100 * len(a & b) >= percent * len(a | b):
                    group[i], changed = group[j], True
    return [(k, len(s), g, g == k) for k, (s, g) in enumerate(zip(sets, group))]


def texts_with_copies():
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one two", "ONE  two", "one two three", prose(rng, 20_000)]
    for _ in range(6):
        words = prose(rng, 120).split()
        for edits in (0, 0, 1, 2, 3, 4, 5, 6, 8):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    return texts


def test_groups_match_all_pairs(spark):
    texts = texts_with_copies()
    found = nd.near_duplicates(documents(spark, texts)).orderBy("doc_id")
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert [tuple(r) for r in found.collect()] == brute_force(texts)


def test_links_that_skip_the_first_member_are_found(spark):
    """Texts drift apart step by step, so most links are between later members of a bucket."""
    rng = random.Random(5)
    words, texts = prose(rng, 200).split(), []
    for _ in range(40):
        texts.append(" ".join(words))
        for _ in range(3):
            words[rng.randrange(200)] = f"y{rng.randrange(10**6)}"
    found = nd.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == brute_force(texts)


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (None, None)], "doc_id long, text string")
    rows = {tuple(r) for r in nd.near_duplicates(docs).collect()}
    assert rows == {(None, 2, 5, False), (5, 2, 5, True), (None, 0, None, True)}
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_bit_counts_estimate_similarity(spark):
    rng = np.random.default_rng(1)
    shared, own = rng.integers(0, 2**63, 900, dtype=np.uint64), rng.integers(0, 2**63, 200, dtype=np.uint64)
    minima = nd.minima_of([np.concatenate([shared, own[:100]]), np.concatenate([shared, own[100:]])])
    bits = [row.tolist() for row in nd.packed_bits(minima)]
    frame = spark.createDataFrame([tuple(bits)], "x array<long>, y array<long>")
    estimate = frame.select(nd.estimated_similarity("x", "y").alias("s")).first().s
    assert abs(estimate - 900 / 1100) < 0.15


def test_shared_counts_match_sets():
    sets = shingle_sets([b"a b c d e f g", b"b c d e f g h i", b"x y z"], 2)
    assert nd.shared_counts(sets, sets).tolist() == [[len(set(a) & set(b)) for b in sets] for a in sets]


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (200, 150)]
    found = {r.v: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 130), 100), 150: 150, 200: 150}
