import random
from collections import Counter

import numpy as np
import pytest

from siteforge.llm import line_dedup, repeated_text
from siteforge.llm.text import PrefixHashes
from tests.llm.rows import documents, prose


def test_common_lines_go_and_come_back(spark):
    texts = [f"Shared LINE \t\nown {k}\n\n  shared line" for k in range(4)] + ["shared line", "", None, "own 1\r"]
    docs = documents(spark, texts)
    index = line_dedup.LineIndex(spark, min_docs=3).add(docs)
    rows = index.clean(docs).orderBy("row.doc_id").select("row.doc_id", "kept_text", "n_lines", "n_dropped").collect()
    assert [tuple(r)[1:] for r in rows] == [(f"own {k}\n", 4, 2) for k in range(4)] + [("", 1, 1), ("", 1, 0), (None, 1, 0), ("own 1\r", 1, 0)]

    index.remove(docs.where("doc_id < 3"))
    left = index.clean(docs.where("doc_id >= 3")).agg({"n_dropped": "sum"}).first()[0]
    assert left == 0
    assert index.add(docs.where("doc_id = 0")).clean(docs.where("doc_id = 0")).first().n_dropped == 2


def test_repeated_rows_count_as_documents_of_their_own(spark):
    docs = spark.createDataFrame([(1, "x\ny")] * 3 + [(None, "x")], "doc_id long, text string")
    rows = line_dedup.LineIndex(spark, min_docs=4).add(docs).clean(docs).collect()
    assert Counter(r.kept_text for r in rows) == {"y": 3, "": 1}
    assert line_dedup.LineIndex(spark).add(docs.limit(0)).clean(docs.limit(0)).count() == 0


def test_lines_are_found_without_filters_too(spark, monkeypatch):
    docs = documents(spark, ["a\nb", "a\nc", "a"])
    monkeypatch.setattr(line_dedup, "MAX_FILTER_BYTES", 0)
    assert line_dedup.LineIndex(spark, min_docs=3).add(docs).clean(docs).agg({"n_dropped": "sum"}).first()[0] == 3


def test_cuckoo_filter_keeps_and_forgets():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 1 << 16, (60_000, 8), dtype=np.uint16)
    cuckoo = line_dedup.CuckooFilter()
    cuckoo.add(keys[:50_000])
    cuckoo = line_dedup.CuckooFilter(*cuckoo.packed())
    assert cuckoo.holds(keys[:50_000]).all()
    assert cuckoo.holds(keys[50_000:]).mean() < 0.01
    cuckoo.remove(keys[:25_000])
    assert cuckoo.holds(keys[25_000:50_000]).all()
    assert cuckoo.holds(keys[:25_000]).mean() < 0.01


def test_full_cuckoo_filter_overflows_without_loss():
    """Many equal keys fill both of their buckets."""
    keys = np.full((12, 8), 7, np.uint16)
    cuckoo = line_dedup.CuckooFilter()
    cuckoo.add(keys)
    cuckoo.remove(keys[:11])
    assert cuckoo.holds(keys).all()
    cuckoo.remove(keys[:1])
    assert not cuckoo.holds(keys).any()


def remove_by_force(texts, length):
    counts = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    rows = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if counts[t[k:k + length]] > 1:
                gone[k:k + length] = True
        runs = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        rows.append((bytes(b for b, g in zip(t, gone) if not g), len(t), int(gone.sum()), runs))
    return rows


def repeated_texts():
    rng = random.Random(11)
    passage, texts = prose(rng, 60), [None, "", "short", "ä" * 300, prose(rng, 9000)]
    for k in range(12):
        start = rng.randrange(100)
        texts.append(prose(rng, 30) + passage[start:start + 70 + 20 * k] + " é " + prose(rng, 30))
    return texts + texts[5:7] + [texts[8] * 2, passage[:63], passage[:64]]


@pytest.mark.parametrize("most", [repeated_text.MOST_STRETCHES, 1])
def test_removed_bytes_match_all_windows(spark, most):
    texts = repeated_texts()
    found = repeated_text.remove_repeated_text(documents(spark, texts), length=64, most_stretches=most)
    rows = found.orderBy("row.doc_id").select("kept", "n_bytes", "n_removed", "n_spans").collect()
    assert [(bytes(r.kept), *r[1:]) for r in rows] == remove_by_force([(t or "").encode() for t in texts], 64)


def test_repeated_rows_and_null_ids_lose_their_text(spark):
    text = "".join(map(str, range(100)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "x" + text)], "doc_id long, text string")
    assert sorted(bytes(r.kept) for r in repeated_text.remove_repeated_text(docs, length=64).collect()) == [b"", b"", b"x"]
    assert repeated_text.remove_repeated_text(docs.limit(0), length=64).count() == 0


def test_hash_collisions_are_noticed():
    class Weak(PrefixHashes):
        """All strings have one hash."""

        def of(self, starts, ends):
            return np.zeros(np.broadcast(starts, ends).shape, np.uint64)

    text = b"abcdefgh12345678abcdefgh"
    starts = np.arange(len(text) - 7)
    expected = [text.count(text[s:s + 8]) > 1 for s in starts]
    assert repeated_text.repeated_suffixes(text, starts, 8, Weak).tolist() == expected
    assert repeated_text.repeated_suffixes(text, starts, 8).tolist() == expected
