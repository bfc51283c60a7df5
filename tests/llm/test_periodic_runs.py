"""Periodic runs of words against a search of every period, on made-up texts."""

import hashlib
import random

import pytest

from siteforge.llm.periodic_runs import collapse_periodic_runs
from siteforge.llm.queries import report_periodic_runs


def runs_of(words):
    """Every maximal stretch of four periods and six words, by comparing all words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, hit in enumerate(same):
            if not hit:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words, runs):
    return [w for i, w in enumerate(words) if not any(start + period <= i < start + length for start, length, period in runs)]


def made_up_words(seed):
    draw = random.Random(seed)
    letters, words = "abcde"[: draw.choice([1, 2, 3, 5])], []
    while len(words) < draw.randint(0, 120):
        unit = [draw.choice(letters) for _ in range(draw.randint(1, 12))]
        words += (unit * 9)[: draw.randint(1, 60)]
    return words


def test_runs_and_collapsed_texts_equal_a_search_of_every_period(spark):
    texts = {i: made_up_words(i) for i in range(300)}
    found = collapse_periodic_runs(spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string"))
    total = 0
    for r in found.collect():
        words = texts[r.row.doc_id]
        expected = runs_of(words)
        total += len(expected)
        assert (r.n_words, [tuple(run) for run in r.runs]) == (len(words), expected)
        assert r.collapsed == " ".join(without_repeats(words, expected))
    assert total > 100


def test_odd_rows_have_defined_results(spark):
    long = "ein wort " * 50_000
    rows = [(None, None, 1), (1, "", 1), (2, " \t\n", 1), (3, "é é é é é é é é", 1), (4, long, 1), (4, long, 1)]
    found = collapse_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    by_id = {r.row.doc_id: r for r in found}
    assert len(found) == 6 and by_id[None].collapsed == by_id[1].collapsed == by_id[2].collapsed == ""
    assert by_id[3].collapsed == "é é é é é é é é" and by_id[3].n_words == 7
    assert [tuple(r) for r in by_id[4].runs] == [(0, 100_000, 2)] and by_id[4].collapsed == "ein wort"
    assert by_id[1].row.runs == 1
    assert collapse_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_report_names_the_longest_run_and_digests_all(spark):
    text = "x y x y x y x y x stop a b a b a b a b a z z z z z z"
    r = report_periodic_runs(spark.createDataFrame([(7, text), (8, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(r[0])[:6] == (7, 3, 0, 9, 2, 4500)
    assert r[0].runs_sha256 == hashlib.sha256(b"0,9,2\n10,9,2\n19,6,1\n").hexdigest()
    assert r[0].collapsed_sha256 == hashlib.sha256(b"x y stop a b z").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(r[1]) == (8, 0, None, None, None, None, empty, empty)


@pytest.mark.parametrize("copies", [1, 3])
def test_copies_of_a_text_do_not_meet(spark, copies):
    rows = [(i, "one two three four five six") for i in range(copies * 4)]
    assert all(r.runs == [] for r in collapse_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect())
