"""Measures of texts against plain counts, and thresholds that follow a group, on made-up texts."""

import random
import re

from siteforge.llm.quality_fences import fences, judge_by_group, measure, sketch_groups
from siteforge.llm.queries import judge_text_quality

COLUMNS = "doc_id long, text string, lang string, source string"


def counts_of(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_ones(spark):
    draw = random.Random(5)
    texts = [None, "", " \n\t", "né\x0bà ###", "a a a a a a", "a b c d e\na b c d e\na b c d e"]
    texts += ["".join(draw.choice(["a ", "b ", "ü ", "#", "\n", "\r", "c d e f g\n"]) for _ in range(draw.randint(1, 60))) for _ in range(200)]
    found = measure(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.row.doc_id: tuple(r)[1:] for r in found} == {i: counts_of(t) for i, t in enumerate(texts)}


def prose(draw, letters, symbol=""):
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(letters + draw.randint(-1, 1))) + symbol for _ in range(40))


def test_a_threshold_follows_its_group(spark):
    # Made-up texts: source "code" is full of symbols throughout, so only in "news" are they a fault.
    draw = random.Random(1)
    rows = [(i, prose(draw, 5, "##" if i % 2 else ""), None, "code" if i % 2 else "news") for i in range(400)]
    rows += [(1000, prose(draw, 5, "##"), None, "news"), (1001, prose(draw, 12), None, "news"), (1002, prose(draw, 5), None, None), (1003, "too short", None, "news")]
    found = {r.row.doc_id: r for r in judge_by_group(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert sorted(i for i, r in found.items() if not r.kept) == [1000, 1001, 1003]
    assert [i for i, r in found.items() if r.base_failed] == [1003]


def test_sketches_of_parts_merge_into_those_of_the_whole(spark):
    draw = random.Random(2)
    measured = measure(spark.createDataFrame([(i, prose(draw, 3 + i % 7), "en", "s") for i in range(300)], COLUMNS))
    measured = measured.select("*", "row.lang", "row.source")
    parts = [sketch_groups(measured.where(f"row.doc_id % 3 = {k}"), ["lang", "source"]) for k in range(3)]
    whole = fences(sketch_groups(measured, ["lang", "source"]), ["lang", "source"]).collect()
    assert fences(parts[0].union(parts[1]).union(parts[2]), ["lang", "source"]).collect() == whole


def test_odd_rows_and_empty_tables(spark):
    rows = [(None, None, None, None), (1, "", "en", None), (1, "", "en", None), (2, "word " * 30_000, "en", "s")]
    found = judge_by_group(spark.createDataFrame([(*r, 9) for r in rows], COLUMNS + ", kept int")).collect()
    assert len(found) == 4 and all(r.base_failed and not r.kept and r.row.kept == 9 for r in found)
    assert judge_by_group(spark.createDataFrame([], COLUMNS)).collect() == []


def test_labelled_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.01"
    judged = judge_text_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("not base_failed")
    kept = dict(judged.selectExpr("quality", "int(kept) as kept").groupBy("quality").avg("kept").collect())
    assert kept[1] > 0.97 and kept[0] < 0.1
