"""Splits that do not depend on partitioning, and searches and estimates on awkward values."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from siteforge.operators.metrics import approx_auc
from siteforge.plans import evaluate, prepare
from siteforge.sources.tables import read_table


@pytest.fixture(scope="module")
def exams(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.001"), "breast_exams")


def members(rows, *columns):
    return Counter(tuple(r) for r in rows.select(*columns).collect())


@pytest.mark.parametrize("recipe", [evaluate.pooled_split, prepare.prepare_breast_single])
def test_split_members_do_not_depend_on_partitions(exams, recipe):
    columns = ["id", "recorded_at", "split"]
    once = members(recipe(exams), *columns)
    assert once == members(recipe(exams.repartition(7)), *columns)
    assert len({split for _, _, split in once}) == 2


def test_lung_split_and_components_share_a_key(spark, data_root):
    surveys = read_table(spark, os.path.join(data_root, "sf0.001"), "lung_surveys")
    split, scores = prepare.prepare_lung_categorical(surveys)
    again, _ = prepare.prepare_lung_categorical(surveys.repartition(7))
    assert members(split, "row", "split") == members(again, "row", "split")
    assert split.select("row").distinct().count() == split.count() == split.join(scores.select("row").distinct(), "row").count()


def nearest(points, k):
    found = {}
    for i, p in enumerate(points):
        d = sorted((float(np.sqrt(((p - q) ** 2).sum())), j) for j, q in enumerate(points) if j != i)
        found[i] = [j for _, j in d[:k]]
    return found


def test_estimated_area_survives_far_and_shared_scores(spark):
    rows = [("far", 1, 1e9)] + [("far", int(k >= 500), k / 1000) for k in range(1000)] + [("tied", k % 2, 0.5) for k in range(100)] + [("one", 1, 0.3)]
    found = {r.model: r.auc for r in approx_auc(spark.createDataFrame(rows, "model string, label int, score double")).collect()}
    assert found["far"] == pytest.approx(1.0, abs=0.002) and found["tied"] == 0.5 and found["one"] is None


def test_splits_are_the_same_in_every_time_zone(spark, exams):
    rows = exams.select("id", "recorded_at")
    once = members(evaluate.train_test_split(rows, rows.columns), "id", "split")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert once == members(evaluate.train_test_split(rows, rows.columns), "id", "split")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_pooled_preparation_reads_its_exams_a_few_times(spark, exams, tmp_path):
    read, rows = spark.sparkContext.accumulator(0), exams.count()

    def count(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    prepare.prepare_breast_single(exams.mapInPandas(count, exams.schema), out_dir=str(tmp_path)).collect()
    # Two passes for scaling statistics, one for the scores, two for the split.
    assert read.value <= 5 * rows
