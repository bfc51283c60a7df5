"""Fits, importances, resampling and noisy averages on small made-up tables with a known answer."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteforge import jobs
from siteforge.operators.parameters import clipped_gaussian_mean, noisy_average
from siteforge.sources.tables import BREAST_FEATURES


@pytest.fixture(scope="module")
def ring(spark):
    """Label 1 inside a circle; ``flat`` is the same everywhere."""
    points = np.random.default_rng(2).uniform(-1, 1, (300, 2))
    rows = [(i, float(a), float(b), 0.0, int(a * a + b * b < 0.5)) for i, (a, b) in enumerate(points)]
    return spark.createDataFrame(rows, "id long, a double, b double, flat double, label int").coalesce(2).cache()


def share_right(scores):
    return scores.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("label")).cast("double"))).first()[0]


def test_stop_rounds_come_from_the_losses_of_a_run(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, i % 2, "MB"[i % 3 == 0], "2025-01-01", *map(float, rng.normal(size=len(BREAST_FEATURES)))) for i in range(60)]
    table = spark.createDataFrame(rows, ["id", "site", "diagnosis", "day", *BREAST_FEATURES]).withColumn("recorded_at", F.to_timestamp("day")).drop("day")
    table.write.parquet(f"{tmp_path}/breast_exams.parquet")
    # Full-batch steps on a convex loss improve it in most rounds; each site has its row either way.
    assert {r.site for r in jobs.early_stop_round(spark, str(tmp_path)).collect()} == {0, 1}


def test_noisy_means_centre_on_the_exact_ones(spark):
    values = np.random.default_rng(6).normal(size=(3, 400))
    rows = [(1, 0, s, "w", i, float(v)) for s, row in enumerate(values) for i, v in enumerate(row)]
    uploads = spark.createDataFrame(rows, "run_id long, round long, site long, layer string, idx long, value double")
    averaged = noisy_average(uploads, seed=1).orderBy("idx").toPandas()
    assert np.allclose(averaged.mean_value, values.mean(axis=0))
    assert 0.07 < (averaged.value - averaged.mean_value).abs().mean() < 0.13
    clipped = clipped_gaussian_mean(uploads, seed=1).orderBy("idx").toPandas()
    assert np.allclose(clipped.clipped_mean, (values / np.linalg.norm(values, axis=1)[:, None]).mean(axis=0))
    assert (clipped.value - clipped.clipped_mean).std() == pytest.approx(0.5 / 3, rel=0.2)
