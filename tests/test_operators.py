"""Edge cases of the operators on small rows built here, checked against numpy or hand-worked answers."""

from __future__ import annotations

import datetime
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from siteforge.functions.columns import to_long
from siteforge.functions.quantiles import exact_quantiles
from siteforge.operators import clean as C
from siteforge.operators import features as FT
from siteforge.operators import metrics as M
from siteforge.operators import parameters as PR
from siteforge.operators import split as SP


def values_df(spark, values, dtype="bigint", name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_quantiles_match_pandas_interpolation(spark):
    long = to_long(values_df(spark, [1, 2, 3, 10]), [], ["x"])
    row = exact_quantiles(long, [], [0.25, 0.5, 0.75]).first()
    assert (row.q0, row.q1, row.q2) == (1.75, 2.5, 4.75)


def test_quantiles_large_group_uses_sketch_bracket(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(size=60_000), np.zeros(25_000)])
    df = spark.createDataFrame(pd.DataFrame({"value": vals, "g": 1})).repartition(7)
    row = exact_quantiles(df, ["g"], [0.1, 0.5, 0.9]).first()
    assert np.allclose([row.q0, row.q1, row.q2], np.quantile(vals, [0.1, 0.5, 0.9]), rtol=0, atol=1e-12)


def test_impute_median_fills_interpolated_median(spark):
    out = C.impute_median(values_df(spark, [1, 2, 3, 10, None])).collect()
    assert sorted(r.x for r in out) == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_iqr_filter_fences_and_nulls(spark):
    kept = sorted((r.x is None, r.x) for r in C.iqr_filter(values_df(spark, [1, 2, 3, 10, None]), ["x"]).collect())
    assert kept == [(False, 1), (False, 2), (False, 3), (True, None)]
    kept = sorted(r.x for r in C.iqr_filter(values_df(spark, [1, 1, 1, 1, 2]), ["x"]).collect())
    assert kept == [1, 1, 1, 1]


def test_sentinel_and_binarize(spark):
    df = values_df(spark, ["?", "a ? b", "M", "YES", "B", "yes", None], "string", "t")
    out = C.binarize_label(C.sentinel_to_null(df), "t").collect()
    assert [r.t for r in out[:2]] == [None, "a ? b"]
    labels = C.binarize_label(df, "t").collect()
    assert [r.label for r in labels[2:]] == [1, 1, 0, 0, 0]


def test_one_hot_drops_first_sorted_category(spark):
    df = values_df(spark, ["b", "a", "c"], "string", "c")
    assert FT.one_hot(df, ["c"]).columns == ["c_b", "c_c"]


@pytest.mark.parametrize("parts", [1, 7])
def test_split_sizes_are_exact_and_partition_free(spark, parts):
    df = spark.range(11).withColumnRenamed("id", "k").repartition(parts)
    split = {r.k: r.split for r in SP.train_test_split(df, ["k"], seed=5).collect()}
    assert sum(v == "test" for v in split.values()) == 3
    again = {r.k: r.split for r in SP.train_test_split(df.repartition(3), ["k"], seed=5).collect()}
    assert split == again
    val = SP.validation_split(df.withColumn("site", F.lit(1)), ["k"], seed=5).filter("split = 'validation'").count()
    assert val == 2
    folds = sorted(pd.Series([r.fold for r in SP.kfold_assign(df, ["k"], 5, seed=5).collect()]).value_counts().tolist(), reverse=True)
    assert folds == [3, 2, 2, 2, 2]


def test_batches_cover_each_epoch_once(spark):
    df = spark.range(70).withColumnRenamed("id", "k").withColumn("site", F.lit(1))
    b = SP.batch_assign(df, ["k"], epochs=3, batch_size=32).toPandas()
    sizes = b.groupby(["epoch", "batch"]).size().unstack(0)
    assert sizes.loc[0].tolist() == [32, 32, 32] and sizes.loc[2].tolist() == [6, 6, 6]
    assert (b.groupby("epoch").k.nunique() == 70).all()


def test_batches_do_not_depend_on_the_columns_returned(spark):
    df = spark.range(70).selectExpr("id as k", "id / 7 as x", "id % 2 as site")
    whole = SP.batch_assign(df, ["k", "x"], batch_size=4).select("k", "site", "epoch", "batch")
    assert sorted(SP.batch_assign(df, ["k", "x"], batch_size=4, keep=["k", "site"]).collect()) == sorted(whole.collect())


def _uploads(spark):
    rows = []
    for site, val in [(1, 1.0), (2, 2.0), (3, 6.0)]:
        for idx in range(2):
            rows.append((1, 0, site, "w", idx, val, datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)))
    rows.append((1, 0, 4, "w", 0, 100.0, datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)))
    return spark.createDataFrame(rows, "run_id bigint, round bigint, site bigint, layer string, idx bigint, value double, uploaded_at timestamp")


def test_average_is_unweighted_over_complete_uploads(spark):
    out = PR.average_parameters(_uploads(spark)).orderBy("idx").collect()
    assert [(r.sites, r.value) for r in out] == [(3, 3.0), (3, 3.0)]
    status = {r.site: r.status for r in PR.upload_validation(_uploads(spark)).collect()}
    assert status[4] == "truncated" and status[1] == "complete"


def test_laplace_noise_has_the_right_spread(spark):
    rows = spark.range(20_000).select(F.lit(1).cast("long").alias("run_id"), F.lit(0).cast("long").alias("round"),
                                      F.lit(1).cast("long").alias("site"), F.lit("w").alias("layer"), F.col("id").alias("idx"),
                                      F.lit(0.0).alias("value"))
    noise = np.array([r.noisy for r in PR.laplace_noise(rows, seed=11).collect()])
    assert abs(noise.var() - 2 * 0.1**2) < 0.1 * 2 * 0.1**2
    assert abs(np.median(noise)) < 0.01


def test_auc_and_best_threshold_worked_example(spark):
    rows = [(1, s) for s in (0.9, 0.8, 0.6, 0.3)] + [(0, s) for s in (0.7, 0.6, 0.4, 0.1)]
    scored = spark.createDataFrame(rows, "label bigint, score double").withColumn("model", F.lit("m"))
    assert math.isclose(M.roc_auc(scored).first().auc, 0.71875)
    best = M.best_threshold(scored).first()
    assert best.threshold == 0.3 and math.isclose(best.f1, 8 / 11)
    tricky = spark.createDataFrame([(0, 0.9), (1, 0.8)], "label bigint, score double").withColumn("model", F.lit("m"))
    assert M.best_threshold(tricky).first().threshold == 0.8


def test_pca_matches_numpy_up_to_sign(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 4)) @ rng.normal(size=(4, 4))
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id bigint, a double, b double, c double, d double")
    scores, _ = FT.pca(df, ["a", "b", "c", "d"], 2, "id")
    got = scores.toPandas().sort_values("id")[["PC1", "PC2"]].to_numpy()
    z = (x - x.mean(0)) / x.std(0)
    _, _, vt = np.linalg.svd(z, full_matrices=False)
    ref = z @ vt[:2].T
    assert np.allclose(np.abs(got), np.abs(ref), atol=1e-8)
