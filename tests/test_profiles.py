"""Profile jobs without reference SQL, checked against pandas and numpy on the small tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from siteforge import jobs
from siteforge.sources.tables import BREAST_FEATURES, PROSTATE_FEATURES


def _clean(pdf: pd.DataFrame, cols) -> pd.DataFrame:
    return pdf[cols].astype(float).replace([np.inf, -np.inf], np.nan)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_correlation_matrix_matches_pandas(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    exams = _clean(pd.read_parquet(os.path.join(path, "breast_exams.parquet")), BREAST_FEATURES)
    got = jobs.correlation_matrix(spark, path).toPandas().set_index(["a", "b"])
    ref = exams.corr(min_periods=2)
    for a in BREAST_FEATURES[:6]:
        for b in BREAST_FEATURES:
            both = exams[[a, b]].dropna() if a != b else exams[[a]].dropna()
            assert got.loc[(a, b), "rows"] == len(both)
            r = got.loc[(a, b), "r"]
            if np.isnan(ref.loc[a, b]) or both[a].std() == 0 or both[b].std() == 0:
                assert r is None or np.isnan(r)
            else:
                assert math.isclose(r, ref.loc[a, b], rel_tol=1e-9, abs_tol=1e-12)


def test_kde_matches_numpy(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    scans = pd.read_parquet(os.path.join(path, "prostate_scans.parquet"))
    got = jobs.kde(spark, path).toPandas()
    for f in ["radius", "smoothness"]:
        x = scans[f].dropna().to_numpy(dtype=float)
        h = x.std(ddof=1) * len(x) ** (-0.2)
        grid = np.linspace(x.min(), x.max(), 200)
        dens = np.exp(-(((grid[:, None] - x[None, :]) / h) ** 2) / 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
        mine = got[got.feature == f].sort_values("point")
        assert np.allclose(mine.x, grid, rtol=1e-12) and np.allclose(mine.density, dens, rtol=1e-9)


def test_histogram_auto_follows_the_width_rule(spark, data_root):
    path = os.path.join(data_root, "odd")
    exams = _clean(pd.read_parquet(os.path.join(path, "breast_exams.parquet")), BREAST_FEATURES)
    got = jobs.histogram_auto(spark, path).toPandas()
    for f in ["radius_mean", "area_worst"]:
        x = exams[f].dropna().to_numpy()
        n, r = len(x), x.max() - x.min()
        q1, q3 = np.quantile(x, [0.25, 0.75])
        sturges = r / (math.log2(n) + 1)
        width = min(2 * (q3 - q1) * n ** (-1 / 3), sturges) if q3 > q1 else sturges
        k = max(1, math.ceil(r / width))
        mine = got[got.feature == f].sort_values("bin")
        assert len(mine) == k and mine.rows.sum() == n
        edges = x.min() + np.arange(k + 1) * (r / k)
        counts = np.clip(np.floor((x - x.min()) / (r / k)), 0, k - 1).astype(int)
        assert mine.rows.tolist() == np.bincount(counts, minlength=k).tolist()
        assert np.allclose(mine.lower, edges[:-1])


def test_pair_density_counts_complete_pairs(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    scans = pd.read_parquet(os.path.join(path, "prostate_scans.parquet"))
    got = jobs.pair_density(spark, path).toPandas()
    assert set(zip(got.a, got.b)) == {(a, b) for i, a in enumerate(PROSTATE_FEATURES) for b in PROSTATE_FEATURES[i + 1:]}
    both = scans[["radius", "area"]].dropna()
    assert got[(got.a == "radius") & (got.b == "area")].rows.sum() == len(both)
