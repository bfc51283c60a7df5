"""The cancer-risk table against SQL, and patient scores against a plain calculation."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from siteforge import jobs
from siteforge.plans.patients import HOSPITAL_CANCER_RISK, LINEAR_FEATURES, score_current_patients
from tests.compare import assert_same_rows
from tests.conftest import duck_over


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_risk_table_matches_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = jobs.prepare_hospital_cancer_risk(spark, path).toPandas()
    expected = duck_over(path).execute(HOSPITAL_CANCER_RISK).df()
    assert_same_rows(rows.drop(columns="split"), expected[[c for c in rows.columns if c != "split"]], name=folder)
    sides = rows.groupby("subject_id").split.agg(["nunique", "first"])
    assert (sides["nunique"] == 1).all() and (sides["first"] == "test").sum() == math.ceil(0.2 * len(sides))


def test_patients_are_scored_with_the_newest_complete_model(spark):
    """Made-up uploads: run 2 is newer, but its last round has a NaN; run 3 has no linear model."""
    uploads = []
    for run, round_, day, scale in ((1, 0, 1, 9.0), (2, 0, 2, 0.5), (2, 1, 3, float("nan")), (3, 0, 4, 1.0)):
        layer = "linear" if run < 3 else "layers.0"
        uploads += [(run, round_, 1, f"{layer}.weight", i, scale * (i + 1), f"2024-01-0{day}") for i in range(10)]
        uploads.append((run, round_, 1, f"{layer}.bias", 0, -0.25, f"2024-01-0{day}"))
    updates = spark.createDataFrame(uploads, "run_id long, round long, site long, layer string, idx long, value double, day string")
    updates = updates.selectExpr("* except (day)", "cast(day as timestamp) as uploaded_at")

    from siteforge.sources.tables import BREAST_FEATURES
    rng = np.random.default_rng(1)
    exams = [(i % 5, 1 + i % 2, "M", *map(float, rng.normal(size=15)), f"2024-02-{i + 1:02d}") for i in range(20)]
    exams[19] = (*exams[19][:3], None, *exams[19][4:])
    kinds = ", ".join(f"{f} double" for f in BREAST_FEATURES)
    table = spark.createDataFrame(exams, f"id long, site long, diagnosis string, {kinds}, day string").selectExpr("* except (day)", "cast(day as timestamp) as recorded_at")
    found = {r.id: r for r in score_current_patients(table, updates).collect()}

    at = [3 + BREAST_FEATURES.index(f) for f in LINEAR_FEATURES]
    for i in range(15, 20):
        row = exams[i]
        z = -0.25
        for k, c in enumerate(at):
            values = np.array([e[c] for e in exams if e[1] == row[1] and e[c] is not None])
            z += 0.5 * (k + 1) * (0.0 if row[c] is None else (row[c] - values.mean()) / values.std())
        got = found[row[0]]
        assert (got.site, got.run_id, got["round"], got.predicted) == (row[1], 2, 0, int(z >= 0))
        assert got.score == pytest.approx(1 / (1 + math.exp(-z)))
    with pytest.raises(ValueError, match="complete linear model"):
        score_current_patients(table, updates.where("run_id = 3"))
