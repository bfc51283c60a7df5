"""Per-site balanced preparation, restarts of multi-site training and uploads of different shapes."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from siteforge.operators.parameters import check_shapes


def local_descent(x, y, start, steps, rate):
    w = start.copy()
    inputs = np.column_stack([x, np.ones(len(x))])
    for _ in range(steps):
        w -= rate * inputs.T @ (1 / (1 + np.exp(-inputs @ w)) - y) / len(y)
    return w


@pytest.mark.parametrize("sizes, fails", [({1: (4, 4), 2: (4, 4)}, False), ({1: (4, 4), 2: (4, 2)}, False), ({1: (4, 4), 2: (3, 3)}, True)])
def test_uploads_of_another_shape_are_refused(spark, sizes, fails):
    rows = [(1, rnd, site, "w", i, 0.5) for site, rounds in sizes.items() for rnd, n in enumerate(rounds) for i in range(n)]
    uploads = spark.createDataFrame(rows, "run_id long, round long, site long, layer string, idx long, value double")
    if fails:
        with pytest.raises(ValueError, match="shapes"):
            check_shapes(uploads)
    else:
        check_shapes(uploads)
