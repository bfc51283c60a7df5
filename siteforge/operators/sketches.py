"""Approximate statistics for cheap profiling at scale: sketch quantiles and distinct counts.

Both are single aggregates with bounded per-group state (a quantile sketch, a HyperLogLog++ register set),
partially aggregated on the map side, so their cost is one scan whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteforge.functions.columns import to_long
from siteforge.functions.small import join_small


def approx_feature_quantiles(df: DataFrame, features, by=("site",), accuracy: int = 10_000, k: float = 1.5) -> DataFrame:
    """Sketch quartiles and IQR fences per group and feature; rank error at most n/accuracy."""
    long = to_long(df, list(by), features)
    q = long.groupBy(*by, "feature").agg(
        F.count("value").alias("values"), F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    return q.select(*by, "feature", F.col("values").cast("long"), q1.alias("q1"), med.alias("median"), q3.alias("q3"),
                    (q1 - k * (q3 - q1)).alias("low_fence"), (q3 + k * (q3 - q1)).alias("high_fence"))


def approx_distinct(df: DataFrame, column: str, by=("site",), rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Rows (exact) and an estimate of distinct ``column`` values per group; groups whose estimate is below
    ``exact_below`` are counted exactly in a second, small pass."""
    est = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(column, rsd).alias("_est"))
    small = est.filter(F.col("_est") < exact_below).select(*by)
    exact = (
        join_small(df, small, list(by), "left_semi").select(*by, column).distinct()
        .groupBy(*by).agg(F.count(F.col(column)).alias("_exact"))
    )
    out = est.join(exact, list(by), "left")
    return out.select(*by, F.col("rows").cast("long"), F.coalesce(F.col("_exact"), F.col("_est")).cast("long").alias("patients"))
