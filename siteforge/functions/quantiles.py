"""Exact quantiles with linear interpolation, computed without gathering any group into one task.

The quantile at probability p of n sorted values v is ``v[floor(h)] + (h - floor(h)) (v[ceil(h)] - v[floor(h)])``
with ``h = p (n - 1)``, as in pandas, numpy and DuckDB's ``quantile_cont``.

Method (two passes over the long table):

1. One aggregate per group gives n, min, max and a ``percentile_approx`` sketch on either side of each target
   probability. The sketch's rank error is at most n/accuracy, so a bracket of 4/accuracy on each side is
   guaranteed to hold the target ranks. Groups of at most ``4 * accuracy`` values use [min, max] instead.
2. Rows below each bracket are counted; rows inside are reduced to (value, count) pairs, so repeated values
   collapse, and a running count over these few values finds the exact order statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteforge.functions.small import join_small

DEFAULT_ACCURACY = 10_000


def exact_quantiles(long_df: DataFrame, keys, probs, value_col: str = "value", accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per group of ``keys``: n and one column ``q{i}`` per probability, over non-null values."""
    keys = list(keys)
    if not keys:
        out = exact_quantiles(long_df.withColumn("_all", F.lit(0)), ["_all"], probs, value_col, accuracy)
        return out.drop("_all")
    probs = [float(p) for p in probs]
    k = len(probs)
    v = F.col(value_col)
    data = long_df.select(*keys, v.cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    margin = 4.0 / accuracy
    lo_p = [max(0.0, p - margin) for p in probs]
    hi_p = [min(1.0, p + margin) for p in probs]
    stats = data.groupBy(*keys).agg(
        F.count("_v").alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", lo_p + hi_p, accuracy).alias("_approx"),
    )
    small_group = F.col("_n") <= F.lit(4 * accuracy)
    cols = [F.col(c) for c in keys] + [F.col("_n")]
    for i, p in enumerate(probs):
        lo = F.when(small_group | F.lit(lo_p[i] == 0.0), F.col("_min")).otherwise(F.col("_approx")[i])
        hi = F.when(small_group | F.lit(hi_p[i] == 1.0), F.col("_max")).otherwise(F.col("_approx")[k + i])
        h = F.lit(p) * (F.col("_n") - 1)
        cols += [
            lo.alias(f"_lo{i}"),
            hi.alias(f"_hi{i}"),
            F.floor(h).alias(f"_r{i}"),
            F.ceil(h).alias(f"_s{i}"),
            (h - F.floor(h)).alias(f"_f{i}"),
        ]
    brackets = stats.select(*cols)
    joined = join_small(data, brackets, keys)

    below = joined.groupBy(*keys).agg(
        *[F.count_if(F.col("_v") < F.col(f"_lo{i}")).alias(f"_below{i}") for i in range(k)]
    )
    inside = F.array(*[F.when((F.col("_v") >= F.col(f"_lo{i}")) & (F.col("_v") <= F.col(f"_hi{i}")), F.lit(i)) for i in range(k)])
    cells = (
        joined.select(*keys, "_v", F.explode(F.array_compact(inside)).alias("_i"))
        .groupBy(*keys, "_i", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(*keys, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = cells.withColumn("_cum", F.sum("_c").over(w))
    meta = brackets.join(below, keys, "left")
    meta_long = meta.select(
        *keys,
        "_n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_i"),
                        F.coalesce(F.col(f"_below{i}"), F.lit(0)).alias("_below"),
                        F.col(f"_r{i}").alias("_r"),
                        F.col(f"_s{i}").alias("_s"),
                        F.col(f"_f{i}").alias("_f"),
                    )
                    for i in range(k)
                ]
            )
        ).alias("_m"),
    ).select(*keys, "_n", "_m.*")
    located = join_small(cells, meta_long, keys + ["_i"])
    start = F.col("_below") + F.col("_cum") - F.col("_c")
    end = F.col("_below") + F.col("_cum")
    picked = located.groupBy(*keys, "_i").agg(
        F.max(F.when((start <= F.col("_r")) & (F.col("_r") < end), F.col("_v"))).alias("_vr"),
        F.max(F.when((start <= F.col("_s")) & (F.col("_s") < end), F.col("_v"))).alias("_vs"),
        F.first("_f").alias("_f"),
    )
    q = F.col("_vr") + F.col("_f") * (F.col("_vs") - F.col("_vr"))
    wide = picked.groupBy(*keys).agg(*[F.max(F.when(F.col("_i") == i, q)).alias(f"q{i}") for i in range(k)])
    return brackets.select(*keys, F.col("_n").alias("n")).join(wide, keys, "left")
