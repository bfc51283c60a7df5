"""Feature transforms: label codes, one-hot indicators, standardisation and principal components.

Each transform fits a small statistics table (per site or pooled) and applies it with a broadcast join or
inlined literals, so the same fit can be applied to other rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteforge.functions.columns import clean_double
from siteforge.functions.small import collect_small, join_small


def label_codes(df: DataFrame, columns) -> DataFrame:
    """Per column: distinct non-null values in code-point order with codes 0..k-1."""
    present = [c for c in columns if c in df.columns]
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in present]))
    values = df.select(pairs.alias("_p")).select("_p.*").filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column").orderBy("value")
    return values.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def label_encode(df: DataFrame, columns, key: str) -> DataFrame:
    """Long form: one row per key and category column with the value as stored and its code (null for null).
    Absent columns are skipped."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], f"{key} bigint, column string, value string, code int")
    codes = label_codes(df, present)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in present]))
    long = df.select(F.col(key), cells.alias("_p")).select(key, "_p.*")
    return join_small(long, codes, ["column", "value"], "left").select(key, "column", "value", "code")


def one_hot(df: DataFrame, columns, drop_first: bool = True, max_categories: int = 1000) -> DataFrame:
    """Replace each text column by 0/1 indicators ``<column>_<value>`` (appended last, sorted by value),
    without the first sorted category. Null cells give 0 in every indicator."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    codes = collect_small(label_codes(df, present), max_categories * len(present))
    cats: dict[str, list[str]] = {c: [] for c in present}
    for r in sorted(codes, key=lambda r: (r["column"], r["code"])):
        cats[r["column"]].append(r["value"])
    keep = [F.col(f"`{c}`") for c in df.columns if c not in set(present)]
    indicators = []
    for c in present:
        values = cats[c][1:] if drop_first else cats[c]
        indicators += [F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"{c}_{v}") for v in values]
    return df.select(*keep, *indicators)


def scaling_stats(df: DataFrame, features, by=()) -> DataFrame:
    """Per group: mean and population deviation of each feature over its non-null, non-NaN values."""
    aggs = []
    for i, f in enumerate(features):
        v = clean_double(f)
        aggs += [F.avg(v).alias(f"_m{i}"), F.stddev_pop(v).alias(f"_s{i}")]
    return df.groupBy(*by).agg(*aggs)


def standardize(df: DataFrame, features, by=(), fill_missing=None, fitted: DataFrame | None = None) -> DataFrame:
    """(x - mean)/population deviation per group; a zero deviation gives 0.0. Null and NaN stay null unless
    ``fill_missing`` gives a value for them (0.0 is the group mean after scaling). Other columns pass.
    Means and deviations are those of ``fitted``, by default of ``df`` itself."""
    by = list(by)
    stats = scaling_stats(df if fitted is None else fitted, features, by)
    if by:
        joined = join_small(df, stats, by)
        m = {f: F.col(f"_m{i}") for i, f in enumerate(features)}
        s = {f: F.col(f"_s{i}") for i, f in enumerate(features)}
    else:
        row = collect_small(stats, 1)[0]
        joined = df
        m = {f: F.lit(row[f"_m{i}"]).cast("double") for i, f in enumerate(features)}
        s = {f: F.lit(row[f"_s{i}"]).cast("double") for i, f in enumerate(features)}
    out = []
    for c in df.columns:
        if c in features:
            v = clean_double(c)
            scaled = F.when(v.isNull(), F.lit(None).cast("double")).when(s[c] > 0, (v - m[c]) / s[c]).otherwise(F.lit(0.0))
            if fill_missing is not None:
                scaled = F.coalesce(scaled, F.lit(float(fill_missing)))
            out.append(scaled.alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return joined.select(out)


def covariance_matrix(df: DataFrame, features) -> np.ndarray:
    """Population covariance matrix of complete rows, from one distributed aggregate."""
    d = len(features)
    aggs = [F.covar_pop(F.col(a), F.col(b)).alias(f"c{i}_{j}") for i, a in enumerate(features) for j, b in enumerate(features) if j >= i]
    row = collect_small(df.agg(*aggs), 1)[0]
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    return cov


def principal_components(cov: np.ndarray, k: int):
    """Top-k unit eigenvectors (columns), each signed so its largest-magnitude loading is positive, and the
    explained variance share of each."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = vecs[:, order]
    for j in range(comps.shape[1]):
        if comps[np.argmax(np.abs(comps[:, j])), j] < 0:
            comps[:, j] = -comps[:, j]
    total = vals.sum()
    share = vals[order] / total if total > 0 else np.zeros(len(order))
    return comps, share


def pca(df: DataFrame, features, k: int = 2, key: str = "id"):
    """Standardise complete rows (pooled, population deviation), project onto the top-k components.

    Returns the scores (key, PC1..PCk) and the explained variance table (component, variance_share)."""
    complete = df.filter(F.lit(True) if not features else F.greatest(*[F.lit(False)] + [clean_double(f).isNull() for f in features]) == F.lit(False))
    scaled = standardize(complete.select(key, *features), features)
    cov = covariance_matrix(scaled, features)
    comps, share = principal_components(cov, k)
    cols = [sum((F.col(f) * float(comps[i, j]) for i, f in enumerate(features)), F.lit(0.0)).alias(f"PC{j + 1}") for j in range(comps.shape[1])]
    scores = scaled.select(key, *cols)
    spark = df.sparkSession
    variance = spark.createDataFrame([(f"PC{j + 1}", float(share[j])) for j in range(len(share))], "component string, variance_share double")
    return scores, variance
