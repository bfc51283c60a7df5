"""Projections, filters and row cleaning.

All operators take and return DataFrames and keep row order irrelevant: results are multisets or keyed tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siteforge.functions.columns import clean_double, missing, require_columns, to_long
from siteforge.functions.quantiles import exact_quantiles
from siteforge.functions.small import collect_small

POSITIVE_LABELS = ("M", "YES", 1)


def strip_column_names(df: DataFrame) -> DataFrame:
    """Trim outer white space from every column name; inner spaces stay. Fails if two names collide."""
    names = [c.strip() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"trimmed column names collide: {names}")
    return df.toDF(*names)


def drop_columns(df: DataFrame, names=("id",)) -> DataFrame:
    """Remove named columns; an absent name is an error."""
    require_columns(df, names)
    return df.select([F.col(f"`{c}`") for c in df.columns if c not in set(names)])


def select_by_type(df: DataFrame, kind: str = "numeric", exclude=()) -> DataFrame:
    """Keep the numeric (integer or floating) columns, or the text columns, in table order."""
    if kind == "numeric":
        wanted = T.NumericType
    elif kind == "text":
        wanted = T.StringType
    else:
        raise ValueError("kind must be 'numeric' or 'text'")
    keep = [f.name for f in df.schema.fields if isinstance(f.dataType, wanted) and f.name not in set(exclude)]
    return df.select([F.col(f"`{c}`") for c in keep])


def select_features_label(df: DataFrame, features, label: str, keep=(), label_alias: str = "label") -> DataFrame:
    """Project key columns, a fixed feature list and the label (renamed); every named column must exist."""
    require_columns(df, list(keep) + list(features) + [label])
    return df.select(*[F.col(f"`{c}`") for c in list(keep) + list(features)], F.col(f"`{label}`").alias(label_alias))


def select_existing(df: DataFrame, requested, label: str) -> DataFrame:
    """Keep requested features that exist, in requested order, then the label.

    Fails when no requested feature exists or the label is absent."""
    present = [c for c in requested if c in df.columns]
    if not present:
        raise ValueError(f"none of the requested features exist: {list(requested)}")
    if label not in df.columns:
        raise ValueError(f"label column {label!r} is absent")
    return df.select(*[F.col(f"`{c}`") for c in present], F.col(f"`{label}`"))


def sentinel_to_null(df: DataFrame, sentinel: str = "?") -> DataFrame:
    """In every text column, a cell exactly equal to the sentinel becomes null; other cells are unchanged."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(sentinel), F.lit(None).cast("string")).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(out)


def no_missing(df: DataFrame, columns=None) -> Column:
    """True when none of the columns is null (or NaN for floating columns)."""
    cols = list(columns) if columns is not None else df.columns
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~missing(df, c)
    return cond


def drop_missing(df: DataFrame, columns=None) -> DataFrame:
    """Drop every row with a null, or a NaN in a floating column, in any (or the given) column."""
    return df.filter(no_missing(df, columns))


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)]


def column_medians(df: DataFrame, columns) -> dict:
    """Exact interpolated median of each column over its non-null, non-NaN values (None when empty)."""
    long = to_long(df, [], columns)
    rows = collect_small(exact_quantiles(long, ["feature"], [0.5]))
    medians = {c: None for c in columns}
    medians.update({r["feature"]: r["q0"] for r in rows})
    return medians


def impute_median(df: DataFrame, columns=None) -> DataFrame:
    """Fill gaps in numeric columns with the column's interpolated median; filled columns become doubles.

    Text columns are left alone. A column with no values stays null."""
    targets = list(columns) if columns is not None else numeric_columns(df)
    medians = column_medians(df, targets)
    out = []
    for c in df.columns:
        if c in targets:
            m = medians[c]
            out.append(F.coalesce(clean_double(c), F.lit(m).cast("double")).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(out)


NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def coerce_numeric(df: DataFrame, columns) -> DataFrame:
    """Make the given columns doubles; null, NaN and unparseable text become 0.0. Other columns pass through."""
    targets = set(columns)
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in targets:
            if isinstance(f.dataType, T.StringType):
                parsed = F.when(c.rlike(NUMERIC_TEXT), F.trim(c).try_cast("double"))
            else:
                parsed = c.cast("double")
            c = F.coalesce(F.nanvl(parsed, F.lit(None).cast("double")), F.lit(0.0))
        out.append(c.alias(f.name))
    return df.select(out)


def binarize(df: DataFrame, label: str, positives=POSITIVE_LABELS) -> Column:
    """1 when the label equals a positive value of the column's own type (case-sensitive), else 0; never null."""
    if isinstance(df.schema[label].dataType, T.StringType):
        values = [p for p in positives if isinstance(p, str)]
    else:
        values = [p for p in positives if not isinstance(p, str)]
    return F.when(F.col(f"`{label}`").isin(values), F.lit(1)).otherwise(F.lit(0)).cast("int")


def binarize_label(df: DataFrame, label: str, out: str = "label", positives=POSITIVE_LABELS) -> DataFrame:
    """Add a 0/1 label column beside the raw one."""
    return df.withColumn(out, binarize(df, label, positives))


def drop_duplicates(df: DataFrame, subset=None, count_col: str | None = None, keep_min: str | None = None) -> DataFrame:
    """One row per set of equal rows (null equals null). Optionally count copies, or keep the smallest key.

    ``subset`` names the columns that define equality; ``keep_min`` names a key column left out of equality
    whose smallest value is kept for each set."""
    cols = list(subset) if subset is not None else [c for c in df.columns if c != keep_min]
    aggs = []
    if keep_min:
        aggs.append(F.min(keep_min).alias(keep_min))
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    if not aggs:
        return df.dropDuplicates(cols) if subset is not None else df.distinct()
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(*aggs)
    order = [c for c in df.columns if c in cols or c == keep_min] + ([count_col] if count_col else [])
    return grouped.select(*[F.col(f"`{c}`") for c in order])


def iqr_fences(df: DataFrame, columns, k: float = 1.5, by=()) -> DataFrame:
    """Per column (and group): q1, q3 and the fences q1 - k IQR, q3 + k IQR over non-null values."""
    long = to_long(df, list(by), columns)
    q = exact_quantiles(long, list(by) + ["feature"], [0.25, 0.75])
    iqr = F.col("q1") - F.col("q0")
    return q.select(
        *by, "feature", F.col("q0").alias("q1"), F.col("q1").alias("q3"),
        (F.col("q0") - F.lit(k) * iqr).alias("low"), (F.col("q1") + F.lit(k) * iqr).alias("high"),
    )


def iqr_filter(df: DataFrame, columns, k: float = 1.5) -> DataFrame:
    """Drop a row when any non-null value lies strictly outside its column's IQR fences.

    Fences come from the unfiltered table; nulls (and NaN) never drop a row; IQR 0 makes every other value an
    outlier. The fences are one pair per column, inlined as literals."""
    fences = {r["feature"]: (r["low"], r["high"]) for r in collect_small(iqr_fences(df, columns, k))}
    keep = F.lit(True)
    for c in columns:
        if c not in fences:
            continue
        lo, hi = fences[c]
        v = clean_double(c)
        keep = keep & (v.isNull() | ((v >= F.lit(lo)) & (v <= F.lit(hi))))
    return df.filter(keep)


def eligible_sites(df: DataFrame, label_col: str = "label", site_col: str = "site") -> DataFrame:
    """Sites holding both label classes: site, rows, positives."""
    stats = df.groupBy(site_col).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(label_col).cast("long")).alias("positives"))
    return stats.filter((F.col("positives") > 0) & (F.col("positives") < F.col("rows")))


def attach_labels(features: DataFrame, labels: DataFrame, keys) -> DataFrame:
    """Join a features table and a labels table row for row on ``keys``; fails when a key has no partner."""
    keys = list(keys)
    lonely = features.select(*keys).join(labels.select(*keys), keys, "left_anti").limit(1).count()
    lonely += labels.select(*keys).join(features.select(*keys), keys, "left_anti").limit(1).count()
    if lonely:
        raise ValueError(f"features and labels do not match on {keys}")
    return features.join(labels, keys, "inner")


def pool_sites(parts) -> DataFrame:
    """Append per-site tables into one, keeping every row (repeats included)."""
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
