"""Preparation recipes: raw study tables to cleaned, projected, split tables and training matrices.

Each recipe is a chain of DataFrame operators. Writing is optional: given ``out_dir`` a recipe writes its
cleaned table and its feature and label tables per split, each keeping the row key so they can be joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteforge.functions.columns import nan_to_null, require_columns, to_long
from siteforge.functions.small import stored
from siteforge.operators.clean import (
    binarize,
    drop_duplicates,
    drop_missing,
    impute_median,
    iqr_filter,
    select_existing,
    sentinel_to_null,
    strip_column_names,
)
from siteforge.operators.features import standardize
from siteforge.operators.selection import anova_select
from siteforge.operators.split import train_test_split
from siteforge.sources.tables import (
    BREAST_FEATURES,
    BREAST_LABEL,
    BREAST_MEAN,
    LUNG_LABEL,
    LUNG_NUMERIC,
    PROSTATE_FEATURES,
    PROSTATE_LABEL,
)
from siteforge.sources.writers import write_delimited, write_splits


def breast_matrix(exams: DataFrame, features=BREAST_FEATURES, label: str = BREAST_LABEL, by=("site",), keep=(), fitted: DataFrame | None = None) -> DataFrame:
    """Training matrix: per site standardised features (population deviation over non-null, non-NaN values,
    0 for constant or empty columns), gaps then 0, and a 0/1 label (1 only for exactly 'M'). The label is
    never scaled; one output row per input row. Columns in ``keep`` pass through.

    Splits and folds are drawn on the stored exams and kept: the last digits of scaled values depend on the order of
    summation, so a draw on them would change with the partitioning. ``fitted`` has the same exams before the draw: means and
    deviations taken from it do not repeat the draw."""
    picked = select_existing(exams, features, label)
    present = [c for c in features if c in picked.columns]
    base = exams.select("id", "site", "recorded_at", *keep, *present, label)
    scaled = standardize(base, present, by=by, fill_missing=0.0, fitted=fitted)
    return scaled.select("id", "site", "recorded_at", *keep, *present, binarize(scaled, label).alias("label"))


def prepare_prostate_basic(scans: DataFrame, seed=42, out_dir: str | None = None) -> DataFrame:
    """NaN to null, drop gaps, dedup ignoring id (smallest id kept), IQR filter on the eight measurements,
    split 80/20 with exactly ceil(0.2 n) test rows."""
    require_columns(scans, [PROSTATE_LABEL], "label column")
    rows = drop_missing(nan_to_null(scans))
    rows = stored(drop_duplicates(rows, keep_min="id"))
    rows = iqr_filter(rows, PROSTATE_FEATURES)
    split = train_test_split(rows, ["id"], seed=seed)
    out = split.select("id", "split", *PROSTATE_FEATURES, PROSTATE_LABEL)
    if out_dir:
        out = stored(out)
        write_delimited(out.drop("split"), f"{out_dir}/cleaned", sep="\t")
        write_splits(out, f"{out_dir}/splits", ["id"], PROSTATE_FEATURES, [PROSTATE_LABEL], by=["split"])
    return out


def prepare_lung_basic(surveys: DataFrame, seed=42, out_dir: str | None = None) -> DataFrame:
    """Trim names, '?' to null, median fill (numeric to double), dedup full rows, IQR filter on the numeric
    columns, 0/1 label for exactly 'YES', split 80/20."""
    rows = sentinel_to_null(strip_column_names(surveys))
    rows = impute_median(rows, [c for c in LUNG_NUMERIC if c in rows.columns])
    rows = stored(drop_duplicates(rows))
    rows = iqr_filter(rows, LUNG_NUMERIC)
    rows = rows.select(*LUNG_NUMERIC, binarize(rows, LUNG_LABEL, ("YES",)).alias("label"), *[c for c in rows.columns if c not in LUNG_NUMERIC + [LUNG_LABEL]])
    keyed = rows.select(*LUNG_NUMERIC, "label", *[c for c in rows.columns if c not in LUNG_NUMERIC + ["label"]])
    split = train_test_split(keyed, keyed.columns, seed=seed)
    out = split.select("split", *LUNG_NUMERIC, "label")
    if out_dir:
        out.write.mode("overwrite").parquet(f"{out_dir}/cleaned")
        out = surveys.sparkSession.read.schema(out.schema).parquet(f"{out_dir}/cleaned")
        for part in ("train", "test"):
            part_rows = out.filter(F.col("split") == part)
            part_rows.select(*LUNG_NUMERIC).write.mode("overwrite").parquet(f"{out_dir}/X_{part}")
            part_rows.select("label").write.mode("overwrite").parquet(f"{out_dir}/y_{part}")
    return out


def clean_breast(exams: DataFrame) -> DataFrame:
    """NaN to null, drop gaps, dedup ignoring id (smallest id kept), IQR filter on the fifteen measurements."""
    rows = drop_missing(nan_to_null(exams))
    rows = stored(drop_duplicates(rows, keep_min="id"))
    return iqr_filter(rows, BREAST_FEATURES)


def prepare_breast_basic(exams: DataFrame, seed=42, out_dir: str | None = None, by=()) -> DataFrame:
    """Clean pooled exams, keep the ten mean measurements and the raw diagnosis, split 80/20 (per group
    when ``by`` is given)."""
    rows = clean_breast(exams)
    split = train_test_split(rows, rows.columns, seed=seed, by=by)
    out = split.select("id", "recorded_at", *by, "split", *BREAST_MEAN, BREAST_LABEL)
    if out_dir:
        out.write.mode("overwrite").parquet(f"{out_dir}/cleaned")
        out = exams.sparkSession.read.schema(out.schema).parquet(f"{out_dir}/cleaned")
        write_splits(out, f"{out_dir}/splits", ["id", "recorded_at"], BREAST_MEAN, [BREAST_LABEL], by=list(by) + ["split"])
    return out


def prepare_breast_single(exams: DataFrame, seed=42, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Pooled: drop gaps, standardise the fifteen measurements, keep the k best by ANOVA F (later column wins
    ties), split 80/20 per input row; long output (row, kept feature, standardised value)."""
    complete = drop_missing(nan_to_null(exams))
    labelled = complete.withColumn("label", binarize(complete, BREAST_LABEL))
    scores = anova_select(standardize(labelled, BREAST_FEATURES), BREAST_FEATURES, "label", k=k)
    kept = sorted((r["position"], r["feature"]) for r in scores.filter("kept").collect())
    names = [f for _, f in kept]
    rows = train_test_split(complete, complete.columns, seed=seed)
    rows = rows.select("id", "recorded_at", "split", binarize(rows, BREAST_LABEL).alias("label"), *names)
    wide = stored(standardize(rows, names, fitted=complete))
    long = to_long(wide, ["id", "recorded_at", "split", "label"], names, drop_missing=False)
    out = long.select("id", "recorded_at", "split", F.col("position").cast("int"), "feature", "value", F.col("label").cast("int"))
    if out_dir:
        spark = exams.sparkSession
        spark.createDataFrame(list(enumerate(names)), "position int, feature string").write.mode("overwrite").parquet(f"{out_dir}/features")
        write_splits(wide, f"{out_dir}/splits", ["id", "recorded_at"], names, ["label"],
                     by=["split"])
    return out


def prepare_lung_categorical(surveys: DataFrame, seed=42, k: int = 10, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Drop gaps, dedup, IQR filter on the numeric answers, one-hot gender, scale every feature, keep the forest's
    k most important features, split 80/20. Returns (split rows, PCA scores on the kept features); ``row``, a digest of the
    survey's answers, joins the two."""
    from siteforge.operators.features import one_hot, pca
    from siteforge.operators.selection import forest_importance

    rows = stored(drop_duplicates(drop_missing(strip_column_names(surveys))))
    rows = iqr_filter(rows, LUNG_NUMERIC)
    rows = train_test_split(rows, rows.columns, seed=seed).withColumn("row", F.md5(F.to_json(F.struct(*rows.columns))))
    rows = rows.withColumn("label", binarize(rows, LUNG_LABEL, ("YES",))).drop(LUNG_LABEL)
    rows = one_hot(rows, ["gender"])
    feats = [c for c in rows.columns if c not in ("label", "split", "row")]
    scaled = stored(standardize(stored(rows), feats))
    ranked = forest_importance(scaled, feats, "label", seed=seed)
    top = [r["feature"] for r in ranked.orderBy("rank").limit(k).collect()]
    split = scaled.select("row", "split", *top, "label")
    scores, variance = pca(split, top, 2, "row")
    if out_dir:
        split.write.mode("overwrite").parquet(f"{out_dir}/cleaned")
        scores.write.mode("overwrite").parquet(f"{out_dir}/pca")
        variance.write.mode("overwrite").parquet(f"{out_dir}/pca_variance")
    return split, scores
