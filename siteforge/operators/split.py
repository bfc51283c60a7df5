"""Exact-size, repeatable splits: train/test, validation, k folds and mini-batches.

Rows are ordered by a keyed uniform draw on their own content, so membership repeats for a seed and never
depends on partitioning or file order. Positions come from the bucketed ranking helper; because the draw is
uniform, its value-range buckets are balanced whatever the key skew.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteforge.functions.keyed import key_text, keyed_uniform, zone_free
from siteforge.functions.ordering import ranked


def _positions(df: DataFrame, keys, seed, purpose: str, by=(), keep=None) -> DataFrame:
    u = keyed_uniform(seed, purpose, *zone_free(df, keys))
    cols = df.columns if keep is None else keep
    r = ranked(df.select(*cols, u.alias("_u")), list(by), "_u", uniform=True, store=keep is not None)
    return r.select(*cols, "pos", "group_rows")


def train_test_split(df: DataFrame, keys, seed=42, test_fraction: float = 0.2, by=(), col: str = "split") -> DataFrame:
    """Add ``split``: exactly ceil(test_fraction n) rows 'test' per group (n rows), the rest 'train'."""
    r = _positions(df, keys, seed, "train_test_split", by)
    cut = F.ceil(F.col("group_rows") * F.lit(test_fraction) - F.lit(1e-9))
    return r.withColumn(col, F.when(F.col("pos") < cut, F.lit("test")).otherwise(F.lit("train"))).drop("pos", "group_rows")


def validation_split(df: DataFrame, keys, seed=42, fraction: float = 0.2, by=("site",), col: str = "split", keep=None) -> DataFrame:
    """Add ``split``: exactly floor(fraction m) rows 'validation' per group of m rows, the rest 'train'. ``keep`` names the columns
    to return, those of ``by`` among them; by default all."""
    r = _positions(df, keys, seed, "validation_split", by, keep)
    cut = F.floor(F.col("group_rows") * F.lit(fraction) + F.lit(1e-9))
    return r.withColumn(col, F.when(F.col("pos") < cut, F.lit("validation")).otherwise(F.lit("train"))).drop("pos", "group_rows")


def kfold_assign(df: DataFrame, keys, k: int = 5, seed=42, by=(), col: str = "fold") -> DataFrame:
    """Add ``fold`` 0..k-1 dealt round-robin over a shuffled order: the first n mod k folds get one more row."""
    r = _positions(df, keys, seed, "kfold_assign", by)
    return r.withColumn(col, (F.col("pos") % k).cast("int")).drop("pos", "group_rows")


def batch_assign(df: DataFrame, keys, epochs: int = 3, batch_size: int = 32, seed=42, by=("site",), keep=None) -> DataFrame:
    """One row per input row and epoch with ``batch``: each epoch reshuffles every group into batches of
    ``batch_size``; the last batch holds the rest. ``keep`` names the columns to return, those of ``by`` among them; by default all."""
    cols = df.columns if keep is None else keep
    keyed = df.select(*cols, key_text(*zone_free(df, keys)).alias("_row"))
    with_epoch = keyed.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))).withColumn("epoch", F.col("epoch").cast("int"))
    drawn = with_epoch.withColumn("_u", keyed_uniform(seed, "batch_assign", "epoch", "_row")).drop("_row")
    r = ranked(drawn, [*by, "epoch"], "_u", uniform=True, store=keep is not None)
    return r.select(*cols, "epoch", F.floor(F.col("pos") / batch_size).cast("int").alias("batch"))


def test_rows(n: int, fraction: float = 0.2) -> int:
    return math.ceil(n * fraction - 1e-9)
