"""Ranks and running sums over very large groups.

A window partitioned by model or site runs each group in one task, and one site may hold a third of all rows.
Groups of more than ``rows_per_bucket`` rows are therefore cut into value ranges that hold about equally many rows: between
quantiles of the values, however skewed these are. A window runs inside each range, and offsets from a small table
of range totals (broadcast after a size check) turn its results into group-wide ones. Only rows of equal value have to share a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteforge.functions.small import join_small, materialize_small, stored

ROWS_PER_BUCKET = 500_000
QUANTILES = 256
#: One in so many quantiles is looked at first when a value's range is searched.
COARSE = 16
#: Equal ranges of uniform draws for each ``rows_per_bucket`` rows: enough of them to occupy every core.
UNIFORM_RANGES = 16


def ranked(df: DataFrame, keys, order_col: str, sums=(), descending: bool = False, tiebreak=(), pos_col: str = "pos",
           total_col: str = "group_rows", rows_per_bucket: int = ROWS_PER_BUCKET, uniform: bool = False, store: bool = False) -> DataFrame:
    """Add a 0-based position by ``order_col`` within each group, inclusive running sums ``cum_<c>`` of
    ``sums``, group totals ``total_<c>`` and the group's row count. Values that are ``uniform`` draws from (0, 1) are cut
    into equal ranges, without a look at their quantiles. With ``store`` the rows of a table with large groups are written before their two passes:
    for narrow tables whose values take long to compute."""
    keys, sums = list(keys), list(sums)
    if not keys:
        return ranked(df.withColumn("_all", F.lit(0)), ["_all"], order_col, sums, descending, tiebreak, pos_col, total_col, rows_per_bucket, uniform, store).drop("_all")
    order = [F.col(order_col).desc() if descending else F.col(order_col).asc(), *[F.col(t) for t in tiebreak]]
    large, found = materialize_small(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > rows_per_bucket))
    if not found:
        whole = Window.partitionBy(*keys)
        upto = whole.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.select("*", (F.row_number().over(upto) - 1).cast("long").alias(pos_col), F.count(F.lit(1)).over(whole).alias(total_col),
                         *[F.sum(c).over(upto).alias(f"cum_{c}") for c in sums], *[F.sum(c).over(whole).alias(f"total_{c}") for c in sums])

    df = stored(df) if store else df
    if uniform:
        parts = F.coalesce(F.ceil(F.col("_n") / rows_per_bucket) * UNIFORM_RANGES, F.lit(1))
        d = df.join(F.broadcast(large), keys, "left").withColumn("_b", F.floor(F.col(order_col) * parts)).drop("_n")
    else:
        x = F.col(order_col).cast("double")
        d = join_small(df, _edges(df, large, keys, order_col, rows_per_bucket), keys, "left")
        d = d.withColumn("_below", _edges_below(x)).withColumn("_b", _value_range(x, F.col("_below"))).drop("_below", "_edges", "_coarse", "_parts")
    if descending:
        d = d.withColumn("_b", -F.col("_b"))
    totals = d.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_t_rows"), *[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys,
        "_b",
        F.coalesce(F.sum("_t_rows").over(before), F.lit(0)).alias("_o_rows"),
        F.sum("_t_rows").over(whole).alias(total_col),
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums],
        *[F.sum(f"_t_{c}").over(whole).alias(f"total_{c}") for c in sums],
    )
    d = join_small(d, offsets, keys + ["_b"])
    inside = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return d.select(
        *df.columns,
        (F.col("_o_rows") + F.row_number().over(inside) - 1).alias(pos_col),
        total_col,
        *[(F.col(f"_o_{c}") + F.sum(c).over(inside)).alias(f"cum_{c}") for c in sums],
        *[f"total_{c}" for c in sums],
    )


def value_ranges(df: DataFrame, large: DataFrame, keys, order_col: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add the number ``_b`` of the value range that a row lies in, growing with the value. The groups in ``large`` have some
    ``rows_per_bucket`` rows in a range. ``df`` and ``large`` have the group's row count ``_n``."""
    x = F.col(order_col).cast("double")
    d = join_small(df, _edges(df.drop("_n"), large, keys, order_col, rows_per_bucket), keys)
    d = d.withColumn("_below", _edges_below(x)).withColumn("_b", _value_range(x, F.col("_below")))
    wanted = F.ceil(F.col("_n") / rows_per_bucket)
    merged = F.least(F.floor(F.col("_b") * wanted / (F.col("_parts") * (QUANTILES + 1))), wanted - 1)
    return d.withColumn("_b", merged.cast("long")).drop("_below", "_edges", "_coarse", "_parts")


def _edges(df: DataFrame, large: DataFrame, keys, order_col: str, rows_per_bucket: int) -> DataFrame:
    """Per large group the quantiles of its values, and into how many ranges to cut the values between two of them."""
    values = join_small(df.select(*keys, F.col(order_col).cast("double").alias("_x")), large, keys)
    shares = [i / QUANTILES for i in range(QUANTILES + 1)]
    parts = F.ceil(F.first("_n") / F.lit(QUANTILES * rows_per_bucket)).alias("_parts")
    edges = values.groupBy(*keys).agg(F.percentile_approx("_x", shares, 10_000).alias("_edges"), parts)
    return edges.withColumn("_coarse", F.filter("_edges", lambda _, i: i % COARSE == 0))


def _edges_below(x: Column) -> Column:
    """How many edges lie below a value: whole steps of ``COARSE`` edges first, then single edges within the last step."""
    steps = F.size(F.filter("_coarse", lambda edge: edge < x))
    start = (steps - 1) * COARSE
    return F.when(steps == 0, 0).otherwise(start + F.size(F.filter(F.slice("_edges", start + 1, COARSE), lambda edge: edge < x)))


def _value_range(x: Column, below: Column | None = None) -> Column:
    """Number of the range that a value lies in, growing with the value; nulls come first, and small groups have one range.
    ``below`` is the number of edges below the value, where a column has it already."""
    below = _edges_below(x) if below is None else below
    low, high = F.get("_edges", below - 1), F.get("_edges", below)
    within = F.least(F.floor((x - low) / (high - low) * F.col("_parts")), F.col("_parts") - 1)
    return F.when(F.col("_edges").isNull(), 0).when(x.isNull(), -1).otherwise(below * F.col("_parts") + F.coalesce(within, F.lit(0))).cast("long")


def spread(df: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Deal rows evenly over all cores. Ranking leaves a group of moderate size in one partition, where a model fit would use one core.
    With ``rows_per_task`` there are as many more partitions as keep each at about that size."""
    spark = df.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if rows_per_task:
        parts = max(parts, -(-df.count() // rows_per_task))
    return df.repartition(parts, F.xxhash64(*df.columns))
