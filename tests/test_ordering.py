"""Bucketed ranks and running sums equal a plain window, whatever the bucket count."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from siteforge.functions import ordering
from siteforge.functions.ordering import ranked, spread


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(11)
    data = []
    for i in range(500):
        g = "big" if i < 400 else ("small" if i < 490 else "flat")
        v = float(np.round(rng.normal(), 1)) if g != "flat" else 2.0  # ties everywhere; one constant group
        data.append((g, v, int(rng.integers(0, 2)), i % 3))
    data.append(("small", None, 1, 0))  # a null value sorts first, as in a window
    return spark.createDataFrame(data, "g string, v double, w long, t int")


@pytest.mark.parametrize("per_bucket,descending", [(7, False), (7, True), (10_000, False)])
def test_ranked_equals_window(rows, per_bucket, descending):
    got = ranked(rows, ["g"], "v", sums=["w"], descending=descending, tiebreak=["t"], rows_per_bucket=per_bucket)
    order = (F.col("v").desc() if descending else F.col("v").asc(), F.col("t"))
    w = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = rows.select("g", "v", "t", F.sum("w").over(w).alias("cum_w"), F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"))
    # Rows tied on (v, t) may swap positions, so compare running sums at the last row of each tie.
    key = ["g", "v", "t"]
    a = {(r.g, r.v, r.t): r.cum_w for r in got.groupBy(*key).agg(F.max("cum_w").alias("cum_w")).collect()}
    b = {(r.g, r.v, r.t): r.cum_w for r in want.groupBy(*key).agg(F.max("cum_w").alias("cum_w")).collect()}
    assert a == b
    pos = got.groupBy("g").agg(F.collect_list("pos").alias("p"), F.first("group_rows").alias("n")).collect()
    for r in pos:
        assert sorted(r.p) == list(range(r.n))


def test_skewed_values_are_spread(spark):
    rows = spark.range(2000).select(F.lit("g").alias("g"), F.exp(F.col("id") / 50).alias("v"))
    got = ranked(rows, ["g"], "v", rows_per_bucket=100)
    assert got.filter("pos != round(50 * ln(v))").count() == 0
    ranges = ordering._edges(rows, spark.createDataFrame([("g", 2000)], "g string, _n long"), ["g"], "v", 100)
    placed = rows.join(ranges, "g").groupBy(ordering._value_range(F.col("v"))).count()
    assert placed.agg(F.max("count")).first()[0] <= 20


def test_uniform_draws_are_ranked_in_equal_ranges(spark):
    rows = spark.range(2000).select((F.col("id") % 2).alias("g"), ((F.col("id") * 7 % 2000 + 0.5) / 2000).alias("u"))
    got = ranked(rows, ["g"], "u", rows_per_bucket=100, uniform=True)
    assert got.filter("pos != floor(u * 1000) or group_rows != 1000").count() == 0


def test_edges_below_a_value_are_counted(spark):
    edges = [float(i // 3) for i in range(257)]
    rows = spark.createDataFrame([(v, edges, edges[::ordering.COARSE]) for v in (-1.0, 0.0, 0.5, 5.0, 40.2, 85.0, 99.0)], "v double, _edges array<double>, _coarse array<double>")
    for r in rows.withColumn("n", ordering._edges_below(F.col("v"))).collect():
        assert r.n == sum(edge < r.v for edge in edges)


def test_stored_draws_give_the_same_positions(spark):
    df = spark.range(200).select((F.col("id") % 3).alias("g"), "id", ((F.col("id") * 37 % 200 + 0.5) / 200).alias("u"))
    plain = ranked(df, ["g"], "u", uniform=True)
    cut = ranked(df, ["g"], "u", rows_per_bucket=10, uniform=True, store=True)
    assert sorted(cut.select(plain.columns).collect()) == sorted(plain.collect())


def test_partitions_grow_with_the_rows(spark):
    df = spark.range(2000)
    assert spread(df, rows_per_task=100).rdd.getNumPartitions() == 20
    assert spread(df, rows_per_task=100).count() == 2000
