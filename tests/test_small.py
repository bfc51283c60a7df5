"""Joins against statistics tables see the rows that their source holds when they run."""

import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

from pyspark.sql import functions as F

from siteforge import session as sessions
from siteforge.functions.small import join_small


def test_statistics_follow_a_table_that_grows_between_two_jobs(spark, tmp_path):
    def total_per_row():
        rows = spark.read.parquet(f"{tmp_path}/rows")
        totals = rows.groupBy("site").agg(F.count("*").alias("n"))
        return sorted(join_small(rows, totals, "site").select("site", "n").collect())

    spark.createDataFrame([(1,), (1,), (2,)], "site int").write.parquet(f"{tmp_path}/rows/part=0")
    assert total_per_row() == [(1, 2), (1, 2), (2, 1)]
    spark.createDataFrame([(2,), (3,)], "site int").write.parquet(f"{tmp_path}/rows/part=1")
    assert total_per_row() == [(1, 2), (1, 2), (2, 2), (2, 2), (3, 1)]


def test_a_table_beyond_the_bound_is_joined_by_a_shuffle(spark):
    rows = spark.range(100).select(F.col("id"), (F.col("id") % 10).alias("site"))
    totals = rows.groupBy("site").agg(F.sum("id").alias("total"))
    joined = join_small(rows, totals, "site", max_rows=5)
    assert joined.count() == 100 and joined.agg(F.sum("total")).first()[0] == 49500


def test_package_is_shipped_once_by_threads_side_by_side(monkeypatch):
    monkeypatch.setattr(sessions, "_SHIPPED", set())
    shipped = []

    class Context:
        def addPyFile(self, path):
            time.sleep(0.2)
            shipped.append(path)

    session = SimpleNamespace(sparkContext=Context())
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(sessions.ship_package, [session] * 4))
    assert len(shipped) == 1
