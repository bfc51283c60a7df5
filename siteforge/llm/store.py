"""Cutting lineage: intermediate tables are written to the shared folder and read back.

A lost executor then costs a re-read, not a recomputation, and the written size tells Spark which joins may
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from siteforge.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the shared folder and return it as read from there."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
