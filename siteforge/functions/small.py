"""Joins against statistics tables.

A statistics table (one row per site, feature or bucket) is broadcast only after its row count has been
checked; beyond the bound the join falls back to a shuffle join, so a surprise cardinality never blows up an
executor. The table is computed once and written to the shared folder. Nothing stays cached in the session, where a later
job over the same, grown source would find the old rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteforge.session import fresh_dir

MAX_BROADCAST_ROWS = 200_000


def materialize_small(small: DataFrame) -> tuple[DataFrame, int]:
    """Write a small derived table once and return it, as read back, with its row count."""
    path = fresh_dir(small.sparkSession, "statistics")
    small.write.parquet(path)
    written = small.sparkSession.read.schema(small.schema).parquet(path)
    return written, written.count()


def stored(table: DataFrame) -> DataFrame:
    """Write a table that several later steps read, of whatever size, and return it as read back. Each step would compute it anew otherwise."""
    path = fresh_dir(table.sparkSession, "steps")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to a statistics table, broadcasting it only when its checked size allows."""
    small, rows = materialize_small(small)
    if rows <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def collect_small(small: DataFrame, max_rows: int = 10_000) -> list:
    """Collect a statistics table to the driver, refusing tables that are not small."""
    rows = small.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"statistics table has more than {max_rows} rows; join it instead of collecting it")
    return rows
