"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB connection over its tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from siteforge.session import build_session

TABLES = ["breast_exams", "lung_surveys", "prostate_scans", "admissions", "diagnoses_icd", "site_updates", "predictions"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="siteforge-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="siteforge-test-checkpoints-"))
    yield session
    session.stop()


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
