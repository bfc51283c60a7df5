"""Session helpers: building a session, and the shared folder for checkpoints and job outputs.

On a cluster the shared folder comes from ``spark.checkpoint.dir``. Only a local session with no such
setting gets a fresh temporary folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "siteforge",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no web UI."""
    return (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the context if only the setting names it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="siteforge-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one run's written tables."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/siteforge-runs/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context) by shipping it as a zip."""
    sc = spark.sparkContext
    with _SHIPPING:  # fits side by side may all ask first
        if id(sc) in _SHIPPED:
            return
        root = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="siteforge-pkg-"), "siteforge.zip")
        with zipfile.ZipFile(archive, "w") as zf:
            for folder, _, files in os.walk(root):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(root)))
        sc.addPyFile(archive)
        _SHIPPED.add(id(sc))
