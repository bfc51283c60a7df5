"""Small document tables for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Column names that operators use inside; every test table has them as extra columns.
CLASHES = ["id", "row", "print", "n", "size", "kept", "places", "target", "a", "component", "score", "lang_pred"]


def documents(spark: SparkSession, texts: list, **columns: list) -> DataFrame:
    """``doc_id`` from 0, ``text``, the given columns, and extra ones with clashing names that hold nulls."""
    names = ["doc_id", "text", *columns, *CLASHES]
    kinds = {name: "string" if all(isinstance(v, str | None) for v in values) else "long" for name, values in columns.items()}
    rows = [(k, text, *(values[k] for values in columns.values()), *[None] * len(CLASHES)) for k, text in enumerate(texts)]
    schema = ", ".join(f"{name} {'long' if name == 'doc_id' else kinds.get(name, 'string')}" for name in names)
    return spark.createDataFrame(rows, schema)


def prose(rng: random.Random, n: int, words: int = 400) -> str:
    """``n`` made-up words."""
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))
