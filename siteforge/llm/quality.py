"""Document quality as a sparse rule ensemble over text statistics.

Shallow trees propose rules: every path from a root to a leaf is a conjunction of thresholds. A lasso logistic fit gives most of
them a weight of zero. The rest becomes one Spark column expression, so scoring runs inside the query plan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_, add

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteforge.llm.text import LOWER, as_bytes, pieces
from siteforge.session import ship_package

STATISTICS = ("log_words", "word_length", "capital_share", "digit_share", "symbol_share", "distinct_words", "distinct_lines", "line_length")
#: A condition (statistic, operator, threshold); a rule is a tuple of them.
Rule = tuple[tuple[str, str, float], ...]

_KINDS = np.array([[65 <= b <= 90, 48 <= b <= 57, 33 <= b < 127 and not chr(b).isalnum()] for b in range(256)], float)


def _measure(text: bytes) -> list[float]:
    words, lines = text.translate(LOWER).split(), text.split(b"\n")
    letters = sum(map(len, words)) or 1
    capitals, digits, symbols = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KINDS / letters
    return [float(np.log1p(len(words))), letters / max(1, len(words)), capitals, digits, symbols,
            len(set(words)) / max(1, len(words)), len(set(lines)) / len(lines), float(np.log1p(len(text) / len(lines)))]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text", 16 << 20):
        rows = np.array([_measure(text) for text in as_bytes(piece.column("text"))]).reshape(-1, len(STATISTICS))
        yield pa.RecordBatch.from_arrays([piece.column("id"), *map(pa.array, rows.T)], ["id", *STATISTICS])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the ``STATISTICS`` of every whole text; null counts as empty. Other columns are ignored."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_statistics, f"id {rows.schema['id'].dataType.simpleString()}, " + ", ".join(f"{s} double" for s in STATISTICS))


def tree_paths(description: str) -> list[Rule]:
    """The conjunctions that lead to the leaves of the trees in a fitted forest's description."""
    rules, path = {}, []
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        if found := re.search(r"(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [(d, c) for d, c in path if d < depth] + [(depth, (STATISTICS[int(found[1])], found[2], float(found[3])))]
        elif "Predict:" in line and path:
            rules[tuple(c for d, c in path if d < depth)] = None
    return [rule for rule in rules if rule]


def _holds(rule: Rule) -> Column:
    return reduce(and_, (F.col(name) <= at if sign == "<=" else F.col(name) > at for name, sign, at in rule)).cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` turns them into a column over the ``STATISTICS``."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = reduce(add, (F.lit(w) * _holds(rule) for rule, w in self.weights.items()), F.lit(self.intercept))
        return F.lit(1.0) / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, max_rows: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.0005, seed: int = 7) -> RuleEnsemble:
    """Fit an ensemble on rows with the ``STATISTICS`` and a 0/1 ``label``.

    At most about ``max_rows`` rows are used, chosen by a hash of their statistics; equal rows count once and null labels are left out. With one class only the score is
    that class for every text, and without any label 0.5.
    """
    labelled = labelled.where("label in (0, 1)").select(*STATISTICS, F.col("label").cast("double").alias("label"))
    classes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(classes) < 2:
        return RuleEnsemble({0.0: -50.0, 1.0: 50.0}[next(iter(classes))] if classes else 0.0, {})
    share = min(1.0, max_rows / sum(classes.values()))
    # Copies of a text are chosen together, so only one of them counts; else a text in many copies would break the bound.
    rows = labelled.where(F.pmod(F.xxhash64(*STATISTICS), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    rows = rows.withColumn("features", array_to_vector(F.array(*STATISTICS))).persist()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="0.5").fit(rows)
    rules = tree_paths(forest.toDebugString)
    if not rules:
        return RuleEnsemble(float(np.log(classes[1.0] / classes[0.0])), {})
    held = rows.select("label", array_to_vector(F.array(*map(_holds, rules))).alias("features"))
    fit = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100).fit(held)
    rows.unpersist()
    return RuleEnsemble(float(fit.intercept), {rule: float(w) for rule, w in zip(rules, fit.coefficients) if w})
