"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteforge.llm.store import stored


def _flatten(hooks: DataFrame) -> DataFrame:
    """Follow parents to the top by pointer jumping; each pass halves the depth."""
    while True:
        up = hooks.select(F.col("v").alias("parent"), F.col("parent").alias("top"))
        hooks = stored(hooks.join(up, "parent", "left").select("v", F.coalesce("top", "parent").alias("parent"), F.col("top").isNotNull().alias("moved")), "hooks")
        if hooks.where("moved").isEmpty():
            return hooks.select("v", "parent")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every vertex of ``links`` (columns ``a`` and ``b``) with the smallest vertex it can reach.

    Each round hooks every vertex to its smallest smaller neighbour, flattens the resulting trees and contracts
    them, until no link is left between two trees. Returns ``v`` and ``component``. Links from a vertex to
    itself and links with a null end are ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("w")).where("a <> b").distinct()
    edges = stored(edges, "links")
    labels = edges.select(F.explode(F.array("v", "w")).alias("v")).distinct().withColumn("component", F.col("v"))
    while not edges.isEmpty():
        hooks = _flatten(edges.groupBy("v").agg(F.min("w").alias("parent")))
        top = hooks.select(F.col("v").alias("component"), "parent")
        labels = stored(labels.join(top, "component", "left").select("v", F.coalesce("parent", "component").alias("component")), "labels")
        ends = [hooks.select(F.col("v").alias(end), F.col("parent").alias(f"{end}_top")) for end in ("v", "w")]
        moved = edges.join(ends[0], "v", "left").join(ends[1], "w", "left").select(
            F.coalesce("v_top", "v").alias("a"), F.coalesce("w_top", "w").alias("b"))
        edges = stored(moved.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("w")).distinct(), "links")
    return labels
