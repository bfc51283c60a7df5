"""Evaluation of scored rows: confusion counts, threshold metrics, curves, areas and thresholds.

Input is a score table ``(group..., label, score)`` with labels 0/1. The curve family shares one base: rows
reduced to one row per distinct score with positives ``p`` and negatives ``n``, then running sums by
descending score (``tp``, ``fp``) computed in value-range buckets so that no model or site runs in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteforge.functions.columns import clean_double
from siteforge.functions.ordering import ranked
from siteforge.functions.small import collect_small

METRIC_NAMES = ["accuracy", "precision", "recall", "f1", "auc", "mcc", "kappa"]


def ratio(num: Column, den: Column) -> Column:
    """num/den as a double; a zero or null denominator gives 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def scored_rows(pred: DataFrame, keys=("model", "row_id"), label: str = "label", score: str = "score", group=("model",)) -> DataFrame:
    """Usable rows of a prediction table: copies removed, null labels and null or NaN scores left out."""
    rows = pred.dropDuplicates(list(keys)) if keys else pred.distinct()
    return rows.select(*group, F.col(label).cast("long").alias("label"), clean_double(score).alias("score")).filter(
        F.col("label").isNotNull() & F.col("score").isNotNull()
    )


def confusion_counts(scored: DataFrame, by=("model",), threshold: float | Column = 0.5) -> DataFrame:
    """tn, fp, fn, tp per group, predicting 1 when score >= threshold."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    hit = F.col("score") >= t
    pos = F.col("label") == 1
    return scored.groupBy(*by).agg(
        F.count_if(~pos & ~hit).alias("tn"),
        F.count_if(~pos & hit).alias("fp"),
        F.count_if(pos & ~hit).alias("fn"),
        F.count_if(pos & hit).alias("tp"),
    )


def metrics_from_counts(counts: DataFrame, by=("model",)) -> DataFrame:
    """rows, accuracy, precision, recall, f1 from confusion counts; zero denominators give 0."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    rows = tn + fp + fn + tp
    return counts.select(
        *by,
        rows.cast("long").alias("rows"),
        ratio(tp + tn, rows).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def mcc_kappa_from_counts(counts: DataFrame, by=("model",)) -> DataFrame:
    """Matthews correlation (0 when undefined) and Cohen's kappa (0 when pe = 1), in doubles."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    root = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    mcc = F.when(root == 0, F.lit(0.0)).otherwise((tp * tn - fp * fn) / root)
    po = F.try_divide(tp + tn, n)
    pe = F.try_divide((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp), n * n)
    kappa = F.when(pe.isNull() | (pe == 1.0), F.lit(0.0)).otherwise((po - pe) / (F.lit(1.0) - pe))
    return counts.select(*by, mcc.alias("mcc"), kappa.alias("kappa"))


def classification_report(counts: DataFrame, by=("model",)) -> DataFrame:
    """Per class (0 and 1): precision, recall, f1, support; then accuracy, macro and weighted means."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    rows = tn + fp + fn + tp
    p0, r0, f0, s0 = ratio(tn, tn + fn), ratio(tn, tn + fp), ratio(2 * tn, 2 * tn + fn + fp), tn + fp
    p1, r1, f1, s1 = ratio(tp, tp + fp), ratio(tp, tp + fn), ratio(2 * tp, 2 * tp + fp + fn), tp + fn

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row"), p.alias("precision"), r.alias("recall"), f.alias("f1"), s.cast("long").alias("support"))

    def weighted(a, b):
        return ratio(a * s0 + b * s1, rows)

    entries = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), ratio(tp + tn, rows), rows),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, rows),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), rows),
    )
    return counts.select(*by, F.explode(entries).alias("_e")).select(*by, "_e.*")


def score_counts(scored: DataFrame, by=("model",)) -> DataFrame:
    """One row per group and distinct score: positives p and negatives n at that score."""
    return scored.groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") != 1).alias("n")
    )


def descending_sums(scored: DataFrame, by=("model",)) -> DataFrame:
    """Distinct scores in descending order with tp/fp = rows at or above the score, class totals n_pos/n_neg and the
    0-based position ``pos`` of the score."""
    r = ranked(score_counts(scored, by), list(by), "score", sums=["p", "n"], descending=True)
    return r.select(
        *by, "score", "p", "n", "pos", F.col("group_rows").alias("scores"),
        F.col("cum_p").alias("tp"), F.col("cum_n").alias("fp"),
        F.col("total_p").alias("n_pos"), F.col("total_n").alias("n_neg"),
    )


def summary_from_sums(d: DataFrame, by=("model",)) -> DataFrame:
    """One aggregate over the descending sums: class totals, the ROC area (ties count half; null with one class)
    and the F1-best threshold (ties go to the lowest score) with its tp and fp."""
    by = list(by)
    area = F.sum(F.col("n").cast("double") * (F.col("tp") - F.col("p") / 2.0))
    f1 = ratio(2 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("n_pos"))
    agg = d.groupBy(*by).agg(
        F.first("n_pos").alias("positives"), F.first("n_neg").alias("negatives"), area.alias("_area"),
        F.max(F.struct(f1.alias("f1"), (-F.col("score")).alias("_neg"), F.col("score").alias("threshold"),
                       F.col("tp").alias("tp"), F.col("fp").alias("fp"))).alias("_b"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(
        *by, F.col("positives").cast("long").alias("positives"), F.col("negatives").cast("long").alias("negatives"),
        F.when(pairs > 0, F.col("_area") / pairs).alias("auc"),
        "_b.threshold", "_b.f1", F.col("_b.tp").cast("long").alias("tp"), F.col("_b.fp").cast("long").alias("fp"),
    )


def roc_auc(scored: DataFrame, by=("model",)) -> DataFrame:
    """positives, negatives and the area under the ROC curve (ties count half); null with one class."""
    return summary_from_sums(descending_sums(scored, by), by).select(*by, "positives", "negatives", "auc")


def best_threshold(scored: DataFrame, by=("model",)) -> DataFrame:
    """The distinct score maximising F1 of predicting score >= t; ties go to the lowest score."""
    s = summary_from_sums(descending_sums(scored, by), by)
    return s.select(*by, "threshold", "f1", "tp", "fp", F.col("positives").alias("n_pos"), F.col("negatives").alias("n_neg"))


def roc_curve(scored: DataFrame, by=("model",)) -> DataFrame:
    """ROC points per group: (0, 0) at threshold max + 1, then one per distinct score, descending, with inner
    points dropped when both second differences of tp and fp are 0."""
    d = descending_sums(scored, by)
    nxt = d.select(*by, (F.col("pos") - 1).alias("pos"), F.col("p").alias("_np"), F.col("n").alias("_nn"))
    j = d.join(nxt, list(by) + ["pos"], "left")
    inner = (F.col("pos") > 0) & (F.col("pos") < F.col("scores") - 1)
    collinear = (F.col("_np") == F.col("p")) & (F.col("_nn") == F.col("n"))
    kept = j.filter(~(inner & F.coalesce(collinear, F.lit(False))))
    numbered = ranked(kept, list(by), "pos", pos_col="_k")
    fpr = F.when(F.col("n_neg") > 0, F.col("fp") / F.col("n_neg"))
    tpr = F.when(F.col("n_pos") > 0, F.col("tp") / F.col("n_pos"))
    points = numbered.select(*by, (F.col("_k") + 1).cast("int").alias("point"), F.col("score").alias("threshold"),
                             fpr.alias("fpr"), tpr.alias("tpr"))
    first = d.filter(F.col("pos") == 0).select(
        *by, F.lit(0).alias("point"), (F.col("score") + 1).alias("threshold"),
        F.when(F.col("n_neg") > 0, F.lit(0.0)).alias("fpr"), F.when(F.col("n_pos") > 0, F.lit(0.0)).alias("tpr"),
    )
    return first.unionByName(points)


def pr_curve(scored: DataFrame, by=("model",)) -> DataFrame:
    """Precision and recall per distinct score, ascending threshold from point 0, then the end point
    (threshold null, precision 1, recall 0)."""
    d = descending_sums(scored, by)
    pts = d.select(
        *by, (F.col("scores") - 1 - F.col("pos")).cast("int").alias("point"), F.col("score").alias("threshold"),
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"), ratio(F.col("tp"), F.col("n_pos")).alias("recall"),
    )
    end = d.filter(F.col("pos") == 0).select(
        *by, F.col("scores").cast("int").alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"),
    )
    return pts.unionByName(end)


def approx_auc(scored: DataFrame, by=("model",), bins: int = 2048) -> DataFrame:
    """ROC area from binned scores; pairs sharing a bin count half.

    Bin edges are score quantiles, so a far-off score cannot squeeze the others together, and a score that is an edge has a
    bin of its own, so one that many rows share costs no accuracy. The bin table has at most 2 x bins rows a group."""
    group = F.to_json(F.struct(*by))
    cuts = F.percentile_approx("score", [i / bins for i in range(bins + 1)], 20 * bins)
    edges = {r["group"]: np.unique(r["cuts"]) for r in collect_small(scored.groupBy(group.alias("group")).agg(cuts.alias("cuts")))}

    @F.pandas_udf("int")
    def bin_of(groups: pd.Series, scores: pd.Series) -> pd.Series:
        out = np.zeros(len(scores), np.int32)
        for name, rows in scores.groupby(groups).indices.items():
            own = scores.to_numpy()[rows]
            out[rows] = np.searchsorted(edges[name], own, "left") + np.searchsorted(edges[name], own, "right")
        return pd.Series(out)

    cells = scored.groupBy(*by, bin_of(group, F.col("score")).alias("bin")).agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") != 1).alias("n"))
    w = Window.partitionBy(*by).orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = cells.withColumn("tp", F.sum("p").over(w))
    agg = cum.groupBy(*by).agg(
        F.sum("p").alias("positives"), F.sum("n").alias("negatives"),
        F.sum(F.col("n").cast("double") * (F.col("tp") - F.col("p") / 2.0)).alias("_area"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*by, F.col("positives").cast("long").alias("positives"), F.col("negatives").cast("long").alias("negatives"),
                      F.when(pairs > 0, F.col("_area") / pairs).alias("auc"))


def seven_metrics_at_best(scored: DataFrame, by=()) -> DataFrame:
    """Tune the F1-best threshold per group, then accuracy, precision, recall, f1, auc, mcc and kappa at it,
    with the threshold and the number of rows."""
    by = list(by)
    if not by:
        out = seven_metrics_at_best(scored.withColumn("_all", F.lit(0)), ["_all"])
        return out.drop("_all")
    best = summary_from_sums(descending_sums(scored, by), by)
    tp, fp, P, N = (F.col(c).cast("long") for c in ("tp", "fp", "positives", "negatives"))
    counts = best.select(*by, "threshold", (N - fp).alias("tn"), fp.alias("fp"), (P - tp).alias("fn"), tp.alias("tp"), "auc")
    m = metrics_from_counts(counts, by + ["threshold", "auc"]).join(mcc_kappa_from_counts(counts, by), by)
    return m.select(*by, "threshold", "rows", "accuracy", "precision", "recall", "f1", "mcc", "kappa", "auc")
