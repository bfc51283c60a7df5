"""Evaluation recipes: ensembles, model comparison, cross-validation and multi-site profiles."""

from __future__ import annotations

from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteforge.functions.parallel import side_by_side
from siteforge.functions.ordering import spread
from siteforge.functions.small import join_small
from siteforge.operators.clean import eligible_sites
from siteforge.operators.federated import score_linear, sigmoid, taking_sites, train_rounds
from siteforge.operators.boosting import BoostedTrees
from siteforge.operators import metrics as M
from siteforge.operators import models as ML
from siteforge.operators import profile as P
from siteforge.operators.trees import Forest
from siteforge.operators.split import kfold_assign, train_test_split, validation_split
from siteforge.plans.prepare import breast_matrix
from siteforge.sources.tables import BREAST_FEATURES, BREAST_LABEL

SITE_NET_WEIGHTS = {"site_1_net": 0.4, "site_2_net": 0.3, "site_3_net": 0.3}
KEEP = ["id", "site", "recorded_at"]


def metrics_long(row_metrics: DataFrame, names) -> DataFrame:
    """One (metric, value) row per named column of a one-row metrics table."""
    entries = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])
    return row_metrics.select(F.explode(entries).alias("_e")).select("_e.*")


def blend_site_networks(pred: DataFrame, weights=SITE_NET_WEIGHTS) -> DataFrame:
    """Rows scored by every weighted model with a label: row_id, label, score = sum(w s)."""
    rows = pred.dropDuplicates(["model", "row_id"]).filter(F.col("model").isin(list(weights)))
    s = F.when(~F.isnan("score"), F.col("score"))
    aggs = [F.max("label").alias("label")] + [F.max(F.when(F.col("model") == m, s)).alias(f"_s{i}") for i, m in enumerate(weights)]
    wide = rows.groupBy("row_id").agg(*aggs)
    ok = F.col("label").isNotNull()
    blend = F.lit(0.0)
    for i, w in enumerate(weights.values()):
        ok = ok & F.col(f"_s{i}").isNotNull()
        blend = blend + F.lit(float(w)) * F.col(f"_s{i}")
    return wide.filter(ok).select("row_id", F.col("label").cast("long").alias("label"), blend.alias("score"))


def evaluate_site_ensemble(pred: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Seven metrics, threshold and rows of the 0.4/0.3/0.3 blend at its F1-best threshold."""
    scored = blend_site_networks(pred).persist(StorageLevel.MEMORY_AND_DISK)
    m = M.seven_metrics_at_best(scored)
    out = metrics_long(m, M.METRIC_NAMES + ["threshold", "rows"])
    if out_dir:
        best = m.select("threshold").first()
        threshold = best[0] if best and best[0] is not None else 0.5
        counts = M.confusion_counts(scored.withColumn("_all", F.lit(0)), ["_all"], threshold)
        counts.drop("_all").write.mode("overwrite").parquet(f"{out_dir}/confusion")
        M.classification_report(counts, ["_all"]).drop("_all").write.mode("overwrite").parquet(f"{out_dir}/report")
        M.roc_curve(scored.withColumn("_all", F.lit(0)), ["_all"]).drop("_all").write.mode("overwrite").parquet(f"{out_dir}/roc")
        M.pr_curve(scored.withColumn("_all", F.lit(0)), ["_all"]).drop("_all").write.mode("overwrite").parquet(f"{out_dir}/pr")
    return out


def pooled_split(exams: DataFrame, seed=42) -> DataFrame:
    """The pooled training matrix with an exact 80/20 ``split`` column."""
    return spread(breast_matrix(train_test_split(exams, exams.columns, seed=seed), keep=["split"], fitted=exams)).persist(StorageLevel.MEMORY_AND_DISK)


def fit_and_score(kind: str, train: DataFrame, test: DataFrame, features=BREAST_FEATURES, seed=42, preset: str = "depth6") -> DataFrame:
    """Fit one classifier kind on train rows and score test rows (id, site, recorded_at, label, score)."""
    if kind == "logistic":
        model = ML.fit_logistic(train, features)
    elif kind == "tree":
        model = ML.fit_tree(train, features, seed=seed)
    elif kind == "forest":
        model = ML.fit_forest(train, features, seed=seed)
    elif kind == "boosted":
        model = ML.fit_boosted(train, features, preset=preset)
    elif kind == "svm":
        return ML.fit_svm(train, features, seed=seed).score(test, KEEP)
    elif kind == "network":
        from siteforge.operators.network import fit_network_mllib
        model = fit_network_mllib(train, features, hidden=(128, 64, 32), seed=seed)
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    return ML.score_with(model, test, features, KEEP)


def test_scores(exams: DataFrame, kind: str, seed=42, preset: str = "depth6") -> DataFrame:
    rows = pooled_split(exams, seed)
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    return fit_and_score(kind, train, test, seed=seed, preset=preset)


def boosted_scores(exams: DataFrame, seed=42) -> DataFrame:
    """Test rows scored by boosted trees of every preset, all fitted on one split."""
    rows = pooled_split(exams, seed)
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    tables = side_by_side(*[partial(fit_and_score, "boosted", train, test, seed=seed, preset=p) for p in ML.BOOSTED_PRESETS])
    return reduce(DataFrame.unionByName, [t.select(F.lit(p).alias("preset"), *KEEP, F.col("label").cast("int"), "score")
                                          for p, t in zip(ML.BOOSTED_PRESETS, tables)])


def fit_logistic_saved(exams: DataFrame, out_dir: str, seed=42) -> DataFrame:
    """Fit the logistic model on the pooled training rows, save it under ``out_dir``/model and the test scores beside it."""
    rows = pooled_split(exams, seed)
    model = ML.fit_logistic(rows.filter(F.col("split") == "train"), BREAST_FEATURES)
    model.write().save(f"{out_dir}/model")
    ML.score_with(model, rows.filter(F.col("split") == "test"), BREAST_FEATURES, KEEP).write.parquet(f"{out_dir}/test_scores")
    return exams.sparkSession.read.parquet(f"{out_dir}/test_scores")


def threshold_metrics(scores: DataFrame, by) -> DataFrame:
    """Accuracy, precision, recall, f1 at 0.5 and AUC per group of a score table."""
    scored = scores.select(*by, F.col("label").cast("long").alias("label"), F.col("score"))
    m = M.metrics_from_counts(M.confusion_counts(scored, by), by)
    return m.join(M.roc_auc(scored, by).select(*by, "auc"), by)


def compare_classical_models(exams: DataFrame, seed=42, out_dir: str | None = None) -> DataFrame:
    """Five classifiers on one pooled split, with test metrics per model."""
    rows = pooled_split(exams, seed)
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    kinds = ("logistic", "tree", "forest", "boosted", "svm")
    tables = side_by_side(*[partial(fit_and_score, kind, train, test, seed=seed) for kind in kinds])
    scores = reduce(DataFrame.unionByName, [t.withColumn("model", F.lit(kind)) for kind, t in zip(kinds, tables)])
    if out_dir:
        scores.write.mode("overwrite").partitionBy("model").parquet(f"{out_dir}/test_scores")
        scores = scores.sparkSession.read.parquet(f"{out_dir}/test_scores")
    return threshold_metrics(scores, ["model"]).select("model", "rows", "accuracy", "precision", "recall", "f1", "auc")


def soft_vote(exams: DataFrame, seed=42, out_dir: str | None = None) -> DataFrame:
    """Mean probability of logistic, forest, boosted (depth 6) and a 128-64-32 network; predicted = score > 0.5."""
    rows = pooled_split(exams, seed)
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    members = ["s_logistic", "s_forest", "s_boosted", "s_network"]
    out = member_scores(test, train, seed)
    vote = sum((F.col(m) for m in members), F.lit(0.0)) / len(members)
    result = out.select(*KEEP, F.col("label").cast("int").alias("label"), vote.alias("score"))
    result = result.withColumn("predicted", F.when(F.col("score") > 0.5, F.lit(1)).otherwise(F.lit(0)).cast("int"))
    if out_dir:
        threshold_metrics(result.withColumn("_all", F.lit(0)), ["_all"]).drop("_all").write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return result


def member_scores(test: DataFrame, train: DataFrame, seed, features=BREAST_FEATURES) -> DataFrame:
    """Test rows with one probability column per vote member, computed on the same rows in one pass."""
    from siteforge.operators.network import fit_network_mllib
    from pyspark.ml.functions import vector_to_array

    models = side_by_side(
        partial(ML.fit_logistic, train, features),
        partial(ML.fit_forest, train, features, seed=seed),
        partial(ML.fit_boosted, train, features, preset="depth6"),
        partial(fit_network_mllib, train, features, hidden=(128, 64, 32), seed=seed),
    )
    data = ML.assemble(test, features)
    for name, model in zip(("s_logistic", "s_forest", "s_boosted", "s_network"), models):
        if isinstance(model, (BoostedTrees, Forest)):
            data = data.withColumn(name, model.score(features))
            continue
        model.setProbabilityCol(f"_p_{name}").setPredictionCol(f"_pred_{name}").setRawPredictionCol(f"_raw_{name}")
        data = model.transform(data).withColumn(name, vector_to_array(f"_p_{name}")[1])
    return data


def cross_validate_logistic(exams: DataFrame, folds: int = 5, seed=42, out_dir: str | None = None) -> DataFrame:
    """Per fold: fit on the other folds, tune the threshold on the held-out fold, seven metrics; report the
    mean and population deviation over folds."""
    rows = spread(breast_matrix(kfold_assign(exams, exams.columns, k=folds, seed=seed), keep=["fold"], fitted=exams)).persist(StorageLevel.MEMORY_AND_DISK)
    models = side_by_side(*[partial(ML.fit_logistic, rows.filter(F.col("fold") != f), BREAST_FEATURES) for f in range(folds)])
    parts = [ML.score_with(model, rows.filter(F.col("fold") == f), BREAST_FEATURES, ["fold"]) for f, model in enumerate(models)]
    held_out = reduce(DataFrame.unionByName, parts).select("fold", F.col("label").cast("long").alias("label"), "score")
    # One metric job over every fold's held-out rows, grouped by fold.
    per_fold = M.seven_metrics_at_best(held_out.persist(StorageLevel.MEMORY_AND_DISK), ["fold"])
    return summarize_folds(per_fold, out_dir)


def summarize_folds(per_fold: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Mean and population deviation of the seven metrics over the per-fold table (written first if asked)."""
    if out_dir:
        per_fold.write.mode("overwrite").parquet(f"{out_dir}/folds")
        per_fold = per_fold.sparkSession.read.parquet(f"{out_dir}/folds")
    long = per_fold.select(F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("v"))
                                                 for n in M.METRIC_NAMES])).alias("_e")).select("_e.*")
    return long.groupBy("metric").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"))


def site_metrics(exams: DataFrame, weights) -> DataFrame:
    """Each taking site's rows scored with one linear model; metrics at the site's own F1-best threshold."""
    matrix = breast_matrix(exams)
    taking = eligible_sites(matrix).select("site")
    rows = join_small(matrix, taking, "site", "left_semi")
    scored = score_linear(rows, BREAST_FEATURES, weights, ["site"])
    m = M.seven_metrics_at_best(scored, ["site"])
    return m.select("site", "rows", "threshold", "accuracy", "precision", "recall", "f1", "auc")


def profile_exam_sites(exams: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Per-site summary of every measurement; with ``out_dir`` also class counts, 20-bin histograms, box
    statistics and correlations per site as side tables."""
    summary = P.describe(exams, BREAST_FEATURES, by=["site"])
    if out_dir:
        # one row per site and measurement; the box statistics reuse its exact quartiles
        summary = summary.persist(StorageLevel.MEMORY_AND_DISK)
        tables = {
            "class_counts": lambda: P.class_distribution(exams, BREAST_LABEL, ["site"]),
            "histograms": lambda: P.histogram_fixed(exams, BREAST_FEATURES, 20, ["site"]),
            "box_stats": lambda: P.box_stats(exams, BREAST_FEATURES, ["site"], quartiles=summary),
            "correlations": lambda: P.correlation_matrix(exams, BREAST_FEATURES, ["site"]),
        }
        side_by_side(*[lambda name=name, table=table: table().write.mode("overwrite").parquet(f"{out_dir}/{name}") for name, table in tables.items()])
    return summary.drop("position") if "position" in summary.columns else summary


PRIVACY_SETTINGS = {"none": (None, None), "average": (0.1, None), "both": (0.1, 0.1)}


def compare_privacy_settings(exams: DataFrame, out_dir: str, rounds: int = 10, seed=42) -> DataFrame:
    """Train the federated logistic model without noise, with noise on every average, and with noise on the gradients too; grade
    each round's shared parameters on the same held-out fifth of every site.

    ``out_dir`` receives the matrix with its ``split`` and, per setting, the run's tables."""
    spark = exams.sparkSession
    drawn = validation_split(exams, exams.columns, seed=seed)
    matrix = breast_matrix(drawn, keep=["split"], fitted=exams)
    join_small(matrix, eligible_sites(matrix).select("site"), "site", "left_semi").write.parquet(f"{out_dir}/matrix")
    matrix = spark.read.parquet(f"{out_dir}/matrix")
    sites = taking_sites(matrix)
    train = matrix.filter("split = 'train'")

    def shared_models(setting: str, average_noise: float | None, gradient_noise: float | None) -> list:
        shared, _ = train_rounds(train, BREAST_FEATURES, f"{out_dir}/{setting}", rounds, noise_scale=average_noise,
                                 gradient_noise=gradient_noise, seed=seed, with_history=False, sites=sites)
        weights = {}
        for r in shared.collect():
            weights.setdefault(r["round"], {})[r["param"]] = r["value"]
        return [(setting, rnd, [w[j] for j in range(len(w))]) for rnd, w in sorted(weights.items())]

    models = sum(side_by_side(*[partial(shared_models, name, *noise) for name, noise in PRIVACY_SETTINGS.items()]), [])
    table = F.array(*[F.struct(F.lit(s).alias("setting"), F.lit(r).alias("round"), F.array(*[F.lit(v) for v in w]).alias("w")) for s, r, w in models])
    held = matrix.filter("split = 'validation'").select("label", *BREAST_FEATURES, F.explode(table).alias("m"))
    margin = F.col("m.w")[len(BREAST_FEATURES)]
    for j, f in enumerate(BREAST_FEATURES):
        margin = margin + F.col("m.w")[j] * F.col(f)
    scores = held.select("m.setting", "m.round", "label", sigmoid(margin).alias("score"))
    return threshold_metrics(scores, ["setting", "round"]).select("setting", "round", "rows", "accuracy", "precision", "recall", "f1", "auc")
