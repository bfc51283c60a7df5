"""Ready-to-run jobs over a folder of the study's tables.

Each job takes a session and the folder holding the Parquet tables, reads only what it needs and returns a
DataFrame. Jobs that also write tables (cleaned data, splits, models, quarantines, round checkpoints) write
under a fresh folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteforge.functions.small import stored
from siteforge.operators import clean as C
from siteforge.operators import features as FT
from siteforge.operators import metrics as M
from siteforge.operators import models as ML
from siteforge.operators import parameters as PR
from siteforge.operators import profile as P
from siteforge.operators import selection as S
from siteforge.operators import split as SP
from siteforge.operators.federated import site_train as train_sites, train_rounds
from siteforge.operators.neighbors import knn_join as knn, smote as smote_rows
from siteforge.operators.sketches import approx_distinct, approx_feature_quantiles as sketch_quantiles
from siteforge.plans import balance as B
from siteforge.plans import evaluate as EV
from siteforge.plans import intake as IN
from siteforge.plans import patients as PT
from siteforge.plans import prepare as PP
from siteforge.session import fresh_dir
from siteforge.sources.tables import (
    ADMISSION_CATEGORIES,
    BREAST_FEATURES,
    BREAST_LABEL,
    BREAST_MEAN,
    LUNG_LABEL,
    PROSTATE_FEATURES,
    PROSTATE_LABEL,
    read_table,
)
from siteforge.sources import writers as W
from siteforge.streaming.exams import current_table, merge_batch

SEED = 42


def _exams(spark, d):
    return read_table(spark, d, "breast_exams")


def _scans(spark, d):
    return read_table(spark, d, "prostate_scans")


def _surveys(spark, d):
    return read_table(spark, d, "lung_surveys")


def _updates(spark, d):
    return read_table(spark, d, "site_updates")


def _scored(spark, d):
    return M.scored_rows(read_table(spark, d, "predictions"))


# Parameter uploads and noise

def average_parameters(spark: SparkSession, d: str) -> DataFrame:
    return PR.average_parameters(_updates(spark, d))


def laplace_noise(spark: SparkSession, d: str) -> DataFrame:
    return PR.laplace_noise(_updates(spark, d), seed=SEED)


def noisy_average(spark: SparkSession, d: str) -> DataFrame:
    return PR.noisy_average(_updates(spark, d), seed=SEED)


def clipped_gaussian_mean(spark: SparkSession, d: str) -> DataFrame:
    return PR.clipped_gaussian_mean(_updates(spark, d), seed=SEED)


def upload_validation(spark: SparkSession, d: str) -> DataFrame:
    updates = _updates(spark, d)
    report = PR.upload_validation(updates)
    out = fresh_dir(spark, "upload_validation")
    truncated = report.filter(F.col("status") == "truncated").select("run_id", "round", "site")
    updates.join(truncated, PR.UPLOAD, "left_semi").write.mode("overwrite").parquet(f"{out}/quarantine")
    return report


def model_io(spark: SparkSession, d: str) -> DataFrame:
    models = PR.final_site_models(_updates(spark, d))
    out = fresh_dir(spark, "model_io")
    # All rows of a model in one task: one file for each model.
    models.repartition("run_id", "site").write.mode("overwrite").partitionBy("run_id", "site").parquet(out)
    schema = "run_id bigint, site bigint, round bigint, layer string, idx bigint, value double"
    return spark.read.schema(schema).parquet(out).select("run_id", "site", "round", "layer", "idx", "value")


# Scored rows: metrics, curves, thresholds

def confusion_matrix(spark: SparkSession, d: str) -> DataFrame:
    return M.confusion_counts(_scored(spark, d)).select("model", "tn", "fp", "fn", "tp")


def binary_metrics(spark: SparkSession, d: str) -> DataFrame:
    return M.metrics_from_counts(M.confusion_counts(_scored(spark, d)))


def mcc_kappa(spark: SparkSession, d: str) -> DataFrame:
    return M.mcc_kappa_from_counts(M.confusion_counts(_scored(spark, d)))


def classification_report(spark: SparkSession, d: str) -> DataFrame:
    return M.classification_report(M.confusion_counts(_scored(spark, d)))


def roc_curve(spark: SparkSession, d: str) -> DataFrame:
    return M.roc_curve(_scored(spark, d))


def roc_auc(spark: SparkSession, d: str) -> DataFrame:
    return M.roc_auc(_scored(spark, d))


def pr_curve(spark: SparkSession, d: str) -> DataFrame:
    return M.pr_curve(_scored(spark, d))


def best_threshold(spark: SparkSession, d: str) -> DataFrame:
    return M.best_threshold(_scored(spark, d)).select("model", "threshold", "f1", "tp", "fp")


def approx_auc(spark: SparkSession, d: str) -> DataFrame:
    return M.approx_auc(_scored(spark, d))


def model_leaderboard(spark: SparkSession, d: str) -> DataFrame:
    rows = M.summary_from_sums(M.descending_sums(_scored(spark, d)), ["model"])
    accuracy = M.ratio(F.col("tp") + F.col("negatives") - F.col("fp"), F.col("positives") + F.col("negatives"))
    table = rows.select("model", (F.col("positives") + F.col("negatives")).alias("rows"), "auc", "threshold", "f1", accuracy.alias("accuracy"))
    w = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("model"))
    return table.withColumn("rank", F.row_number().over(w).cast("int")).select("model", "rank", "rows", "auc", "threshold", "f1", "accuracy")


def score_rows(spark: SparkSession, d: str) -> DataFrame:
    return ML.score_rows(read_table(spark, d, "predictions"))


def weighted_ensemble(spark: SparkSession, d: str) -> DataFrame:
    return ML.weighted_ensemble(read_table(spark, d, "predictions"))


def evaluate_site_ensemble(spark: SparkSession, d: str) -> DataFrame:
    return EV.evaluate_site_ensemble(read_table(spark, d, "predictions"), fresh_dir(spark, "evaluate_site_ensemble"))


# Projections and cleaning

def select_features_label(spark: SparkSession, d: str) -> DataFrame:
    return C.select_features_label(_scans(spark, d), PROSTATE_FEATURES, PROSTATE_LABEL, keep=["id"])


def drop_missing(spark: SparkSession, d: str) -> DataFrame:
    return C.drop_missing(_exams(spark, d))


def impute_median(spark: SparkSession, d: str) -> DataFrame:
    return C.impute_median(_surveys(spark, d))


def coerce_numeric(spark: SparkSession, d: str) -> DataFrame:
    return C.coerce_numeric(_exams(spark, d), BREAST_FEATURES)


def binarize_label(spark: SparkSession, d: str) -> DataFrame:
    exams = _exams(spark, d)
    return exams.select("id", "site", "recorded_at", BREAST_LABEL, C.binarize(exams, BREAST_LABEL).alias("label"))


def drop_duplicates(spark: SparkSession, d: str) -> DataFrame:
    return C.drop_duplicates(_surveys(spark, d), count_col="copies")


def iqr_filter(spark: SparkSession, d: str) -> DataFrame:
    return C.iqr_filter(_scans(spark, d), PROSTATE_FEATURES)


def eligible_sites(spark: SparkSession, d: str) -> DataFrame:
    exams = _exams(spark, d)
    return C.eligible_sites(exams.withColumn("label", C.binarize(exams, BREAST_LABEL)))


def drop_columns(spark: SparkSession, d: str) -> DataFrame:
    return C.drop_columns(_scans(spark, d), ["id"])


def select_by_type(spark: SparkSession, d: str) -> DataFrame:
    return C.select_by_type(_surveys(spark, d), "numeric")


def select_existing(spark: SparkSession, d: str) -> DataFrame:
    return C.select_existing(_exams(spark, d), BREAST_FEATURES + ["texture_worst"], BREAST_LABEL)


def sentinel_to_null(spark: SparkSession, d: str) -> DataFrame:
    stays = C.sentinel_to_null(read_table(spark, d, "admissions"))
    stays.select("hadm_id", "diagnosis").write.mode("overwrite").parquet(fresh_dir(spark, "sentinel_to_null_admissions"))
    return C.sentinel_to_null(_exams(spark, d)).select("id", "recorded_at", BREAST_LABEL)


# Intake and validation

def latest_exam_per_patient(spark: SparkSession, d: str, run_dir: str | None = None) -> DataFrame:
    """Every patient's latest exam. With the ``run_dir`` of earlier runs, the exams are merged into the table kept there."""
    table = run_dir or fresh_dir(spark, "latest_exam_per_patient")
    merge_batch(table, _exams(spark, d))
    return current_table(spark, table)


def quarantine_exams(spark: SparkSession, d: str) -> DataFrame:
    return IN.quarantine_exams(_exams(spark, d), fresh_dir(spark, "quarantine_exams"))


def validate_admissions(spark: SparkSession, d: str) -> DataFrame:
    stays = IN.read_admissions(spark, f"{d.rstrip('/')}/admissions.parquet")
    return IN.validate_admissions(stays, fresh_dir(spark, "validate_admissions"))


def load_diagnoses(spark: SparkSession, d: str) -> DataFrame:
    codes = IN.read_diagnoses(spark, f"{d.rstrip('/')}/diagnoses_icd.parquet")
    return IN.load_diagnoses(codes, read_table(spark, d, "admissions"))


# Sinks

def write_delimited(spark: SparkSession, d: str) -> DataFrame:
    scans = _scans(spark, d)
    out = fresh_dir(spark, "write_delimited")
    W.write_delimited(scans.limit(1), out, sep="\t")
    W.write_delimited(scans, out, sep="\t")
    return W.read_delimited(spark, out, scans.schema, sep="\t")


def write_splits(spark: SparkSession, d: str) -> DataFrame:
    exams = _exams(spark, d)
    rows = PP.clean_breast(exams)
    split = stored(SP.train_test_split(rows, rows.columns, seed=SEED, by=["site"]))
    out = fresh_dir(spark, "write_splits")
    feat, lab = W.write_splits(split, out, ["id", "recorded_at"], BREAST_MEAN, [BREAST_LABEL], by=["site", "split"])
    fc = spark.read.parquet(feat).groupBy("site", "split").agg(F.count(F.lit(1)).alias("feature_rows"))
    lc = spark.read.parquet(lab).groupBy("site", "split").agg(F.count(F.lit(1)).alias("label_rows"))
    return fc.join(lc, ["site", "split"], "full").select(F.col("site").cast("long"), "split", "feature_rows", "label_rows")


def feature_list_io(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_dir(spark, "feature_list_io")
    W.save_feature_list(spark, BREAST_MEAN, out)
    return W.project_features(_exams(spark, d), W.load_feature_list(spark, out), keep=["id"])


# Recipes

def prepare_prostate_basic(spark: SparkSession, d: str) -> DataFrame:
    return PP.prepare_prostate_basic(_scans(spark, d), SEED, fresh_dir(spark, "prepare_prostate_basic"))


def prepare_lung_basic(spark: SparkSession, d: str) -> DataFrame:
    return PP.prepare_lung_basic(_surveys(spark, d), SEED, fresh_dir(spark, "prepare_lung_basic"))


def prepare_breast_basic(spark: SparkSession, d: str) -> DataFrame:
    return PP.prepare_breast_basic(_exams(spark, d), SEED, fresh_dir(spark, "prepare_breast_basic"))


def prepare_breast_single(spark: SparkSession, d: str) -> DataFrame:
    return PP.prepare_breast_single(_exams(spark, d), SEED, out_dir=fresh_dir(spark, "prepare_breast_single"))


def prepare_breast_balanced_sites(spark: SparkSession, d: str) -> DataFrame:
    return B.balanced_sites(_exams(spark, d), fresh_dir(spark, "prepare_breast_balanced_sites"), SEED)


def prepare_matrix_training(spark: SparkSession, d: str) -> DataFrame:
    return PP.breast_matrix(_exams(spark, d))


def pool_sites(spark: SparkSession, d: str) -> DataFrame:
    return PP.breast_matrix(_exams(spark, d))


# Multi-site training

def _rounds(spark, d, name, noise=None, run_dir=None, with_history=False):
    out = run_dir or fresh_dir(spark, name)
    shared, history = train_rounds(PP.breast_matrix(_exams(spark, d)), BREAST_FEATURES, out, noise_scale=noise, seed=SEED,
                                   with_history=with_history)
    return shared, history


def federated_logistic_rounds(spark: SparkSession, d: str, run_dir: str | None = None) -> DataFrame:
    """Shared parameters of ten rounds. A run that was stopped goes on when given its ``run_dir`` again."""
    shared, _ = _rounds(spark, d, "federated_logistic_rounds", run_dir=run_dir)
    return shared.select("round", "param", F.col("value"))


def federated_noisy_average_rounds(spark: SparkSession, d: str, run_dir: str | None = None) -> DataFrame:
    """As ``federated_logistic_rounds``, with Laplace noise on every average."""
    shared, _ = _rounds(spark, d, "federated_noisy_average_rounds", noise=0.1, run_dir=run_dir)
    return shared.select("round", "param", "mean_value", "value")


def training_history(spark: SparkSession, d: str) -> DataFrame:
    _, history = _rounds(spark, d, "training_history", with_history=True)
    return history.select("round", "site", "loss", "accuracy", "precision", "recall", "f1", F.lit(0.1).alias("lr"))


def compare_privacy_settings(spark: SparkSession, d: str) -> DataFrame:
    return EV.compare_privacy_settings(_exams(spark, d), fresh_dir(spark, "compare_privacy_settings"), seed=SEED)


def site_train(spark: SparkSession, d: str) -> DataFrame:
    return train_sites(PP.breast_matrix(_exams(spark, d)), BREAST_FEATURES)


def site_metrics(spark: SparkSession, d: str) -> DataFrame:
    shared, _ = _rounds(spark, d, "site_metrics")
    last = sorted(shared.filter(F.col("round") == 10).collect(), key=lambda r: r["param"])
    return EV.site_metrics(_exams(spark, d), [r["value"] for r in last])


# Patients

def prepare_hospital_cancer_risk(spark: SparkSession, d: str) -> DataFrame:
    return PT.hospital_cancer_risk(read_table(spark, d, "admissions"), read_table(spark, d, "diagnoses_icd"), SEED, fresh_dir(spark, "hospital_cancer_risk"))


def score_current_patients(spark: SparkSession, d: str) -> DataFrame:
    return PT.score_current_patients(_exams(spark, d), _updates(spark, d))


# Models

def fit_logistic(spark: SparkSession, d: str) -> DataFrame:
    return EV.fit_logistic_saved(_exams(spark, d), fresh_dir(spark, "fit_logistic"), SEED).select(*EV.KEEP, F.col("label").cast("int"), "score")


def fit_tree(spark: SparkSession, d: str) -> DataFrame:
    return EV.test_scores(_exams(spark, d), "tree", SEED).select(*EV.KEEP, F.col("label").cast("int"), "score")


def fit_forest(spark: SparkSession, d: str) -> DataFrame:
    return EV.test_scores(_exams(spark, d), "forest", SEED).select(*EV.KEEP, F.col("label").cast("int"), "score")


def fit_boosted(spark: SparkSession, d: str) -> DataFrame:
    return EV.boosted_scores(_exams(spark, d), SEED)


def fit_svm(spark: SparkSession, d: str) -> DataFrame:
    return EV.test_scores(_exams(spark, d), "svm", SEED).select(*EV.KEEP, F.col("label").cast("int"), "score")


def compare_classical_models(spark: SparkSession, d: str) -> DataFrame:
    return EV.compare_classical_models(_exams(spark, d), SEED, fresh_dir(spark, "compare_classical_models"))


def soft_vote(spark: SparkSession, d: str) -> DataFrame:
    return EV.soft_vote(_exams(spark, d), SEED, fresh_dir(spark, "soft_vote"))


def train_voting_model(spark: SparkSession, d: str) -> DataFrame:
    return B.voting_model(_exams(spark, d), fresh_dir(spark, "train_voting_model"), SEED)


def cross_validate_logistic(spark: SparkSession, d: str) -> DataFrame:
    return EV.cross_validate_logistic(_exams(spark, d), 5, SEED, fresh_dir(spark, "cross_validate_logistic"))


# Profiles

def describe(spark: SparkSession, d: str) -> DataFrame:
    return P.describe(_scans(spark, d), PROSTATE_FEATURES)


def class_distribution(spark: SparkSession, d: str) -> DataFrame:
    return P.class_distribution(_exams(spark, d), BREAST_LABEL, ["site"])


def histogram_fixed(spark: SparkSession, d: str) -> DataFrame:
    return P.histogram_fixed(_scans(spark, d), PROSTATE_FEATURES)


def histogram_auto(spark: SparkSession, d: str) -> DataFrame:
    return P.histogram_auto(_exams(spark, d), BREAST_FEATURES)


def kde(spark: SparkSession, d: str) -> DataFrame:
    return P.kde(_scans(spark, d), PROSTATE_FEATURES)


def box_stats(spark: SparkSession, d: str) -> DataFrame:
    return P.box_stats(_exams(spark, d), BREAST_FEATURES)


def correlation_matrix(spark: SparkSession, d: str) -> DataFrame:
    return P.correlation_matrix(_exams(spark, d), BREAST_FEATURES)


def pair_density(spark: SparkSession, d: str) -> DataFrame:
    return P.pair_density(_scans(spark, d), PROSTATE_FEATURES, PROSTATE_LABEL)


def missing_profile(spark: SparkSession, d: str) -> DataFrame:
    return P.missing_profile(_exams(spark, d))


def profile_exam_sites(spark: SparkSession, d: str) -> DataFrame:
    return EV.profile_exam_sites(_exams(spark, d), fresh_dir(spark, "profile_exam_sites"))


def approx_feature_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return sketch_quantiles(_exams(spark, d), BREAST_FEATURES, ["site"])


def approx_patient_counts(spark: SparkSession, d: str) -> DataFrame:
    return approx_distinct(_exams(spark, d), "id", ["site"])


# Features, selection, neighbours, splits

def label_encode(spark: SparkSession, d: str) -> DataFrame:
    return FT.label_encode(read_table(spark, d, "admissions"), ADMISSION_CATEGORIES, "hadm_id")


def standardize(spark: SparkSession, d: str) -> DataFrame:
    exams = _exams(spark, d)
    return FT.standardize(exams.select("id", "site", "recorded_at", *BREAST_FEATURES), BREAST_FEATURES, by=["site"])


def pca(spark: SparkSession, d: str) -> DataFrame:
    scores, variance = FT.pca(_scans(spark, d), PROSTATE_FEATURES, 2, "id")
    variance.write.mode("overwrite").parquet(fresh_dir(spark, "pca_variance"))
    return scores


def _complete_exams(exams):
    return C.drop_missing(exams, BREAST_FEATURES)


def anova_select(spark: SparkSession, d: str) -> DataFrame:
    exams = _complete_exams(_exams(spark, d))
    return S.anova_select(exams.withColumn("label", C.binarize(exams, BREAST_LABEL)), BREAST_FEATURES, "label", ["site"], 10)


def top_k_features(spark: SparkSession, d: str) -> DataFrame:
    exams = _complete_exams(_exams(spark, d))
    scores = S.anova_scores(exams.withColumn("label", C.binarize(exams, BREAST_LABEL)), BREAST_FEATURES, "label", ["site"])
    return S.top_k_features(scores, ["site"], 5)


def mutual_info(spark: SparkSession, d: str) -> DataFrame:
    """Per site, nearest-neighbour mutual information (k = 3) of each breast measurement with the 0/1 label,
    with the ten highest marked."""
    exams = _complete_exams(_exams(spark, d))
    scores = S.mutual_info_scores(exams.withColumn("label", C.binarize(exams, BREAST_LABEL)), BREAST_FEATURES, "label",
                                  ["site"], k=3, seed=SEED)
    r = S.rank_scores(scores, ["site"], "mi")
    return r.select("site", "feature", "position", "rows", "mi", (F.col("mi").isNotNull() & (F.col("rank") <= 10)).alias("kept"))


def _lung_matrix(surveys):
    rows = C.drop_missing(surveys)
    rows = rows.withColumn("label", C.binarize(rows, LUNG_LABEL, ("YES",))).drop(LUNG_LABEL)
    rows = FT.one_hot(rows, ["gender"])
    feats = [c for c in rows.columns if c != "label"]
    return FT.standardize(rows, feats), feats


def forest_importance(spark: SparkSession, d: str) -> DataFrame:
    matrix, feats = _lung_matrix(_surveys(spark, d))
    ranked = S.forest_importance(matrix, feats, "label", seed=SEED)
    top = [r["feature"] for r in ranked.orderBy("rank").limit(10).collect()]
    W.save_feature_list(spark, top, fresh_dir(spark, "forest_importance_features"))
    return ranked


def l1_importance(spark: SparkSession, d: str) -> DataFrame:
    return S.l1_importance(PP.breast_matrix(_exams(spark, d)), BREAST_FEATURES)


def boosted_importance(spark: SparkSession, d: str) -> DataFrame:
    return S.boosted_importance(PP.breast_matrix(_exams(spark, d)), BREAST_FEATURES)


def knn_join(spark: SparkSession, d: str) -> DataFrame:
    return knn(_scans(spark, d), "id", PROSTATE_FEATURES, 5)


def smote(spark: SparkSession, d: str) -> DataFrame:
    return smote_rows(_scans(spark, d), "id", PROSTATE_FEATURES, PROSTATE_LABEL, 5, SEED)


def train_test_split(spark: SparkSession, d: str) -> DataFrame:
    return SP.train_test_split(_scans(spark, d).select("id"), ["id"], seed=SEED)


def validation_split(spark: SparkSession, d: str) -> DataFrame:
    exams = _exams(spark, d)
    return SP.validation_split(exams, exams.columns, seed=SEED, keep=["id", "site", "recorded_at"])


def kfold_assign(spark: SparkSession, d: str) -> DataFrame:
    return SP.kfold_assign(_scans(spark, d).select("id"), ["id"], 5, seed=SEED)


def batch_assign(spark: SparkSession, d: str) -> DataFrame:
    exams = _exams(spark, d)
    return SP.batch_assign(exams, exams.columns, 3, 32, seed=SEED, keep=["id", "site", "recorded_at"])


# Networks

def fit_mlp(spark: SparkSession, d: str) -> DataFrame:
    from siteforge.plans import networks as NW

    return NW.fit_mlp(_exams(spark, d), SEED, fresh_dir(spark, "fit_mlp"))


def federated_network_rounds(spark: SparkSession, d: str) -> DataFrame:
    from siteforge.plans import networks as NW

    return NW.federated_network_rounds(_exams(spark, d), fresh_dir(spark, "federated_network_rounds"), seed=SEED)


def cross_validate_network(spark: SparkSession, d: str) -> DataFrame:
    from siteforge.plans import networks as NW

    return NW.cross_validate_network(_exams(spark, d), 5, SEED, fresh_dir(spark, "cross_validate_network"))


# Further jobs of the same study

def federated_gradient_noise_rounds(spark: SparkSession, d: str) -> DataFrame:
    """Logistic rounds with Laplace noise on every local gradient (scale 0.1 / (1 + 0.1 step)) and on the average."""
    out = fresh_dir(spark, "federated_gradient_noise_rounds")
    shared, _ = train_rounds(PP.breast_matrix(_exams(spark, d)), BREAST_FEATURES, out, noise_scale=0.1, gradient_noise=0.1,
                             seed=SEED, with_history=False)
    return shared.select("round", "param", "mean_value", "value")


def early_stop_round(spark: SparkSession, d: str) -> DataFrame:
    """Per site, the federated round after which its loss has failed to improve two rounds running."""
    from siteforge.operators.federated import early_stop_epoch

    _, history = _rounds(spark, d, "early_stop_round", with_history=True)
    return early_stop_epoch(history, ["site"], epoch="round", loss="loss", patience=2)


def compare_selectors(spark: SparkSession, d: str) -> DataFrame:
    """Top-10 breast measurements of mutual information, ANOVA F, forest importance and L1 importance side by
    side, by rank."""
    matrix = PP.breast_matrix(_exams(spark, d))
    pos = F.create_map(*[x for i, f in enumerate(BREAST_FEATURES) for x in (F.lit(f), F.lit(i))])
    mi = S.rank_scores(S.mutual_info_scores(matrix, BREAST_FEATURES, "label", seed=SEED), [], "mi").select(
        "rank", F.col("feature").alias("mutual_info"))
    anova = S.rank_scores(S.anova_scores(matrix, BREAST_FEATURES, "label"), [], "f_score").select("rank", F.col("feature").alias("anova"))
    forest = S.forest_importance(matrix, BREAST_FEATURES, "label", seed=SEED).select("rank", F.col("feature").alias("forest"))
    l1 = S.l1_importance(matrix, BREAST_FEATURES)
    l1 = S.rank_scores(l1.withColumn("position", pos[F.col("feature")]), [], "importance").select("rank", F.col("feature").alias("l1"))
    return mi.join(anova, "rank").join(forest, "rank").join(l1, "rank").filter(F.col("rank") <= 10).orderBy("rank")


def union_selection(spark: SparkSession, d: str) -> DataFrame:
    """Union of the top-10 features of mutual information, L1 and boosted importance, in table order."""
    matrix = PP.breast_matrix(_exams(spark, d))
    pos = F.create_map(*[x for i, f in enumerate(BREAST_FEATURES) for x in (F.lit(f), F.lit(i))])
    tables = [S.mutual_info_scores(matrix, BREAST_FEATURES, "label", seed=SEED).select("feature", "position", "mi"),
              S.l1_importance(matrix, BREAST_FEATURES).withColumn("position", pos[F.col("feature")]),
              S.boosted_importance(matrix, BREAST_FEATURES).withColumn("position", pos[F.col("feature")])]
    return S.union_selection(tables, 10)


def prepare_lung_categorical(spark: SparkSession, d: str) -> DataFrame:
    split, _ = PP.prepare_lung_categorical(_surveys(spark, d), SEED, out_dir=fresh_dir(spark, "prepare_lung_categorical"))
    return split


def smote_enn(spark: SparkSession, d: str) -> DataFrame:
    from siteforge.operators.neighbors import smote_enn as resample

    return resample(_scans(spark, d), "id", PROSTATE_FEATURES, PROSTATE_LABEL, 5, 3, SEED)


def adasyn(spark: SparkSession, d: str) -> DataFrame:
    from siteforge.operators.neighbors import adasyn as resample

    return resample(_scans(spark, d), "id", PROSTATE_FEATURES, PROSTATE_LABEL, 5, SEED)
