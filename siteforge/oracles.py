"""Expected-result SQL (DuckDB dialect) for the jobs whose results plain SQL can state exactly.

Each statement reads the study's tables as views named like the tables and returns the job's columns. The
tests run the job and the statement on the same small tables and compare the results row for row.
"""

from __future__ import annotations

from siteforge.sources.tables import ADMISSION_CATEGORIES, BREAST_FEATURES, BREAST_MEAN, LUNG_NUMERIC, PROSTATE_FEATURES


def _nan_free(table: str, doubles) -> str:
    """A subquery of ``table`` with NaN turned into NULL in the given double columns."""
    cols = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in doubles)
    return f"(SELECT * REPLACE ({cols}) FROM {table})"


EXAMS = _nan_free("breast_exams", BREAST_FEATURES)
SCORED = """(SELECT model, label, score FROM (SELECT DISTINCT model, row_id, label, score FROM predictions)
             WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score))"""
COUNTS = f"""(SELECT model,
    count(*) FILTER (WHERE label <> 1 AND score < 0.5)::BIGINT AS tn,
    count(*) FILTER (WHERE label <> 1 AND score >= 0.5)::BIGINT AS fp,
    count(*) FILTER (WHERE label = 1 AND score < 0.5)::BIGINT AS fn,
    count(*) FILTER (WHERE label = 1 AND score >= 0.5)::BIGINT AS tp
  FROM {SCORED} GROUP BY model)"""


def _div(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0), 0.0)"


DESC_SUMS = f"""(SELECT model, score, p, n,
    sum(p) OVER (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(n) OVER (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
    sum(p) OVER (PARTITION BY model) AS P_total, sum(n) OVER (PARTITION BY model) AS N_total,
    row_number() OVER (PARTITION BY model ORDER BY score DESC) - 1 AS pos,
    count(*) OVER (PARTITION BY model) AS scores
  FROM (SELECT model, score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label <> 1) AS n
        FROM {SCORED} GROUP BY model, score))"""

CONFUSION_MATRIX = f"SELECT model, tn, fp, fn, tp FROM {COUNTS}"

BINARY_METRICS = f"""SELECT model, (tn + fp + fn + tp)::BIGINT AS rows, {_div('tp + tn', 'tn + fp + fn + tp')} AS accuracy,
  {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall, {_div('2 * tp', '2 * tp + fp + fn')} AS f1 FROM {COUNTS}"""

MCC_KAPPA = f"""SELECT model,
  CASE WHEN sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)) = 0 THEN 0.0
       ELSE (tp::DOUBLE * tn - fp::DOUBLE * fn) / sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)) END AS mcc,
  CASE WHEN pe IS NULL OR pe = 1 THEN 0.0 ELSE (po - pe) / (1 - pe) END AS kappa
FROM (SELECT *, (tp + tn)::DOUBLE / NULLIF(tn + fp + fn + tp, 0) AS po,
        ((tp + fp)::DOUBLE * (tp + fn) + (tn + fn)::DOUBLE * (tn + fp)) / NULLIF((tn + fp + fn + tp)::DOUBLE * (tn + fp + fn + tp), 0) AS pe
      FROM {COUNTS})"""

CLASSIFICATION_REPORT = f"""WITH c AS (SELECT *, tn + fp + fn + tp AS n FROM {COUNTS}),
r AS (SELECT model, {_div('tn', 'tn + fn')} AS p0, {_div('tn', 'tn + fp')} AS r0, {_div('2 * tn', '2 * tn + fn + fp')} AS f0, tn + fp AS s0,
             {_div('tp', 'tp + fp')} AS p1, {_div('tp', 'tp + fn')} AS r1, {_div('2 * tp', '2 * tp + fp + fn')} AS f1, tp + fn AS s1,
             {_div('tp + tn', 'n')} AS acc, n FROM c)
SELECT model, '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM r
UNION ALL SELECT model, '1', p1, r1, f1, s1::BIGINT FROM r
UNION ALL SELECT model, 'accuracy', NULL, NULL, acc, n::BIGINT FROM r
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM r
UNION ALL SELECT model, 'weighted avg', {_div('p0 * s0 + p1 * s1', 'n')}, {_div('r0 * s0 + r1 * s1', 'n')}, {_div('f0 * s0 + f1 * s1', 'n')}, n::BIGINT FROM r"""

ROC_AUC = f"""SELECT model, max(P_total)::BIGINT AS positives, max(N_total)::BIGINT AS negatives,
  CASE WHEN max(P_total) * max(N_total) > 0 THEN sum(n * (tp - p / 2.0)) / (max(P_total)::DOUBLE * max(N_total)) END AS auc
FROM {DESC_SUMS} GROUP BY model"""

BEST_THRESHOLD = f"""SELECT model, score AS threshold, f1, tp::BIGINT AS tp, fp::BIGINT AS fp FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, score ASC) AS k
  FROM (SELECT *, {_div('2 * tp', 'tp + fp + P_total')} AS f1 FROM {DESC_SUMS})) WHERE k = 1"""

PR_CURVE = f"""SELECT model, (scores - 1 - pos)::INTEGER AS point, score AS threshold, {_div('tp', 'tp + fp')} AS precision,
  {_div('tp', 'P_total')} AS recall FROM {DESC_SUMS}
UNION ALL SELECT model, count(*)::INTEGER, NULL, 1.0, 0.0 FROM {DESC_SUMS} GROUP BY model"""

ROC_CURVE = f"""WITH d AS (SELECT *, lead(p) OVER (PARTITION BY model ORDER BY score DESC) AS np,
                        lead(n) OVER (PARTITION BY model ORDER BY score DESC) AS nn FROM {DESC_SUMS}),
k AS (SELECT * FROM d WHERE NOT (pos > 0 AND pos < scores - 1 AND np = p AND nn = n))
SELECT model, (row_number() OVER (PARTITION BY model ORDER BY score DESC))::INTEGER AS point, score AS threshold,
  CASE WHEN N_total > 0 THEN fp / N_total::DOUBLE END AS fpr, CASE WHEN P_total > 0 THEN tp / P_total::DOUBLE END AS tpr FROM k
UNION ALL SELECT model, 0, score + 1, CASE WHEN N_total > 0 THEN 0.0 END, CASE WHEN P_total > 0 THEN 0.0 END FROM d WHERE pos = 0"""

MODEL_LEADERBOARD = f"""WITH a AS ({ROC_AUC}), b AS (
  SELECT model, score AS threshold, f1, tp, fp, P_total, N_total FROM (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, score ASC) AS k
    FROM (SELECT *, {_div('2 * tp', 'tp + fp + P_total')} AS f1 FROM {DESC_SUMS})) WHERE k = 1)
SELECT a.model, (row_number() OVER (ORDER BY auc DESC NULLS LAST, a.model))::INTEGER AS rank, (positives + negatives)::BIGINT AS rows,
  auc, threshold, f1, {_div('tp + N_total - fp', 'P_total + N_total')} AS accuracy FROM a JOIN b USING (model)"""

WEIGHTED_ENSEMBLE = """SELECT row_id, max(label)::BIGINT AS label, count(s)::INTEGER AS models, avg(s) AS score
FROM (SELECT DISTINCT model, row_id, label, CASE WHEN isnan(score) THEN NULL ELSE score END AS s FROM predictions) GROUP BY row_id"""

SCORE_ROWS_PREDICTED = """SELECT DISTINCT model, row_id, CASE WHEN score IS NULL OR isnan(score) THEN NULL WHEN score >= 0.5 THEN 1 ELSE 0 END::INTEGER AS predicted
FROM predictions"""

SELECT_FEATURES_LABEL = f"SELECT id, {', '.join(PROSTATE_FEATURES)}, diagnosis_result AS label FROM prostate_scans"

DROP_MISSING = ("SELECT * FROM breast_exams WHERE "
                + " AND ".join(["id IS NOT NULL", "site IS NOT NULL", "diagnosis IS NOT NULL", "recorded_at IS NOT NULL"]
                               + [f"{c} IS NOT NULL AND NOT isnan({c})" for c in BREAST_FEATURES]))

IMPUTE_MEDIAN = ("SELECT gender, "
                 + ", ".join(f"coalesce({c}::DOUBLE, (SELECT quantile_cont({c}, 0.5) FROM lung_surveys)) AS {c}" for c in LUNG_NUMERIC)
                 + ", lung_cancer FROM lung_surveys")

COERCE_NUMERIC = ("SELECT id, site, diagnosis, "
                  + ", ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}" for c in BREAST_FEATURES)
                  + ", recorded_at FROM breast_exams")

BINARIZE_LABEL = "SELECT id, site, recorded_at, diagnosis, CASE WHEN diagnosis = 'M' THEN 1 ELSE 0 END::INTEGER AS label FROM breast_exams"

DROP_DUPLICATES = "SELECT *, count(*)::BIGINT AS copies FROM lung_surveys GROUP BY ALL"

IQR_FILTER = ("WITH f AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS lo_{c}, "
    f"quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS hi_{c}" for c in PROSTATE_FEATURES)
    + " FROM prostate_scans) SELECT p.* FROM prostate_scans p, f WHERE "
    + " AND ".join(f"(p.{c} IS NULL OR p.{c} BETWEEN lo_{c} AND hi_{c})" for c in PROSTATE_FEATURES))

ELIGIBLE_SITES = """SELECT site, count(*)::BIGINT AS rows, count(*) FILTER (WHERE diagnosis = 'M')::BIGINT AS positives
FROM breast_exams GROUP BY site HAVING count(*) FILTER (WHERE diagnosis = 'M') BETWEEN 1 AND count(*) - 1"""

DROP_COLUMNS = "SELECT * EXCLUDE (id) FROM prostate_scans"

SELECT_BY_TYPE = f"SELECT {', '.join(LUNG_NUMERIC)} FROM lung_surveys"

SELECT_EXISTING = f"SELECT {', '.join(BREAST_FEATURES)}, diagnosis FROM breast_exams"

SENTINEL_TO_NULL = "SELECT id, recorded_at, CASE WHEN diagnosis = '?' THEN NULL ELSE diagnosis END AS diagnosis FROM breast_exams"

QUARANTINE_EXAMS = ("SELECT site, status, count(*)::BIGINT AS rows FROM (SELECT site, CASE WHEN diagnosis IS NULL OR diagnosis NOT IN ('M', 'B') "
                    "THEN 'bad_label' WHEN " + " OR ".join(f"{c} IS NULL OR isnan({c})" for c in BREAST_FEATURES)
                    + " THEN 'missing_value' ELSE 'ok' END AS status FROM breast_exams) GROUP BY site, status")

VALIDATE_ADMISSIONS = """SELECT hadm_id, subject_id, CASE
  WHEN dischtime < admittime THEN 'discharge_before_admit'
  WHEN (hospital_expire_flag = 1 AND deathtime IS NULL) OR (hospital_expire_flag = 0 AND deathtime IS NOT NULL) THEN 'death_mismatch'
  WHEN (edregtime IS NULL) <> (edouttime IS NULL) THEN 'ed_incomplete' ELSE 'ok' END AS status FROM admissions"""

LOAD_DIAGNOSES = """SELECT d.row_id, d.subject_id, d.hadm_id, d.seq_num, d.icd9_code,
  EXISTS (SELECT 1 FROM admissions a WHERE a.hadm_id = d.hadm_id AND a.subject_id = d.subject_id) AS known_stay
FROM (SELECT DISTINCT * FROM diagnoses_icd) d"""

_PROSTATE_LONG = ("(UNPIVOT (SELECT " + ", ".join(f"{c}::DOUBLE AS {c}" for c in PROSTATE_FEATURES)
                  + " FROM prostate_scans) ON " + ", ".join(PROSTATE_FEATURES) + " INTO NAME feature VALUE value)")
_BREAST_LONG = (f"(UNPIVOT (SELECT site, {', '.join(BREAST_FEATURES)} FROM {EXAMS}) ON {', '.join(BREAST_FEATURES)} INTO NAME feature VALUE value)")

DESCRIBE = f"""SELECT feature, count(value)::BIGINT AS count, avg(value) AS mean, CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std,
  min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM {_PROSTATE_LONG} GROUP BY feature"""

CLASS_DISTRIBUTION = """SELECT site, diagnosis, count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER (PARTITION BY site) AS share
FROM breast_exams GROUP BY site, diagnosis"""

HISTOGRAM_FIXED = f"""WITH s AS (SELECT feature, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
                          CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi FROM {_PROSTATE_LONG} GROUP BY feature),
e AS (SELECT feature, lo, (hi - lo) / 20 AS w FROM s),
c AS (SELECT l.feature, least(floor((value - lo) / w), 19)::INTEGER AS bin, count(*) AS rows FROM {_PROSTATE_LONG} l JOIN e USING (feature) GROUP BY ALL)
SELECT e.feature, b.bin::INTEGER AS bin, lo + b.bin * w AS lower, lo + (b.bin + 1) * w AS upper, coalesce(c.rows, 0)::BIGINT AS rows
FROM e CROSS JOIN (SELECT range AS bin FROM range(20)) b LEFT JOIN c ON c.feature = e.feature AND c.bin = b.bin"""

BOX_STATS = f"""WITH q AS (SELECT feature, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
                        quantile_cont(value, 0.75) AS q3 FROM {_BREAST_LONG} GROUP BY feature)
SELECT feature, max(n)::BIGINT AS values, max(q1) AS q1, max(median) AS median, max(q3) AS q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS low_whisker, max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS high_whisker,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM {_BREAST_LONG} JOIN q USING (feature) GROUP BY feature"""

MISSING_PROFILE = " UNION ALL ".join(
    f"SELECT site, '{c}' AS column, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
    + (f"count(*) FILTER (WHERE isnan({c}))::BIGINT" if c in BREAST_FEATURES else "0::BIGINT") + " AS nans, "
    + ("count(*) FILTER (WHERE diagnosis IS NOT NULL AND diagnosis NOT IN ('M', 'B'))::BIGINT" if c == "diagnosis" else "0::BIGINT")
    + " AS bad_text FROM breast_exams GROUP BY site"
    for c in ["id", "diagnosis", *BREAST_FEATURES, "recorded_at"])

PROFILE_EXAM_SITES = f"""WITH g AS (SELECT DISTINCT site FROM breast_exams), f AS (SELECT unnest({BREAST_FEATURES!r}) AS feature),
s AS (SELECT site, feature, count(value) AS count, avg(value) AS mean, CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std,
        min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max
      FROM {_BREAST_LONG} GROUP BY site, feature)
SELECT g.site, f.feature, coalesce(s.count, 0)::BIGINT AS count, mean, std, min, q1, median, q3, max FROM g CROSS JOIN f LEFT JOIN s USING (site, feature)"""

LABEL_ENCODE = " UNION ALL ".join(
    f"SELECT hadm_id, '{c}' AS column, {c} AS value, (CASE WHEN {c} IS NULL THEN NULL ELSE dense_rank() OVER (ORDER BY {c}) - 1 END)::INTEGER AS code "
    f"FROM (SELECT hadm_id, {c} FROM admissions)" for c in ADMISSION_CATEGORIES)

STANDARDIZE = ("WITH s AS (SELECT site, " + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in BREAST_FEATURES)
               + f" FROM {EXAMS} GROUP BY site) SELECT e.id, e.site, e.recorded_at, "
               + ", ".join(f"CASE WHEN e.{c} IS NULL THEN NULL WHEN s_{c} > 0 THEN (e.{c} - m_{c}) / s_{c} ELSE 0.0 END AS {c}" for c in BREAST_FEATURES)
               + f" FROM {EXAMS} e JOIN s USING (site)")

PREPARE_MATRIX_TRAINING = ("WITH s AS (SELECT site, " + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in BREAST_FEATURES)
                           + f" FROM {EXAMS} GROUP BY site) SELECT e.id, e.site, e.recorded_at, "
                           + ", ".join(f"CASE WHEN e.{c} IS NULL THEN 0.0 WHEN s_{c} > 0 THEN (e.{c} - m_{c}) / s_{c} ELSE 0.0 END AS {c}" for c in BREAST_FEATURES)
                           + f", CASE WHEN e.diagnosis = 'M' THEN 1 ELSE 0 END::INTEGER AS label FROM {EXAMS} e JOIN s USING (site)")

_COMPLETE_EXAMS = ("(SELECT *, CASE WHEN diagnosis = 'M' THEN 1 ELSE 0 END AS y FROM breast_exams WHERE "
                   + " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in BREAST_FEATURES) + ")")
_ANOVA_LONG = (f"(SELECT site, y, feature, value, list_position({BREAST_FEATURES!r}, feature) - 1 AS position FROM "
               f"(UNPIVOT (SELECT site, y, {', '.join(BREAST_FEATURES)} FROM {_COMPLETE_EXAMS}) ON {', '.join(BREAST_FEATURES)} INTO NAME feature VALUE value))")
_ANOVA_SCORES = f"""(WITH g AS (SELECT site, feature, position, y, count(*) AS n, avg(value) AS m, var_pop(value) AS v FROM {_ANOVA_LONG} GROUP BY ALL),
t AS (SELECT site, feature, position, sum(n) AS n, count(*) AS c, sum(n * m) / sum(n) AS grand FROM g GROUP BY ALL),
p AS (SELECT t.site, t.feature, t.position, t.n, t.c, sum(g.n * (g.m - t.grand) * (g.m - t.grand)) AS ssb, sum(g.n * g.v) AS ssw
      FROM g JOIN t USING (site, feature, position) GROUP BY ALL)
SELECT site, feature, position::INTEGER AS position,
  CASE WHEN c >= 2 AND n > c AND ssw > 0 THEN (ssb / (c - 1)) / (ssw / (n - c)) END AS f_score FROM p)"""

ANOVA_SELECT = f"""SELECT site, feature, position, f_score, (f_score IS NOT NULL AND k <= 10) AS kept FROM (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY f_score DESC NULLS LAST, position DESC) AS k FROM {_ANOVA_SCORES})"""

TOP_K_FEATURES = f"""SELECT site, k::INTEGER AS rank, feature, position, f_score FROM (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY f_score DESC NULLS LAST, position DESC) AS k FROM {_ANOVA_SCORES}) WHERE k <= 5"""

_UPLOADS = "(SELECT DISTINCT run_id, round, site, layer, idx, value FROM site_updates)"
_COMPLETE = f"""(SELECT u.* FROM {_UPLOADS} u JOIN (
    SELECT run_id, round, site FROM {_UPLOADS} GROUP BY ALL
    HAVING count(*) = (SELECT count(DISTINCT (layer, idx)) FROM {_UPLOADS} x WHERE x.run_id = run_id)) c USING (run_id, round, site))"""

AVERAGE_PARAMETERS = f"""WITH e AS (SELECT run_id, count(*) AS expected FROM (SELECT DISTINCT run_id, layer, idx FROM {_UPLOADS}) GROUP BY run_id),
c AS (SELECT run_id, round, site FROM {_UPLOADS} JOIN e USING (run_id) GROUP BY run_id, round, site, expected HAVING count(*) = expected)
SELECT run_id, round, layer, idx, count(*)::BIGINT AS sites, avg(value) AS value FROM {_UPLOADS} JOIN c USING (run_id, round, site) GROUP BY ALL"""

UPLOAD_VALIDATION = f"""WITH e AS (SELECT run_id, count(*) AS expected FROM (SELECT DISTINCT run_id, layer, idx FROM {_UPLOADS}) GROUP BY run_id),
g AS (SELECT r.run_id, r.round, s.site FROM (SELECT DISTINCT run_id, round FROM site_updates) r JOIN (SELECT DISTINCT run_id, site FROM site_updates) s USING (run_id)),
raw AS (SELECT run_id, round, site, count(*) AS rows FROM site_updates GROUP BY ALL),
d AS (SELECT run_id, round, site, count(*) AS positions, count(*) FILTER (WHERE isnan(value)) AS nans FROM {_UPLOADS} GROUP BY ALL)
SELECT g.run_id, g.round, g.site, coalesce(positions, 0)::BIGINT AS positions, expected::BIGINT AS expected,
  (coalesce(rows, 0) - coalesce(positions, 0))::BIGINT AS repeated_rows, coalesce(nans, 0)::BIGINT AS nan_values,
  CASE WHEN coalesce(positions, 0) = 0 THEN 'missing' WHEN positions < expected THEN 'truncated' ELSE 'complete' END AS status
FROM g JOIN e USING (run_id) LEFT JOIN raw USING (run_id, round, site) LEFT JOIN d USING (run_id, round, site)"""

UPLOAD_STREAM_ROUNDS = f"""WITH v AS ({UPLOAD_VALIDATION}),
t AS (SELECT run_id, round, min(uploaded_at) AS first_upload, max(uploaded_at) AS last_upload FROM site_updates GROUP BY ALL)
SELECT run_id, round, count(*)::BIGINT AS sites, count(*) FILTER (WHERE status = 'complete')::BIGINT AS complete, first_upload, last_upload
FROM v JOIN t USING (run_id, round) WHERE status <> 'missing' GROUP BY run_id, round, first_upload, last_upload"""

MODEL_IO = f"""SELECT u.run_id, u.site, u.round, u.layer, u.idx, u.value FROM {_UPLOADS} u
JOIN (SELECT run_id, site, max(round) AS round FROM {_UPLOADS} GROUP BY ALL) m USING (run_id, site, round)"""

KNN_JOIN = f"""WITH p AS (SELECT id, {', '.join(f'{c}::DOUBLE AS {c}' for c in PROSTATE_FEATURES)} FROM prostate_scans
           WHERE {' AND '.join(f'{c} IS NOT NULL' for c in PROSTATE_FEATURES)}),
d AS (SELECT a.id, b.id AS neighbour_id, sqrt({' + '.join(f'(a.{c} - b.{c}) * (a.{c} - b.{c})' for c in PROSTATE_FEATURES)}) AS distance
      FROM p a JOIN p b ON a.id <> b.id)
SELECT id, rank::INTEGER AS rank, neighbour_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id) AS rank FROM d) WHERE rank <= 5"""

_LATEST_ORDER = ", ".join(["recorded_at DESC"] + [f"{c} DESC NULLS LAST" for c in BREAST_FEATURES] + ["diagnosis DESC NULLS LAST"])
LATEST_EXAM_PER_PATIENT = f"""WITH d AS (SELECT DISTINCT * FROM breast_exams)
SELECT * EXCLUDE (k), count(*) OVER (PARTITION BY id) AS versions FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_LATEST_ORDER}) AS k FROM d) QUALIFY k = 1"""

EXAM_STREAM_DAILY_COUNTS = """SELECT site, CAST(timezone('UTC', recorded_at) AS DATE) AS day,
  CASE WHEN diagnosis = 'M' THEN 'M' WHEN diagnosis = 'B' THEN 'B' ELSE 'other' END AS class, count(*)::BIGINT AS rows
FROM (SELECT DISTINCT * FROM breast_exams) GROUP BY ALL"""

ATTACH_LABELS = f"SELECT DISTINCT id, recorded_at, site, {', '.join(BREAST_MEAN)}, diagnosis FROM breast_exams"

ORACLE_SQL: dict[str, str] = {
    "confusion_matrix": CONFUSION_MATRIX,
    "binary_metrics": BINARY_METRICS,
    "mcc_kappa": MCC_KAPPA,
    "classification_report": CLASSIFICATION_REPORT,
    "roc_auc": ROC_AUC,
    "best_threshold": BEST_THRESHOLD,
    "pr_curve": PR_CURVE,
    "roc_curve": ROC_CURVE,
    "model_leaderboard": MODEL_LEADERBOARD,
    "weighted_ensemble": WEIGHTED_ENSEMBLE,
    "select_features_label": SELECT_FEATURES_LABEL,
    "drop_missing": DROP_MISSING,
    "impute_median": IMPUTE_MEDIAN,
    "coerce_numeric": COERCE_NUMERIC,
    "binarize_label": BINARIZE_LABEL,
    "drop_duplicates": DROP_DUPLICATES,
    "iqr_filter": IQR_FILTER,
    "eligible_sites": ELIGIBLE_SITES,
    "drop_columns": DROP_COLUMNS,
    "select_by_type": SELECT_BY_TYPE,
    "select_existing": SELECT_EXISTING,
    "sentinel_to_null": SENTINEL_TO_NULL,
    "quarantine_exams": QUARANTINE_EXAMS,
    "validate_admissions": VALIDATE_ADMISSIONS,
    "load_diagnoses": LOAD_DIAGNOSES,
    "describe": DESCRIBE,
    "class_distribution": CLASS_DISTRIBUTION,
    "histogram_fixed": HISTOGRAM_FIXED,
    "box_stats": BOX_STATS,
    "missing_profile": MISSING_PROFILE,
    "profile_exam_sites": PROFILE_EXAM_SITES,
    "label_encode": LABEL_ENCODE,
    "standardize": STANDARDIZE,
    "prepare_matrix_training": PREPARE_MATRIX_TRAINING,
    "pool_sites": PREPARE_MATRIX_TRAINING,
    "anova_select": ANOVA_SELECT,
    "top_k_features": TOP_K_FEATURES,
    "average_parameters": AVERAGE_PARAMETERS,
    "upload_validation": UPLOAD_VALIDATION,
    "model_io": MODEL_IO,
    "knn_join": KNN_JOIN,
    "latest_exam_per_patient": LATEST_EXAM_PER_PATIENT,
    "attach_labels": ATTACH_LABELS,
    "feature_list_io": f"SELECT id, {', '.join(BREAST_MEAN)} FROM breast_exams",
    "write_delimited": "SELECT * FROM prostate_scans",
    "strip_column_names": "SELECT * FROM lung_surveys",
}
