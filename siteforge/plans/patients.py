"""Patient-level recipes: a cancer-risk table from hospital stays, and scores for every patient's latest breast exam."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteforge.operators.federated import sigmoid
from siteforge.operators.features import standardize
from siteforge.operators.parameters import average_parameters
from siteforge.operators.split import train_test_split
from siteforge.plans.intake import latest_state
from siteforge.sources.writers import write_splits

#: Coded neoplasms that are malignant: 140 to 208.
CANCER_CODE = r"^(1[4-9][0-9]|20[0-8])"
#: Measurements that the uploaded linear model weighs, by position.
LINEAR_FEATURES = ["radius_mean", "perimeter_mean", "area_mean", "concavity_mean", "concave_points_mean", "radius_worst", "perimeter_worst",
                   "area_worst", "concavity_worst", "concave_points_worst"]
RISK_FEATURES = ["admission_type", "admission_location", "insurance", "earlier_stays", "days_since", "earlier_codes", "earlier_cancer"]
_DAY = 86_400_000_000

#: The risk table without its open split, as SQL.
HOSPITAL_CANCER_RISK = r"""WITH c AS (
  SELECT DISTINCT a.row_id, a.subject_id, admittime, icd9_code, regexp_matches(icd9_code, '^(1[4-9][0-9]|20[0-8])') AS cancer
  FROM admissions a JOIN diagnoses_icd d ON d.hadm_id = a.hadm_id AND d.subject_id = a.subject_id WHERE icd9_code IS NOT NULL)
SELECT row_id, hadm_id, subject_id, admission_type, admission_location, insurance,
  (SELECT count(*) FROM admissions b WHERE b.subject_id = a.subject_id AND b.admittime < a.admittime) AS earlier_stays,
  (SELECT date_diff('microsecond', max(b.admittime), a.admittime) / 86400000000.0 FROM admissions b
   WHERE b.subject_id = a.subject_id AND b.admittime < a.admittime) AS days_since,
  (SELECT count(DISTINCT icd9_code) FROM c WHERE c.subject_id = a.subject_id AND c.admittime < a.admittime) AS earlier_codes,
  (SELECT coalesce(max(cancer::INT), 0) FROM c WHERE c.subject_id = a.subject_id AND c.admittime < a.admittime) AS earlier_cancer,
  (SELECT coalesce(max(cancer::INT), 0) FROM c WHERE c.row_id = a.row_id) AS label
FROM admissions a"""


def _microseconds(time: str) -> Column:
    """Microseconds since 1970 of a time without a zone, whatever the session's zone."""
    t = F.col(time)
    return F.unix_date(F.to_date(t)) * _DAY + ((F.hour(t) * 60 + F.minute(t)) * 60).cast("long") * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def hospital_cancer_risk(stays: DataFrame, codes: DataFrame, seed=42, out_dir: str | None = None) -> DataFrame:
    """One row per stay: what was known at admission, ``label`` (the stay has a cancer code) and a split by patient.

    A patient's history is one ordered pass: the stays themselves, and each of the patient's codes at the admission where it
    first appears; running sums over strictly earlier times count both.
    """
    stays = stays.withColumn("at", _microseconds("admittime"))
    coded = codes.where("icd9_code is not null").select("hadm_id", "subject_id", "icd9_code").distinct()
    coded = coded.withColumn("cancer", F.col("icd9_code").rlike(CANCER_CODE).cast("int"))
    labels = coded.groupBy("hadm_id", "subject_id").agg(F.max("cancer").alias("label"))
    first = stays.select("hadm_id", "subject_id", "at").join(coded, ["hadm_id", "subject_id"]).groupBy("subject_id", "icd9_code").agg(
        F.min("at").alias("at"), F.first("cancer").alias("new_cancer"))
    own = ["row_id", "hadm_id", "admission_type", "admission_location", "insurance"]
    events = stays.select("subject_id", "at", F.lit(1).alias("stay"), *own).unionByName(
        first.select("subject_id", "at", F.lit(1).alias("new_code"), "new_cancer"), allowMissingColumns=True)
    earlier = Window.partitionBy("subject_id").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    counted = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    rows = events.select("subject_id", *own, "stay", counted("stay").alias("earlier_stays"), counted("new_code").alias("earlier_codes"),
                         (counted("new_cancer") > 0).cast("int").alias("earlier_cancer"),
                         ((F.col("at") - F.max(F.when(F.col("stay") == 1, F.col("at"))).over(earlier)) / _DAY).alias("days_since"))
    patients = train_test_split(stays.select("subject_id").distinct(), ["subject_id"], seed=seed)
    out = rows.where("stay = 1").join(labels, ["hadm_id", "subject_id"], "left").join(patients, "subject_id").select(
        "row_id", "hadm_id", "subject_id", *RISK_FEATURES, F.coalesce("label", F.lit(0)).alias("label"), "split")
    if out_dir:
        write_splits(out, out_dir, ["row_id"], RISK_FEATURES, ["label"], by=["split"])
    return out


def newest_linear_model(updates: DataFrame) -> tuple[int, int, list[float]]:
    """Run, round and the weights followed by the bias of the newest averaged linear model without gaps or NaN."""
    linear = updates.where("layer in ('linear.weight', 'linear.bias')")
    means = average_parameters(updates).where(
        "(layer = 'linear.weight' and idx between 0 and 9 or layer = 'linear.bias' and idx = 0) and not isnan(value)")
    position = F.when(F.col("layer") == "linear.bias", len(LINEAR_FEATURES)).otherwise(F.col("idx")).cast("int")
    models = means.groupBy("run_id", "round").agg(F.sort_array(F.collect_list(F.struct(position.alias("at"), "value"))).alias("values"))
    uploads = linear.groupBy("run_id").agg(F.max("uploaded_at").alias("uploaded_at"))
    newest = (models.where(F.size("values") == len(LINEAR_FEATURES) + 1).join(uploads, "run_id")
              .orderBy(F.desc("uploaded_at"), F.desc("run_id"), F.desc("round")).first())
    if newest is None:
        raise ValueError("no round holds a complete linear model")
    return newest["run_id"], newest["round"], [v["value"] for v in newest["values"]]


def score_current_patients(exams: DataFrame, updates: DataFrame) -> DataFrame:
    """Score every patient's latest exam with the newest averaged linear model.

    Measurements are scaled with the mean and deviation of all exams of the site, older ones and repeats included. Gaps count as the
    site's mean.
    """
    run, round_, weights = newest_linear_model(updates)
    current = latest_state(exams)[0].select("id", "site", "recorded_at", *LINEAR_FEATURES)
    scaled = standardize(current, LINEAR_FEATURES, by=["site"], fill_missing=0.0, fitted=exams)
    score = sigmoid(sum((F.lit(w) * F.col(f) for w, f in zip(weights, LINEAR_FEATURES)), F.lit(weights[-1])))
    return (scaled.select("id", "site", "recorded_at", F.lit(run).cast("long").alias("run_id"), F.lit(round_).cast("long").alias("round"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
