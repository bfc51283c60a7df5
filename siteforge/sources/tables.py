"""The study's tables: names, column lists and readers.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Column lists below are the study's own
vocabulary and are used by the jobs to pick features by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Breast tumour measurements: the ten mean measurements, then the five worst-case ones, in table order.
BREAST_MEAN = [
    "radius_mean", "texture_mean", "perimeter_mean", "area_mean", "smoothness_mean",
    "compactness_mean", "concavity_mean", "concave_points_mean", "symmetry_mean", "fractal_dimension_mean",
]
BREAST_WORST = ["radius_worst", "perimeter_worst", "area_worst", "concavity_worst", "concave_points_worst"]
BREAST_FEATURES = BREAST_MEAN + BREAST_WORST
BREAST_LABEL = "diagnosis"

# Prostate scans: the eight measurements in table order; the label is diagnosis_result.
PROSTATE_FEATURES = ["radius", "texture", "perimeter", "area", "smoothness", "compactness", "symmetry", "fractal_dimension"]
PROSTATE_LABEL = "diagnosis_result"

# Lung survey: age and the thirteen 1/2-coded symptom answers; gender and lung_cancer are text.
LUNG_SYMPTOMS = [
    "smoking", "yellow_fingers", "anxiety", "peer_pressure", "chronic_disease", "fatigue", "allergy",
    "wheezing", "alcohol_consuming", "coughing", "shortness_of_breath", "swallowing_difficulty", "chest_pain",
]
LUNG_NUMERIC = ["age"] + LUNG_SYMPTOMS
LUNG_LABEL = "lung_cancer"

# Hospital stays: the category columns that label_encode codes.
ADMISSION_CATEGORIES = [
    "admission_type", "admission_location", "discharge_location", "insurance",
    "language", "religion", "marital_status", "ethnicity",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the study's Parquet tables from a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
