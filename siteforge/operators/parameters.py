"""Site parameter uploads: validation, averaging and noisy aggregates.

An upload is the rows ``(layer, idx, value)`` a site sends for one run and round. Parameters are kept as rows,
so averaging over sites is a ``groupBy(run_id, round, layer, idx)`` with map-side partial aggregation, and
no upload or site has to fit in one task.

The noise here is calibrated arithmetic, not a privacy guarantee: sensitivity is a fixed constant and anyone
who knows the seed can regenerate the draws. Pass a secret seed when that matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteforge.functions.keyed import gaussian_from_uniforms, keyed_uniform, laplace_from_uniform
from siteforge.functions.small import collect_small, join_small

UPLOAD = ["run_id", "round", "site"]
POSITION = ["layer", "idx"]


def distinct_uploads(updates: DataFrame) -> DataFrame:
    """Upload rows with exact repeats counted once (rows equal in run, round, site, layer, idx are copies)."""
    return updates.dropDuplicates(UPLOAD + POSITION)


def expected_positions(rows: DataFrame) -> DataFrame:
    """Per run: the number of distinct (layer, idx) uploaded in any round by any site."""
    return rows.select("run_id", *POSITION).distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("expected"))


def upload_stats(updates: DataFrame) -> DataFrame:
    """Per upload: rows, distinct positions, NaN values among distinct rows."""
    raw = updates.groupBy(*UPLOAD).agg(F.count(F.lit(1)).alias("rows"))
    dist = distinct_uploads(updates).groupBy(*UPLOAD).agg(
        F.count(F.lit(1)).alias("positions"), F.count_if(F.isnan("value")).alias("nan_values"),
        F.min("uploaded_at").alias("first_upload"), F.max("uploaded_at").alias("last_upload"),
    )
    return raw.join(dist, UPLOAD)


def upload_validation(updates: DataFrame) -> DataFrame:
    """One row per run, round and run site: positions, expected, repeated rows, NaN values and a status of
    'missing', 'truncated' or 'complete'."""
    rows = distinct_uploads(updates)
    expected = expected_positions(rows)
    run_rounds = updates.select("run_id", "round").distinct()
    run_sites = updates.select("run_id", "site").distinct()
    grid = run_rounds.join(run_sites, "run_id")
    stats = upload_stats(updates)
    j = join_small(grid.join(stats, UPLOAD, "left"), expected, "run_id")
    positions = F.coalesce(F.col("positions"), F.lit(0))
    status = (
        F.when(positions == 0, F.lit("missing"))
        .when(positions < F.col("expected"), F.lit("truncated"))
        .otherwise(F.lit("complete"))
    )
    return j.select(
        "run_id", "round", "site", positions.cast("long").alias("positions"), F.col("expected").cast("long").alias("expected"),
        (F.coalesce(F.col("rows"), F.lit(0)) - positions).cast("long").alias("repeated_rows"),
        F.coalesce(F.col("nan_values"), F.lit(0)).cast("long").alias("nan_values"), status.alias("status"),
    )


def check_shapes(rows: DataFrame) -> None:
    """Fail when a run's layers do not have one consistent shape.

    Every layer must hold idx 0..max over the run. A single short upload was cut off on its way; a site that sends the same shorter
    layer every time, at least twice, has another model than the others."""
    gaps = rows.groupBy("run_id", "layer").agg(F.count_distinct("idx").alias("n"), F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    sent = rows.groupBy(*UPLOAD, "layer").agg(F.max("idx").alias("size"))
    sites = sent.groupBy("run_id", "layer", "site").agg(F.count(F.lit(1)).alias("times"), F.min("size").alias("least"), F.max("size").alias("most"))
    steady = sites.filter((F.col("times") > 1) & (F.col("least") == F.col("most"))).groupBy("run_id", "layer").agg(F.min("most").alias("shortest"))
    bad = gaps.join(steady, ["run_id", "layer"], "left").filter(
        (F.col("lo") != 0) | (F.col("n") != F.col("hi") + 1) | (F.col("shortest") < F.col("hi")))
    found = collect_small(bad.limit(20), 20)
    if found:
        raise ValueError(f"uploads disagree on parameter shapes: {[(r.run_id, r.layer) for r in found]}")


def complete_uploads(updates: DataFrame, require_finite: bool = False, check: bool = True) -> DataFrame:
    """Distinct rows of uploads holding every position of their run (optionally only uploads without NaN)."""
    rows = distinct_uploads(updates)
    if check:
        check_shapes(rows)
    counts = rows.groupBy(*UPLOAD).agg(F.count(F.lit(1)).alias("positions"), F.count_if(F.isnan("value")).alias("nans"))
    counts = counts.join(expected_positions(rows), "run_id")
    ok = F.col("positions") == F.col("expected")
    if require_finite:
        ok = ok & (F.col("nans") == 0)
    good = counts.filter(ok).select(*UPLOAD)
    return join_small(rows, good, UPLOAD, "left_semi")


def average_parameters(updates: DataFrame) -> DataFrame:
    """Element-wise plain mean over complete uploads per run, round, layer and idx (NaN if any is NaN)."""
    rows = complete_uploads(updates)
    return rows.groupBy("run_id", "round", *POSITION).agg(
        F.count(F.lit(1)).alias("sites"), F.avg("value").alias("value")
    )


def laplace_scale(sensitivity: float, epsilon: float, factor) -> object:
    """b = sensitivity / (epsilon * factor); factor may be a column."""
    return F.lit(float(sensitivity)) / (F.lit(float(epsilon)) * factor)


def laplace_noise(updates: DataFrame, seed=0, sensitivity: float = 0.1, epsilon: float = 1.0, growth: float = 0.1) -> DataFrame:
    """Each distinct uploaded value plus independent Laplace noise, scale sensitivity/(epsilon (1 + growth round))."""
    rows = distinct_uploads(updates)
    factor = F.lit(1.0) + F.lit(float(growth)) * F.col("round")
    u = keyed_uniform(seed, "laplace_noise", "run_id", "round", "site", "layer", "idx")
    noisy = F.col("value") + laplace_from_uniform(u, laplace_scale(sensitivity, epsilon, factor))
    return rows.select("run_id", "round", "site", "layer", "idx", "value", noisy.alias("noisy"))


def noisy_average(updates: DataFrame, seed=0, sensitivity: float = 0.1, epsilon: float = 1.0, factor: float = 1.0) -> DataFrame:
    """average_parameters, then one Laplace draw per averaged parameter (scale 0.1 by default)."""
    avg = average_parameters(updates)
    u = keyed_uniform(seed, "noisy_average", "run_id", "round", "layer", "idx")
    b = sensitivity / (epsilon * factor)
    return avg.select(
        "run_id", "round", "layer", "idx", "sites", F.col("value").alias("mean_value"),
        (F.col("value") + laplace_from_uniform(u, b)).alias("value"),
    )


def clipped_gaussian_mean(updates: DataFrame, seed=0, clip: float = 1.0, noise_multiplier: float = 0.5) -> DataFrame:
    """Clip each complete, NaN-free upload to L2 norm ``clip``, sum per position, add N(0, (clip z)^2) and
    divide by the number of uploads."""
    rows = complete_uploads(updates, require_finite=True)
    norms = rows.groupBy(*UPLOAD).agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("_norm"))
    scale = F.when(F.col("_norm") > F.lit(clip), F.lit(clip) / F.col("_norm")).otherwise(F.lit(1.0))
    scaled = join_small(rows, norms, UPLOAD).withColumn("_scaled", F.col("value") * scale)
    sums = scaled.groupBy("run_id", "round", *POSITION).agg(F.count(F.lit(1)).alias("uploads"), F.sum("_scaled").alias("_sum"))
    u1 = keyed_uniform(seed, "gaussian-1", "run_id", "round", "layer", "idx")
    u2 = keyed_uniform(seed, "gaussian-2", "run_id", "round", "layer", "idx")
    sigma = clip * noise_multiplier
    m = F.col("uploads").cast("double")
    return sums.select(
        "run_id", "round", "layer", "idx", "uploads", (F.col("_sum") / m).alias("clipped_mean"),
        ((F.col("_sum") + F.lit(sigma) * gaussian_from_uniforms(u1, u2)) / m).alias("value"),
    )


def final_site_models(updates: DataFrame) -> DataFrame:
    """Per run and site, the site's upload in the highest round it uploaded: run_id, site, round, layer, idx, value."""
    rows = distinct_uploads(updates)
    last = rows.groupBy("run_id", "site").agg(F.max("round").alias("round"))
    kept = join_small(rows, last, ["run_id", "site", "round"], "left_semi")
    return kept.select("run_id", "site", "round", "layer", "idx", "value")


def upload_round_report(updates: DataFrame) -> DataFrame:
    """Per run and round with any upload: sites uploading, complete sites, first and last upload time."""
    v = upload_validation(updates).filter(F.col("status") != "missing")
    times = updates.groupBy("run_id", "round").agg(F.min("uploaded_at").alias("first_upload"), F.max("uploaded_at").alias("last_upload"))
    counts = v.groupBy("run_id", "round").agg(
        F.count(F.lit(1)).alias("sites"), F.count_if(F.col("status") == "complete").alias("complete")
    )
    return counts.join(times, ["run_id", "round"]).select(
        "run_id", "round", F.col("sites").cast("long"), F.col("complete").cast("long"), "first_upload", "last_upload"
    )
