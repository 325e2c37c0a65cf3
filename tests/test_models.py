"""Model jobs: the fit equals least squares; clusters cover the data; held-out quality is sane."""

import math

import numpy as np

from sensorlake.plans import training, zones


def test_regression_matches_numpy_on_clean_table(spark, medium):
    rows = [
        (r["distancefromobject"], r["x"], r["y"], r["z"])
        for r in training.clean_training_table(spark, medium).collect()
        if None not in (r["distancefromobject"], r["x"], r["y"], r["z"])
        and not any(math.isnan(v) for v in (r["x"], r["y"], r["z"]))
    ]
    data = np.array(rows, dtype=float)
    A = np.column_stack([np.ones(len(data)), data[:, 1:]])
    coef, *_ = np.linalg.lstsq(A, data[:, 0], rcond=None)
    got = training.distance_from_motion_regression(spark, medium).first()
    assert got["n_rows"] == len(data)
    assert np.allclose([got["intercept"], got["coef_x"], got["coef_y"], got["coef_z"]], coef, rtol=1e-6, atol=1e-6)
    resid = data[:, 0] - A @ coef
    total = data[:, 0] - data[:, 0].mean()
    assert abs(got["r2"] - (1 - resid @ resid / (total @ total))) < 1e-9


def test_kmeans_clusters_cover_finite_readings(spark, small):
    at = zones.zone_tables(spark, small)["accelerometer_trusted"]
    finite = at.where("x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z)")
    got = training.motion_kmeans(spark, small).collect()
    assert 1 <= len(got) <= 4
    assert sum(r["n_readings"] for r in got) == finite.count()


def test_step_model_beats_or_matches_majority_on_held_out_rows(spark, medium):
    got = training.step_detection_model(spark, medium).first()
    majority = max(got["test_step_rate"], 1 - got["test_step_rate"])
    assert got["n_train"] > 0 and got["n_test"] > 0
    assert got["test_accuracy"] >= majority - 0.02
    assert 0.0 <= got["test_auc"] <= 1.0


def test_step_model_learns_a_known_pattern(spark):
    """Made-up readings: the foot is near exactly when x is high, but for some noise. A constant model fails."""
    from pyspark.sql import functions as F

    noise = F.rand(3)
    rows = spark.range(4000).select(
        *[(F.rand(seed).cast("float")).alias(axis) for seed, axis in enumerate("xyz")], noise.alias("noise")
    ).withColumn("distancefromobject", F.when(F.col("x") + 0.1 * F.col("noise") > 0.55, 50).otherwise(200))
    got = training.step_model(rows).first()
    assert 0.4 < got["test_step_rate"] < 0.6
    assert got["test_accuracy"] > 0.9 and got["test_auc"] > 0.95


def test_detected_steps_follow_the_model(spark):
    """Made-up pairs: steps are those with a high x; a pair without an axis isn't judged."""
    from sensorlake.streaming import steps
    from sensorlake.streaming.pairs import PAIR_SCHEMA

    near = [(k, k, k, "s", 50 if k % 2 else 200, float(k % 2), 0.5, 0.5) for k in range(200)]
    pairs = spark.createDataFrame([*near, (200, 200, 200, "s", 50, None, 0.5, 0.5)], PAIR_SCHEMA)
    model = training.fit_steps(training.step_examples(pairs))
    found = steps.judged(pairs, model).collect()
    assert len(found) == 200 and all(r.is_step == (r.distancefromobject == 50) == (r.probability > 0.5) for r in found)


def test_examples_are_made_once_for_fitting(spark):
    from pyspark.sql import functions as F

    made = spark.sparkContext.accumulator(0)

    def label(n):
        made.add(1)
        return float(n % 2)

    axes = [F.sin(F.col("id") * k).alias(a) for k, a in enumerate(["x", "y", "z", "magnitude"], 1)]
    training.fit_steps(spark.range(50).select(*axes, F.udf(label, "double")("id").alias("label")))
    assert made.value == 50
