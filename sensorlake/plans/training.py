"""The clean training table and the models fitted on it.

Model fitting runs on Spark: the linear fit is one aggregate pass of means and
covariances (a 3x3 system is then solved on the driver), and the clustering and
classification use ``pyspark.ml`` estimators, which iterate over the data in
distributed passes.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.columns import consents, finite_axes, floor_to, magnitude
from sensorlake.operators import dedup
from sensorlake.operators.graph import serial_email_components
from sensorlake.operators.joins import align_on_owner_and_time, join_semi, owner_pairs
from sensorlake.plans.zones import zone_tables
from sensorlake.schemas import CONSENT
from sensorlake.sources import tables
from sensorlake.workspace import saved

AXES = ["x", "y", "z"]


# Table transformations -----------------------------------------------------


def clean_training(customers: DataFrame, accel_landing: DataFrame, step_landing: DataFrame) -> DataFrame:
    """Training pairs from deduplicated inputs, gated on each customer's latest consent."""
    latest = dedup.latest_customer_versions(customers).where(consents(F.col(CONSENT)))
    phone = join_semi(dedup.dedup_exact(accel_landing), latest, ["user"], ["email"])
    with_phone = join_semi(latest, phone, ["email"], ["user"])
    owners = owner_pairs(with_phone)
    device = join_semi(dedup.dedup_device_readings(step_landing), owners, ["serialnumber"], ["owner_serial"])
    return align_on_owner_and_time(device, phone, owners)


def linear_fit(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """Least-squares fit of ``target`` on ``features`` with an intercept (one row).

    Rows with a null or NaN in any used column are left out. The fit uses means
    and population covariances from one aggregate pass, which Spark merges
    stably across partitions. Coefficients are null when fewer than
    ``len(features) + 1`` rows remain or the features are collinear.
    """
    used = [target] + features
    ok = None
    for c in used:
        term = F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
        ok = term if ok is None else ok & term
    rows = df.where(ok).select(*[F.col(c).cast("double").alias(c) for c in used])
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in used]
    for i, a in enumerate(used):
        for b in used[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}_{b}"))
    stats = rows.agg(*aggs).first()
    n = stats["n"]
    result = {"n_rows": n, "intercept": None, **{f"coef_{f}": None for f in features}, "r2": None}
    if n >= len(features) + 1:
        def cov(a, b):
            key = f"c_{a}_{b}" if f"c_{a}_{b}" in stats.asDict() else f"c_{b}_{a}"
            return stats[key]

        sxx = np.array([[cov(a, b) for b in features] for a in features], dtype=float)
        sxy = np.array([cov(a, target) for a in features], dtype=float)
        scale = max(float(np.abs(sxx).max()), 1e-300)
        if np.linalg.matrix_rank(sxx / scale, tol=1e-10) == len(features):
            beta = np.linalg.solve(sxx, sxy)
            intercept = stats[f"m_{target}"] - float(beta @ np.array([stats[f"m_{f}"] for f in features]))
            syy = cov(target, target)
            result.update({"intercept": float(intercept), **{f"coef_{f}": float(b) for f, b in zip(features, beta)}})
            result["r2"] = float(beta @ sxy / syy) if syy > 0 else None
    schema = "n_rows bigint, intercept double, " + ", ".join(f"coef_{f} double" for f in features) + ", r2 double"
    return df.sparkSession.createDataFrame([result], schema)


def motion_clusters(accel_trusted: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means motion patterns over (x, y, z): per cluster its size, centre and mean magnitude."""
    rows = accel_trusted.where(finite_axes(F.col("x"), F.col("y"), F.col("z"))).select(
        *[F.col(a).cast("double").alias(a) for a in AXES]
    )
    features = VectorAssembler(inputCols=AXES, outputCol="features").transform(rows)
    # The estimator passes over its input once per iteration; keep the
    # assembled features (memory, spilling to disk) for the fit.
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
        summary = model.transform(features).groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
            F.count(F.lit(1)).alias("n_readings"),
            *[F.avg(a).alias(f"center_{a}") for a in AXES],
            F.avg(magnitude(F.col("x"), F.col("y"), F.col("z"))).alias("mean_magnitude"),
        )
        return saved(summary, "motion-clusters")  # k rows, taken while the features are still there
    finally:
        features.unpersist()


def feature_windows(training: DataFrame, clusters: DataFrame, width_ms: int = 5000, step_ms: int = 2500) -> DataFrame:
    """Means and deviations of distance and motion per device and window, and the data set each belongs to.

    Windows start at every multiple of ``step_ms`` and hold their start but not their end.
    Rows with a null or NaN measure are left out. ``clusters`` names the people behind each
    serial (``serialnumber``, ``cluster_id``): a fifth of the clusters, chosen by a digest of
    their name, is for tests, so no person is in both sets and none ever changes sides.
    """
    measures = {"distance": "distancefromobject", **{a: a for a in AXES}}
    last = floor_to(F.col("sensorreadingtime"), step_ms)
    starts = [last - k * step_ms for k in range(width_ms // step_ms)]
    rows = training.where(F.col("distancefromobject").isNotNull() & finite_axes(F.col("x"), F.col("y"), F.col("z"))).select(
        "serialnumber", F.explode(F.array(*starts)).alias("window_start"),
        *[F.col(c).cast("double").alias(name) for name, c in measures.items()],
    )
    windows = rows.groupBy("serialnumber", "window_start").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(m).alias(f"avg_{m}") for m in measures],
        *[F.when(F.stddev_pop(m) < 1e-6, 0.0).otherwise(F.stddev_pop(m)).alias(f"std_{m}") for m in measures],
    )
    number = F.conv(F.substring(F.sha2("cluster_id", 256), 1, 8), 16, 10).cast("bigint")
    sets = clusters.select("serialnumber", F.when(number % 10 < 2, "test").otherwise("train").alias("data_set"))
    return windows.join(sets, "serialnumber")


def step_examples(training: DataFrame, near_cm: int = 100) -> DataFrame:
    """Motion readings with ``label`` 1 where the device sees an object (the foot) nearer than ``near_cm``."""
    return training.where(
        F.col("distancefromobject").isNotNull() & finite_axes(F.col("x"), F.col("y"), F.col("z"))
    ).select(*step_inputs(), (F.col("distancefromobject") < near_cm).cast("double").alias("label"))


def step_inputs() -> list[Column]:
    """What the step detector looks at: the three axes and the size of the motion."""
    return [*[F.col(a).cast("double").alias(a) for a in AXES], magnitude(F.col("x"), F.col("y"), F.col("z")).alias("magnitude")]


def fit_steps(examples: DataFrame) -> PipelineModel:
    """A logistic regression that tells steps from the phone's motion.

    Fitting passes over the examples several times, so those not kept in memory are saved first.
    """
    examples = examples if examples.is_cached else saved(examples, "step-examples")
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=AXES + ["magnitude"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50),
        ]
    ).fit(examples)


def step_model(training: DataFrame, near_cm: int = 100, seed: int = 11, test_fraction: float = 0.25) -> DataFrame:
    """Train a step detector and report its held-out quality (one row).

    A step is taken to be a reading where the device sees an object (the foot)
    nearer than ``near_cm``. A logistic regression on the phone's motion (the
    three axes and the magnitude) is fitted on a random split and scored on the
    rest: accuracy, area under the ROC curve and the base rate of steps.
    """
    rows = step_examples(training, near_cm)
    train, test = rows.randomSplit([1.0 - test_fraction, test_fraction], seed=seed)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_steps(train)
        n_train = train.count()
    finally:
        train.unpersist()
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    lr = model.stages[-1]
    quality = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("test_accuracy"),
        F.avg("label").alias("test_step_rate"),
    )
    return quality.select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        "n_test",
        "test_accuracy",
        F.lit(float(auc)).alias("test_auc"),
        "test_step_rate",
        F.lit(float(lr.intercept)).alias("intercept"),
        *[F.lit(float(c)).alias(f"coef_{n}") for n, c in zip(AXES + ["magnitude"], lr.coefficients)],
    )


# Jobs ----------------------------------------------------------------------


def clean_training_table(spark: SparkSession, folder: str) -> DataFrame:
    return clean_training(
        tables.customer_landing(spark, folder),
        tables.accelerometer_landing(spark, folder),
        tables.step_trainer_landing(spark, folder),
    )


def training_feature_windows(spark: SparkSession, folder: str) -> DataFrame:
    clusters = serial_email_components(tables.customer_landing(spark, folder))
    return feature_windows(clean_training_table(spark, folder), clusters)


def distance_from_motion_regression(spark: SparkSession, folder: str) -> DataFrame:
    return linear_fit(clean_training_table(spark, folder), "distancefromobject", AXES)


def motion_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    return motion_clusters(zone_tables(spark, folder)["accelerometer_trusted"])


def step_detection_model(spark: SparkSession, folder: str) -> DataFrame:
    return step_model(zone_tables(spark, folder)["machine_learning_curated"])
