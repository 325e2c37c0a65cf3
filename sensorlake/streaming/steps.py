"""Steps detected in phone and device readings as their files land.

A first stream pairs the readings of consenting people; a second one takes in each new
batch of pairs and asks the trained detector whether the motion is a step.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.columns import finite_axes
from sensorlake.plans.training import step_inputs
from sensorlake.sources.catalog import read_batches, write_batch, zone_path
from sensorlake.streaming.feeds import each_batch_once, run_available
from sensorlake.streaming.pairs import PAIR_SCHEMA, TABLE, training_pairs

STEP_SCHEMA = (
    "serialnumber string, sensorreadingtime bigint, step_line_id bigint, phone_line_id bigint, distancefromobject int, "
    "probability double, is_step boolean"
)


def judged(pairs: DataFrame, model: PipelineModel) -> DataFrame:
    """Pairs with the detector's ``probability`` of a step; those with a null or NaN axis are left out."""
    kept = ["serialnumber", "sensorreadingtime", "step_line_id", "phone_line_id", "distancefromobject"]
    inputs = pairs.where(finite_axes(F.col("x"), F.col("y"), F.col("z"))).select(*kept, *step_inputs())
    return model.transform(inputs).select(
        *kept, vector_to_array("probability")[1].alias("probability"), (F.col("prediction") == 1).alias("is_step")
    )


def detect_steps(
    spark: SparkSession, feed: str, customers: DataFrame, accel_landing: DataFrame, model: PipelineModel, root: str, checkpoint: str,
    max_files_per_trigger: int = 4,
) -> DataFrame:
    """Take in the files that landed since the last run; return all pairs judged so far.

    Each pair is judged once, by the model given to the run that completes it.
    """
    training_pairs(spark, feed, customers, accel_landing, root, f"{checkpoint}/pairs", max_files_per_trigger)
    out = zone_path(root, "curated", "detected_steps")
    new_pairs = spark.readStream.schema(PAIR_SCHEMA).parquet(f"{zone_path(root, 'curated', TABLE)}/*")
    run_available(new_pairs, each_batch_once(lambda batch, batch_id: write_batch(judged(batch, model), out, batch_id)), f"{checkpoint}/steps")
    return read_batches(spark, out, STEP_SCHEMA)
